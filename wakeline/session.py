"""SparkSession setup for the CLI. Library functions work with any caller-provided session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams checkpoint in every micro-batch and would otherwise fill the shared checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A gate micro-batch generates more classes than fit in the default 100-entry codegen cache, and isolated
    # sessions do not share them, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Decoded images take megabytes each, so the default reader batch of 4,096 rows would not fit in memory.
IMAGE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


def get_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The deployment configures the master, resources and `spark.checkpoint.dir`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
