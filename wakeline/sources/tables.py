"""Reading and writing Parquet tables."""

import logging
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schemas import TABLES
from wakeline.sources import files

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several input tables."""
    return [load(spark, data_dir, name) for name in names]


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small local relation, such as a model's nodes, that can be scanned without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_table(spark, [], schema)
    )


def read_if_present(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame | None:
    """Read a table with an inferred schema, or return None if its directory is missing or has no data files.

    If `days` is given and the table is partitioned by day, other partitions are pruned. Streaming file sinks are not
    pruned, because their metadata log must determine which files are committed.
    """
    names, paths = files.names(spark, path), [path]
    if (
        days is not None
        and "_spark_metadata" not in names
        and any(name.startswith("day=") for name in names)
    ):
        paths = [f"{path}/day={day}" for day in days if f"day={day}" in names]
    try:
        return spark.read.parquet(*paths) if names and paths else None
    except AnalysisException as error:
        if "Unable to infer schema" not in str(error):
            raise
        return None


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written data."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def report(issues: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write non-fatal issues to `reports/<name>` under `output_dir`, and log a warning if there are any."""
    path = f"{output_dir}/reports/{name}"
    saved_issues = replace_table(issues, path)
    if not saved_issues.isEmpty():
        log.warning("There are %s; they are listed in %s", name.replace("_", " "), path)
    return saved_issues
