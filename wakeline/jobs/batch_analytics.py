"""Batch jobs over the raw logs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wakeline.operators.events import parse_messages, validate_messages
from wakeline.operators.traffic import hourly_traffic, occupancy
from wakeline.operators.weather import ship_weather
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.schemas import SHIPS, WEATHER, Feed
from wakeline.sources import files
from wakeline.sources.logs import read_log
from wakeline.sources.tables import replace_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
_PREVIEW_ORDER = {
    "hourly_traffic": ["hour", "location"],
    "occupancy": ["location"],
    "ship_weather": ["ts", "location", "track_id"],
}


def read_events(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parse a log into typed events, one per line, with the log offset in `seq`."""
    return parse_messages(read_log(spark, path).select("seq", "value"), feed)


def _overwrite_tables(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    writes = (
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def run_batch_analytics(
    spark: SparkSession,
    ship_log: str,
    weather_log: str | None,
    output_dir: str,
    preview: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite and return the `ships`, `weather`, `hourly_traffic`, `occupancy` and `ship_weather` tables.

    The two weather tables are skipped if the weather log is missing; nothing is written if the ship log is missing.
    The analytics read the persisted tables, so each log is parsed only once.
    """
    if not files.exists(spark, ship_log):
        log.warning("There is no ship log at %s; nothing was written", ship_log)
        return {}
    parsed = {"ships": read_events(spark, ship_log, SHIPS)}
    if weather_log and files.exists(spark, weather_log):
        parsed["weather"] = read_events(spark, weather_log, WEATHER)
    else:
        log.warning(
            "There is no weather log at %s; the weather tables are left out",
            weather_log,
        )
    tables = _overwrite_tables(spark, parsed, output_dir)

    analytics = {
        "hourly_traffic": hourly_traffic(tables["ships"]),
        "occupancy": occupancy(tables["ships"]),
    }
    if "weather" in tables:
        analytics["ship_weather"] = ship_weather(tables["ships"], tables["weather"])
    tables |= _overwrite_tables(spark, analytics, output_dir)

    if preview:
        for name in analytics:
            print(name)
            tables[name].sort(*_PREVIEW_ORDER[name]).show(PREVIEW_ROWS, truncate=False)
    return tables


def quarantine_bad_lines(
    messages: DataFrame, feed: Feed, harbors: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid records to the typed `<feed>` table and invalid ones to `quarantine`. Return the invalid records."""
    validated = validate_messages(messages.select("seq", "value"), feed, harbors)
    validated = materialize(
        validated.withColumn("value", expr("if(reason IS NULL, NULL, value)"))
    )
    quarantine_path = f"quarantine/feed={feed.name}"
    tables = {
        feed.name: validated.filter("reason IS NULL").drop("reason", "value"),
        quarantine_path: validated.filter("reason IS NOT NULL").select(
            "seq", "reason", "value"
        ),
    }
    invalid_records = _overwrite_tables(messages.sparkSession, tables, output_dir)[
        quarantine_path
    ]
    return invalid_records.select(lit(feed.name).alias("feed"), "*")
