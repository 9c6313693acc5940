"""Alerts on weather suitability changes, and warnings for boats that departed shortly before unsuitable weather."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    min_by,
    percentile_approx,
    struct,
)

from wakeline.functions.columns import floor_div
from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.functions.times import MINUTE, micros, period_number
from wakeline.operators.events import filter_with_time_and_location
from wakeline.plans.joins import last_per_key
from wakeline.plans.ordered import SlicedWindow

VERDICT_DDL = "seq bigint, location string, ts timestamp, rule_suitable bigint"
WARNING_HORIZON = 30 * MINUTE

# Records can share a `seq` (e.g. across topics), so break ties by timestamp.
_LOG_ORDER_WINDOW = SlicedWindow(["location"], "slice", ["seq", "ts"])


def get_verdicts(
    readings: DataFrame, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the sequence number, location, timestamp and suitability label of readings that have all four."""
    verdicts = filter_with_time_and_location(readings).select(
        "seq", "location", "ts", limits.label().alias("rule_suitable")
    )
    return verdicts.filter("rule_suitable IS NOT NULL")


def _deduplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Drop duplicates and revisions, keeping the first logged verdict per location and timestamp."""
    grouped = verdicts.groupBy("location", "ts")
    return grouped.agg(
        F.min("seq").alias("seq"), min_by("rule_suitable", "seq").alias("rule_suitable")
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each location's latest verdict by timestamp, breaking ties by lowest `seq`."""
    with_tiebreaker = verdicts.withColumn("earliness", -col("seq"))
    return last_per_key(with_tiebreaker, ["location"], ["ts", "earliness"]).drop(
        "earliness"
    )


def _estimate_slice_length(verdicts: DataFrame) -> int:
    """Estimate a slice length that yields a few slices per core, using quartiles to tolerate large gaps in `seq`."""
    q1, q3 = verdicts.agg(percentile_approx("seq", [0.25, 0.75], 100)).first()[0] or (
        0,
        0,
    )
    return max(
        (q3 - q1) // (2 * verdicts.sparkSession.sparkContext.defaultParallelism), 1
    )


def find_state_starts(
    verdicts: DataFrame, slice_length: int | None = None
) -> DataFrame:
    """Return each location's first verdict and every label change from `get_verdicts`, with their log `slice`.

    Late-arriving readings are ignored: a reading only counts if it is newer than all those logged before it.
    """
    log_slice = floor_div(col("seq"), slice_length or _estimate_slice_length(verdicts))
    sliced = _deduplicate_verdicts(verdicts).withColumn("slice", log_slice)
    return (
        _LOG_ORDER_WINDOW.greatest_before(sliced, newest=struct("ts", "rule_suitable"))
        .filter(
            "newest IS NULL OR ts > newest.ts AND rule_suitable != newest.rule_suitable"
        )
        .drop("newest")
    )


def build_alerts(state_starts: DataFrame) -> DataFrame:
    """Return one alert per state transition, with the previous state's start time as `previous_since`.

    The input comes from `find_state_starts` and is read twice.
    """
    lagged = _LOG_ORDER_WINDOW.greatest_before(state_starts, previous_since=col("ts"))
    return lagged.filter("previous_since IS NOT NULL").select(
        "seq", "location", "ts", "rule_suitable", "previous_since"
    )


def departure_warnings(
    events: DataFrame,
    readings: DataFrame,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
    horizon: timedelta = WARNING_HORIZON,
) -> DataFrame:
    """Join each exit to every unsuitable reading at the same location within the following `horizon`.

    Duplicate log records count once. The join key includes a time bucket of length `horizon`, so each exit is
    compared with two buckets of readings rather than its location's full history. Supports watermarked streams and
    batch tables; in batch, adaptive query execution splits the buckets of skewed locations.
    """
    exits = (
        filter_with_time_and_location(events)
        .filter("event = 'exit'")
        .selectExpr("seq AS ship_seq", "location", "track_id", "ts AS exit_ts")
        .distinct()
        .withColumn("exit_slot", period_number(horizon, "exit_ts"))
    )
    reading_bucket = period_number(horizon, "weather_ts")
    unsuitable_readings = (
        get_verdicts(readings, limits)
        .filter("rule_suitable = 0")
        .selectExpr("seq AS weather_seq", "location AS place", "ts AS weather_ts")
        .distinct()
        .withColumn("slot", explode(array(reading_bucket - 1, reading_bucket)))
    )
    keys_match = expr("exit_slot = slot AND location = place")
    within_horizon = expr(
        f"weather_ts > exit_ts AND weather_ts <= exit_ts + INTERVAL {micros(horizon)} MICROSECONDS"
    )
    joined = exits.join(unsuitable_readings, keys_match & within_horizon)
    return joined.select(
        "ship_seq", "weather_seq", "location", "track_id", "exit_ts", "weather_ts"
    )
