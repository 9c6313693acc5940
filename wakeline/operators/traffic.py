"""Traffic counts and the reports built on them.

Events are pre-aggregated to one row per location and hour. Downstream windows run over those rows, so partition
size depends on the time range rather than on a busy harbor's event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    desc,
    expr,
    hour,
    lead,
    lit,
    median,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_micros,
    weekday,
    xxhash64,
)

from wakeline.functions.columns import sums
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    micros,
    period_number,
    period_start,
    utc_timestamp_ntz,
    utc_day,
    utc_hour,
)
from wakeline.operators.events import filter_with_time_and_location
from wakeline.operators.registry import harbors_by_name
from wakeline.plans.joins import skew_safe_lookup_join

HOUR_KEY = ["hour", "location"]

TRAFFIC_DDL = (
    "hour timestamp, location string, enters bigint, exits bigint, events bigint"
)
OCCUPANCY_DDL = "location string, enter_total int, exit_total int, occupancy int"

_SKETCH_LOG2_ENTRIES = 13


def direction_counts() -> list[Column]:
    """Return the aggregate expressions for the `enters` and `exits` counts."""
    return [
        expr("count_if(event = 'enter') AS enters"),
        expr("count_if(event = 'exit') AS exits"),
    ]


def counter_increments() -> dict[str, Column]:
    """Return the per-event increments for the gate's enter and exit counters."""
    return {
        "enter_total": expr("int(event = 'enter')"),
        "exit_total": expr("int(event = 'exit')"),
    }


def crossings(events: DataFrame) -> DataFrame:
    """Filter to enter and exit events with a non-null timestamp and location."""
    return filter_with_time_and_location(events).filter("event IN ('enter', 'exit')")


def hourly_traffic(events: DataFrame, *extra: Column) -> DataFrame:
    """Count enters, exits and all events per UTC hour and location, plus any `extra` aggregates. Null keys are kept."""
    grouped = events.withColumn("hour", utc_hour()).groupBy(*HOUR_KEY)
    return grouped.agg(*direction_counts(), count("*").alias("events"), *extra)


def add_up_traffic(partial_counts: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial `hourly_traffic` aggregates computed over disjoint sets of events."""
    return partial_counts.groupBy(*HOUR_KEY).agg(
        *sums("enters", "exits", "events"), *extra
    )


def hourly_crossings(events: DataFrame) -> DataFrame:
    """Count enters, exits and total crossings for each hour and location with at least one crossing."""
    return hourly_traffic(crossings(events)).withColumnRenamed("events", "crossings")


def hourly_departures(events: DataFrame) -> DataFrame:
    """Count departures and arrivals for each hour and location with at least one crossing."""
    return hourly_crossings(events).selectExpr(
        *HOUR_KEY, "exits AS departures", "enters AS arrivals"
    )


def occupancy(events: DataFrame) -> DataFrame:
    """Compute occupancy per location as the maximum enter counter minus the maximum exit counter.

    This is a net flow: it can be negative and does not account for gate restarts. Partial results can be merged
    by applying this function to their union.
    """
    return (
        events.groupBy("location")
        .agg(
            F.max("enter_total").alias("enter_total"),
            F.max("exit_total").alias("exit_total"),
        )
        .withColumn("occupancy", expr("enter_total - exit_total"))
    )


def _cube_by_location_and_day(df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate per location and day, per location, per day and overall; `level` identifies the grouping set."""
    level = expr(
        "array('location_day', 'location', 'day', 'all')[int(grouping_id())] AS level"
    )
    cubed = df.cube("location", "day").agg(
        level, *(value.alias(name) for name, value in measures.items())
    )
    return cubed.select("level", "location", "day", *measures)


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Aggregate crossings per location and day, per location, per day and overall."""
    return _cube_by_location_and_day(
        hourly_crossings(events).withColumn("day", utc_day("hour")),
        enters=F.sum("enters"),
        exits=F.sum("exits"),
        net=F.sum("enters") - F.sum("exits"),
        active_hours=count("*"),
        peak_crossings=F.max("crossings"),
    )


def local_traffic_profile(events: DataFrame, harbors: DataFrame) -> DataFrame:
    """Count crossings by weekday (1 is Monday) and hour in each harbor's timezone, with their share of its traffic."""
    minute_counts = (
        crossings(events)
        .groupBy("location", period_start(MINUTE).alias("minute"))
        .agg(*direction_counts())
    )
    return (
        skew_safe_lookup_join(
            minute_counts, harbors_by_name(harbors, "timezone"), ["location"], "inner"
        )
        .withColumn(
            "clock",
            convert_timezone(lit("UTC"), col("timezone"), utc_timestamp_ntz("minute")),
        )
        .groupBy(
            "location",
            (weekday("clock") + 1).alias("weekday"),
            hour("clock").alias("local_hour"),
        )
        .agg(*sums("enters", "exits"))
        .withColumn(
            "share",
            expr("(enters + exits) / sum(enters + exits) OVER (PARTITION BY location)"),
        )
    )


def busiest_hours(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's `top_n` hours by crossings, ranked in `place`; ties go to the earlier hour."""
    rank_window = Window.partitionBy("location").orderBy(desc("crossings"), "hour")
    return (
        hourly_crossings(events)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )


def gap_filled_hourly_crossings(events: DataFrame) -> DataFrame:
    """Count enters and exits for every hour from a location's first crossing to its last, filling gaps with zeros."""
    hour_window = Window.partitionBy("location").orderBy("hour_no")
    return (
        hourly_crossings(events)
        .withColumn("hour_no", period_number(HOUR, "hour"))
        .withColumn("next_no", lead("hour_no").over(hour_window))
        .withColumn(
            "filled_no",
            expr("explode(sequence(hour_no, coalesce(next_no - 1, hour_no)))"),
        )
        .select(
            "location",
            timestamp_micros(col("filled_no") * micros(HOUR)).alias("hour"),
            expr("if(filled_no = hour_no, enters, 0) AS enters"),
            expr("if(filled_no = hour_no, exits, 0) AS exits"),
        )
    )


def rolling_traffic(events: DataFrame) -> DataFrame:
    """Return the gap-filled hourly series with rolling 24-hour totals, including the current hour."""
    rolling_window = (
        Window.partitionBy("location")
        .orderBy("hour")
        .rowsBetween(-23, Window.currentRow)
    )
    return (
        gap_filled_hourly_crossings(events)
        .withColumns(
            {
                "enters_24h": F.sum("enters").over(rolling_window),
                "exits_24h": F.sum("exits").over(rolling_window),
            }
        )
        .withColumn("net_24h", expr("enters_24h - exits_24h"))
    )


def traffic_surges(
    events: DataFrame, min_crossings: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find hours with more than `factor` times the location's median crossings for that hour of day."""
    baseline_window = Window.partitionBy("location", hour(utc_timestamp_ntz("hour")))
    return (
        gap_filled_hourly_crossings(events)
        .selectExpr("location", "hour", "enters + exits AS crossings")
        .withColumns(
            {
                "baseline": median("crossings").over(baseline_window),
                "baseline_days": count("*").over(baseline_window),
            }
        )
        .filter(
            (col("crossings") >= min_crossings)
            & (col("crossings") > col("baseline") * factor)
        )
    )


def daily_track_sketches(events: DataFrame) -> DataFrame:
    """Compute the crossing count and a mergeable sketch of distinct tracks per location and day.

    A theta sketch keeps the smallest hashes, so it is exact for small sets and unaffected by row order or duplicates.
    """
    sketch = theta_sketch_agg(xxhash64("location", "track_id"), _SKETCH_LOG2_ENTRIES)
    grouped = (
        crossings(events)
        .filter("track_id IS NOT NULL")
        .groupBy("location", utc_day().alias("day"))
    )
    return grouped.agg(count("*").alias("crossings"), sketch.alias("sketch"))


def estimate_distinct_tracks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tracks per location and day, per location, per day and overall from the daily sketches."""
    track_estimate = theta_sketch_estimate(
        theta_union_agg("sketch", _SKETCH_LOG2_ENTRIES)
    )
    return _cube_by_location_and_day(
        sketches, crossings=F.sum("crossings"), tracks=track_estimate
    )
