"""Operators that process each location's ship events in time order.

To avoid sorting a location's full history in one task, events are sorted within an hour or a short time bucket, and
only one row per hour or bucket is sorted across the location.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from wakeline.functions.columns import sums
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    period_number,
    utc_hour,
)
from wakeline.operators.events import filter_with_time_and_location
from wakeline.operators.traffic import (
    HOUR_KEY,
    crossings,
    direction_counts,
    counter_increments,
)
from wakeline.plans.ordered import SlicedWindow
from wakeline.plans.scratch import materialize

CROSSING_KEY = ["location", "ts", "event", "track_id"]


def deduplicate_crossings(events: DataFrame) -> DataFrame:
    """Return the distinct crossings, removing stored and re-sent duplicates."""
    return crossings(events).select(*CROSSING_KEY).distinct()


def running_occupancy(counted: DataFrame) -> DataFrame:
    """Recompute each location's counters and occupancy at every crossing timestamp. Input is not deduplicated."""
    increments = counter_increments()
    return (
        SlicedWindow(["location"], "hour", ["ts"])
        .running_sums(counted.withColumn("hour", utc_hour()), **increments)
        .groupBy(*HOUR_KEY, "ts", *increments)
        .agg(*direction_counts())
        .selectExpr(
            "location",
            "ts",
            "enters",
            "exits",
            *increments,
            "enter_total - exit_total AS occupancy"
        )
    )


def _is_restart(prev: Column, curr: Column) -> Column:
    """Return 1 if either counter decreased between the two structs, otherwise 0."""
    has_decreased = (curr["enter_total"] < prev["enter_total"]) | (
        curr["exit_total"] < prev["exit_total"]
    )
    return when(has_decreased, 1).otherwise(0)


def _run_aggregates() -> list[Column]:
    max_totals = (F.max(name).alias(name) for name in ("enter_total", "exit_total"))
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *sums("records"),
        *max_totals,
    ]


def counter_runs(events: DataFrame) -> DataFrame:
    """Split each location's history into runs wherever a counter decreases, which indicates a gate restart.

    Returns one row per run. `unseen` is the number of events the counters report minus the records received.
    """
    window = SlicedWindow(["location"], "hour", ["ts", "enter_total", "exit_total"])
    counters = struct("enter_total", "exit_total")
    opening_counters = expr(
        "struct(min(enter_total) AS enter_total, min(exit_total) AS exit_total) AS opening"
    )
    partial_runs = (
        filter_with_time_and_location(events)
        .filter("enter_total IS NOT NULL AND exit_total IS NOT NULL")
        .select(*CROSSING_KEY, "enter_total", "exit_total")
        .distinct()
        .withColumns(
            {
                "hour": utc_hour(),
                "first_ts": col("ts"),
                "last_ts": col("ts"),
                "records": lit(1),
            }
        )
        .withColumn("restart", _is_restart(lag(counters).over(window.rows), counters))
        .withColumn("piece_no", F.sum("restart").over(window.rows))
        .groupBy(*HOUR_KEY, "piece_no")
        .agg(*_run_aggregates(), opening_counters)
    )
    partial_runs = materialize(partial_runs)
    cumulative_restarts = F.sum(expr("restart + last_piece_no")).over(window.slices)
    hourly_offsets = (
        partial_runs.groupBy(*HOUR_KEY)
        .agg(
            min_by("opening", "piece_no").alias("opening"),
            max_by(counters, "piece_no").alias("closing"),
            F.max("piece_no").alias("last_piece_no"),
        )
        .withColumn(
            "restart", _is_restart(lag("closing").over(window.slices), col("opening"))
        )
        .select(
            *HOUR_KEY,
            (cumulative_restarts - col("last_piece_no") + 1).alias("first_run_no")
        )
    )
    return (
        partial_runs.join(hourly_offsets, HOUR_KEY, "left")
        .groupBy("location", expr("first_run_no + piece_no AS run_no"))
        .agg(*_run_aggregates())
        .withColumn("occupancy", expr("bigint(enter_total) - exit_total"))
        .withColumn("unseen", expr("bigint(enter_total) + exit_total - records"))
    )


def round_trips(
    events: DataFrame, max_stay: timedelta = HOUR, slice_length: timedelta = 3 * HOUR
) -> DataFrame:
    """Pair each enter with an exit of the same track that directly follows it within `max_stay`.

    Each track's history is partitioned into slices of `slice_length`, each with a lookahead of `max_stay`.
    """
    event_slice = period_number(slice_length)
    window = Window.partitionBy("track_id", "slice", "location").orderBy("ts", "event")
    exited_at = lead(when(col("event") == "exit", col("ts"))).over(window)
    stay_micros = micros_between("ts", "exited_at")
    return (
        deduplicate_crossings(events.filter("track_id IS NOT NULL"))
        .withColumn(
            "slice",
            explode(
                sequence(period_number(slice_length, shift=-max_stay), event_slice)
            ),
        )
        .withColumn("exited_at", exited_at)
        .filter(
            (col("event") == "enter")
            & (col("slice") == event_slice)
            & (stay_micros <= micros(max_stay))
        )
        .withColumn("stay_seconds", stay_micros / micros(SECOND))
        .selectExpr(
            "location", "track_id", "ts AS entered_at", "exited_at", "stay_seconds"
        )
    )


def traffic_bursts(events: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Sessionize each location's crossings into bursts with no gap longer than `max_gap`.

    Crossings in the same `max_gap`-sized time bucket always share a burst, so only one row per bucket is sorted.
    """
    window = Window.partitionBy("location").orderBy("slot")
    return (
        deduplicate_crossings(events)
        .groupBy("location", period_number(max_gap).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *direction_counts()
        )
        .withColumn(
            "starts",
            micros_between(lag("last_ts").over(window), "first_ts") > micros(max_gap),
        )
        .withColumn("burst", count_if("starts").over(window))
        .groupBy("location", "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sums("enters", "exits")
        )
        .drop("burst")
    )
