"""Detect harbor enter and exit events from a boat's movement through the gate zones.

A boat enters when it is first seen in the mouth and then reaches the inner basin. It exits when it is last seen in
the mouth after having been inside. Points outside both zones keep a sighting open but trigger no event. These rules
need only the first and last tick in each zone, so they run as an aggregation rather than a loop over frames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    when,
)

from wakeline.functions.columns import sums
from wakeline.operators.episodes import (
    TRACK_KEY,
    EpisodeMeasure,
    episodes,
    of_points,
    track_points,
    with_episode,
)
from wakeline.operators.ticks import CAMERA_WINDOW, with_tick_range
from wakeline.operators.traffic import counter_increments
from wakeline.operators.zones import classify_zones
from wakeline.plans.scratch import materialize
from wakeline.schemas import CROSSING_COLUMNS, CROSSING_DDL

EVENT_COLUMNS = ["camera_id", "tick", "ts", *CROSSING_COLUMNS]
EVENT_DDL = f"camera_id string, tick bigint, ts timestamp, {CROSSING_DDL}"

ZONE_VISIT_MEASURES = {
    "first_mouth": EpisodeMeasure(
        "min(if(zone = 'mouth', tick, NULL))", "min(first_mouth)"
    ),
    "last_mouth": EpisodeMeasure(
        "max(if(zone = 'mouth', tick, NULL))", "max(last_mouth)"
    ),
    "first_inner": EpisodeMeasure(
        "min(if(zone = 'inner', tick, NULL))", "min(first_inner)"
    ),
    "last_inner": EpisodeMeasure(
        "max(if(zone = 'inner', tick, NULL))", "max(last_inner)"
    ),
    "inner_ts": EpisodeMeasure(
        "min_by(ts, if(zone = 'inner', tick, NULL))", "min_by(inner_ts, first_inner)"
    ),
}

_ENTER_CONDITION = "first_mouth < first_inner"
_EXIT_CONDITION = "last_mouth > last_inner"
_ZONE_CHANGE_CONDITION = "zone != 'unknown' AND zone != zone_from"


def zoned_points(
    track_boxes: DataFrame, frames: DataFrame, zones: DataFrame
) -> DataFrame:
    """Convert tracker boxes to foot points with their frame's columns and their `zone`."""
    return classify_zones(track_points(track_boxes, frames), zones)


def aggregate_sightings(points: DataFrame) -> DataFrame:
    """Aggregate zoned points into episodes with the `ZONE_VISIT_MEASURES` columns."""
    return episodes(points, ZONE_VISIT_MEASURES)


def gate_events(sightings: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive enter and exit events from sightings, keeping `extra_columns`. Open sightings emit no exit yet."""
    enter = "struct(first_inner AS tick, inner_ts AS ts, 'enter' AS event, 'mouth' AS zone_from, 'inner' AS zone_to)"
    exit_ = "struct(closing_tick AS tick, closing_ts AS ts, 'exit' AS event, 'inner' AS zone_from, 'mouth' AS zone_to)"
    events = array(
        when(expr(_ENTER_CONDITION), expr(enter)),
        when(expr(_EXIT_CONDITION), expr(exit_)),
    )
    return sightings.select(*TRACK_KEY, *extra_columns, inline(events)).filter(
        "tick IS NOT NULL"
    )


def with_running_totals(events: DataFrame) -> DataFrame:
    """Add per-camera running totals as of the end of each tick, so events in the same tick share the same totals.

    Scans `events` twice.
    """
    increments = counter_increments()
    with_totals = CAMERA_WINDOW.running_sums(with_tick_range(events), **increments)
    return with_totals.select(
        *events.columns, *(col(name).cast("int") for name in increments)
    )


def gate_crossings(points: DataFrame) -> DataFrame:
    """Convert zoned points to enter and exit events with running totals."""
    return with_running_totals(
        materialize(gate_events(aggregate_sightings(points)))
    ).select(*EVENT_COLUMNS)


def _with_zone_history(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the episode's `first_tick`, and `from_tick` and `zone_from` of its previous point in a known zone."""
    zone = col("zone")
    zone_from = expr(
        "CASE from_tick WHEN mouth_before THEN 'mouth' WHEN inner_before THEN 'inner' END"
    )
    return (
        with_episode(
            points,
            ["zone", *extra_columns],
            mouth_before=zone == "mouth",
            inner_before=zone == "inner",
        )
        .withColumn("from_tick", greatest("mouth_before", "inner_before"))
        .withColumn("zone_from", zone_from)
    )


def zone_transitions(points: DataFrame) -> DataFrame:
    """Return every transition between the mouth and the inner basin within an episode."""
    transitions = _with_zone_history(points, "ts").filter(_ZONE_CHANGE_CONDITION)
    return transitions.selectExpr(
        *TRACK_KEY,
        "tick",
        "ts",
        "first_tick",
        "from_tick",
        "zone_from",
        "zone AS zone_to",
    )


def track_phases(points: DataFrame) -> DataFrame:
    """Label each point in a known zone with its `phase`: `approaching`, `inside` or `leaving`."""
    mouth_phase = when(isnull("inner_before"), "approaching").otherwise("leaving")
    phase = when(col("zone") == "inner", "inside").otherwise(mouth_phase)
    known_zone_points = _with_zone_history(points).filter("zone != 'unknown'")
    return known_zone_points.select(
        *TRACK_KEY, "tick", "first_tick", "zone", phase.alias("phase")
    )


def _outcome() -> Column:
    has_entered = expr(_ENTER_CONDITION)
    has_exited = expr(_EXIT_CONDITION)
    return (
        when(isnull("first_inner") & isnull("first_mouth"), "unzoned")
        .when(isnull("first_inner"), "passed_by")
        .when(isnull("first_mouth"), "stayed_inside")
        .when(has_entered & has_exited, "round_trip")
        .when(has_entered, "arrived")
        .when(has_exited, "left")
        .otherwise("turned_back")
    )


def passage_outcomes(points: DataFrame) -> DataFrame:
    """Count episodes by camera and outcome, including open episodes."""
    return (
        _with_zone_history(points, "ts", "next_tick")
        .groupBy(*TRACK_KEY, "first_tick")
        .agg(
            *of_points(ZONE_VISIT_MEASURES),
            count_if(isnull("next_tick")).alias("open_episodes"),
            count("*").alias("points"),
            count_if(expr(_ZONE_CHANGE_CONDITION)).alias("zone_changes"),
        )
        .groupBy("camera_id", _outcome().alias("outcome"))
        .agg(
            count("*").alias("episodes"),
            *sums("open_episodes", "points", "zone_changes"),
        )
    )
