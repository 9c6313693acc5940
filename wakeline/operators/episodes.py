"""Sessionization of tracks into episodes: runs of consecutive frames that contain the same track id.

A moored boat can keep one track for weeks, so a full track is never sorted. Points are instead sorted within blocks
of frames to form episode segments; only a segment that touches a block boundary can be part of a longer episode.
Input points must come from frames processed by `sequence_frames`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    row_number,
    struct,
    when,
    xxhash64,
)

from wakeline.operators.ticks import (
    DISPLAY_WIDTH,
    FRAME_KEY,
    join_valid_frames,
    with_foot_points,
)
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.ordered import earlier
from wakeline.plans.scratch import materialize

TRACK_KEY = ["camera_id", "track_id"]


class EpisodeMeasure(NamedTuple):
    """An episode column defined by two SQL aggregates: a partial one over points, and one that merges segments."""

    of_points: str
    of_pieces: str


def first_point_measures(**columns: str) -> dict[str, EpisodeMeasure]:
    """Build measures that take each column's value at the first point of an episode."""
    return {
        name: EpisodeMeasure(f"min_by({expr}, tick)", f"min_by({name}, first_tick)")
        for name, expr in columns.items()
    }


def last_point_measures(**columns: str) -> dict[str, EpisodeMeasure]:
    """Build measures that take each column's value at the last point of an episode."""
    return {
        name: EpisodeMeasure(f"max_by({expr}, tick)", f"max_by({name}, last_tick)")
        for name, expr in columns.items()
    }


SPAN_MEASURES = {
    "first_tick": EpisodeMeasure("min(tick)", "min(first_tick)"),
    "last_tick": EpisodeMeasure("max(tick)", "max(last_tick)"),
    **first_point_measures(first_ts="ts"),
    **last_point_measures(last_ts="ts"),
    "points": EpisodeMeasure("count(*)", "sum(points)"),
    **last_point_measures(closing_tick="next_tick", closing_ts="next_ts"),
}


def of_points(measures: Mapping[str, EpisodeMeasure]) -> list[Column]:
    """Return the point-level aggregate expressions for `measures`."""
    return [
        F.expr(f"{measure.of_points} AS {name}") for name, measure in measures.items()
    ]


def track_points(
    track_boxes: DataFrame, frames: DataFrame, display_width: int | None = DISPLAY_WIDTH
) -> DataFrame:
    """Deduplicate tracker boxes, join them to valid frames and add their foot points."""
    # Repartition by frame so that the deduplication and the join share one shuffle.
    return with_foot_points(
        join_valid_frames(track_boxes.repartition(*FRAME_KEY).distinct(), frames),
        display_width,
    )


def _partition_by_track_and_block(points: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return points repartitioned by track and block, and a matching window that sorts on a cheap hash first."""
    keys = [*TRACK_KEY, "block"]
    hashed = points.repartition(*keys).withColumn("key_hash", xxhash64(*keys))
    return hashed, Window.partitionBy("key_hash", *keys).orderBy("frame_index")


def _segment_position_aggregates() -> list[Column]:
    return [
        F.max("frame_index").alias("last_index"),
        bool_or("at_border").alias("at_border"),
    ]


def _episode_number(segment_window: WindowSpec) -> Column:
    """Return a gaps-and-islands id: the running count of uncovered frames, shared only by contiguous segments."""
    return col("last_index") - F.sum("points").over(
        segment_window.orderBy("last_index")
    )


def episodes(
    points: DataFrame, measures: Mapping[str, EpisodeMeasure] | None = None
) -> DataFrame:
    """Aggregate points into one row per episode, with `SPAN_MEASURES` and any additional `measures`.

    `closing_tick` is the first frame without the track, or null while the episode is still open.
    """
    measures = SPAN_MEASURES | dict(measures or {})
    points, block_window = _partition_by_track_and_block(points)
    return (
        points.withColumn("piece", col("frame_index") - row_number().over(block_window))
        .groupBy(*TRACK_KEY, "block", "piece")
        .agg(*of_points(measures), *_segment_position_aggregates())
        .withColumn("inside_block", F.expr("if(at_border, NULL, block)"))
        .withColumn(
            "episode", _episode_number(Window.partitionBy(*TRACK_KEY, "inside_block"))
        )
        .groupBy(*TRACK_KEY, "inside_block", "episode")
        .agg(
            *(
                F.expr(f"{measure.of_pieces} AS {name}")
                for name, measure in measures.items()
            )
        )
        .drop("inside_block", "episode")
    )


def with_episode(
    points: DataFrame, columns: Sequence[str], **last_tick_where: Column
) -> DataFrame:
    """Return each point's track key, tick and `columns`, along with the `first_tick` of its episode.

    Each `name=condition` adds a column with the latest preceding tick in the episode where the condition was true.
    """
    points, block_window = _partition_by_track_and_block(points)
    tick_exprs = {
        name: when(condition, col("tick"))
        for name, condition in last_tick_where.items()
    }
    last_match_ticks = {
        name: F.max(expr).over(earlier(block_window))
        for name, expr in tick_exprs.items()
    }
    segmented = materialize(
        points.withColumns(
            {"index_before": lag("frame_index").over(block_window), **last_match_ticks}
        )
        .withColumn(
            "piece",
            F.max(F.expr("if(index_before + 1 = frame_index, NULL, tick)")).over(
                block_window
            ),
        )
        .withColumns(
            {name: when(col(name) >= col("piece"), col(name)) for name in tick_exprs}
        )
        .select(
            *TRACK_KEY,
            "tick",
            *columns,
            "frame_index",
            "at_border",
            "piece",
            *tick_exprs,
        )
    )

    preceding_segments = earlier(
        Window.partitionBy(*TRACK_KEY, "episode").orderBy("piece")
    )
    carryover_cols = [F.min("piece").over(preceding_segments).alias("first_tick")]
    carryover_cols += [
        F.max(name).over(preceding_segments).alias(name) for name in tick_exprs
    ]
    continuations = (
        segmented.groupBy(*TRACK_KEY, "piece")
        .agg(
            count("*").alias("points"),
            *_segment_position_aggregates(),
            *(F.max(tick_exprs[name]).alias(name) for name in tick_exprs),
        )
        .filter("at_border")
        .withColumn("episode", _episode_number(Window.partitionBy(*TRACK_KEY)))
        .select(*TRACK_KEY, "piece", struct(*carryover_cols).alias("carried"))
        .filter("carried.first_tick IS NOT NULL")
    )
    return segmented.join(
        broadcast_if_small(continuations), [*TRACK_KEY, "piece"], "left"
    ).select(
        *TRACK_KEY,
        "tick",
        *columns,
        coalesce("carried.first_tick", "piece").alias("first_tick"),
        *(coalesce(name, f"carried.{name}").alias(name) for name in tick_exprs),
    )
