"""Evaluate the trackers using camera-assigned track ids as ground truth."""

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from wakeline.functions.columns import sums
from wakeline.functions.geometry import CORNERS
from wakeline.functions.times import SECOND, micros, micros_between
from wakeline.operators.episodes import TRACK_KEY
from wakeline.operators.linking import LINKING_COLUMNS, link_tracks
from wakeline.operators.motion import VIDEO_TRACKER, track_by_motion
from wakeline.operators.ticks import FRAME_KEY, join_valid_frames, with_tick_range
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.ordered import SlicedWindow
from wakeline.plans.scratch import materialize

_TRACK_WINDOW = SlicedWindow(TRACK_KEY, "tick_range", ["tick"])
_RESULT_KEY = ["camera_id", "tracker"]
# Id-only rows are narrow, so a broadcast of this size takes only tens of megabytes.
_MAX_BROADCAST_IDS = 2_000_000


def _assign_detection_ids(boxes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Add `det_id`, ordered by `track_id` within a frame, and `boat_parent`, the id of the boat's previous box.

    A boat's first box is its own parent, which avoids a hot join key. Boxes without a `track_id` have a null
    parent. Only a track's first and last box in each `tick_range` are compared across ranges.
    """

    def get_parent_id(window: WindowSpec) -> Column:
        gap = unix_micros("ts") - unix_micros(lag("ts").over(window))
        return when(gap <= micros(max_gap), lag("det_id").over(window))

    range_window = _TRACK_WINDOW.rows
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("tick", "det_id")
    partitioned = with_tick_range(boxes).repartition("tick_range", "camera_id")
    sorted_boxes = partitioned.sortWithinPartitions("tick_range", *TRACK_KEY, "tick")
    linked = sorted_boxes.withColumn(
        "det_id", monotonically_increasing_id()
    ).withColumns(
        {
            "boat_parent": get_parent_id(range_window),
            "opens": isnull(lag("det_id").over(range_window)),
            "closes": isnull(lead("det_id").over(range_window)),
        }
    )
    linked = materialize(linked)
    boundaries = linked.filter("opens OR closes").select(
        "det_id", "opens", get_parent_id(track_window).alias("across")
    )
    boundary_links = broadcast_if_small(
        boundaries.filter("opens AND across IS NOT NULL").drop("opens"),
        _MAX_BROADCAST_IDS,
    )
    parent = when(isnotnull("track_id"), coalesce("boat_parent", "across", "det_id"))
    return linked.join(boundary_links, "det_id", "left").select(
        *boxes.columns, "det_id", parent.alias("boat_parent")
    )


def _boats_of(wanted: DataFrame, boxes: DataFrame) -> DataFrame:
    """Map each `det_id` in `wanted` to its `boat`, the id of the boat's first box. `boxes` must have `boat_parent`."""
    flagged = boxes.join(wanted.withColumn("is_wanted", lit(True)), "det_id", "left")
    flagged = flagged.selectExpr(
        "det_id", *TRACK_KEY, "tick", "is_wanted", "boat_parent = det_id AS is_first"
    )
    first_box = when(col("is_first"), struct("tick", "det_id"))
    relevant_boxes = materialize(
        with_tick_range(flagged.filter("is_wanted OR is_first"))
    )
    forward_filled = _TRACK_WINDOW.greatest_before(
        relevant_boxes, earlier=first_box
    ).filter("is_wanted")
    return materialize(
        forward_filled.select(
            "det_id", coalesce(first_box, "earlier")["det_id"].alias("boat")
        )
    )


def _count_tracking_errors(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count boxes, boats, tracks and tracking errors per camera and tracker.

    A box is correct if its predicted and ground-truth predecessors match, and a track's first box can be scored
    from its own row. Only the few remaining mismatches need their predecessors looked up.
    """
    mismatches = materialize(points.filter("previous_det_id != boat_parent"))
    ids = mismatches.select(
        explode(array("det_id", "previous_det_id", "boat_parent")).alias("det_id")
    )
    lookup_ids = broadcast_if_small(ids.distinct(), _MAX_BROADCAST_IDS)
    boats = _boats_of(lookup_ids, boxes)
    tracks = points.join(lookup_ids, "det_id", "semi")
    parent_tracks = tracks.selectExpr(
        "tracker", "det_id AS boat_parent", "first_det_id AS earlier_track"
    )
    mismatch_counts = (
        mismatches.join(parent_tracks, ["tracker", "boat_parent"], "left")
        .join(boats, "det_id", "left")
        .join(boats.toDF("previous_det_id", "earlier_boat"), "previous_det_id", "left")
        .selectExpr(
            *_RESULT_KEY,
            "int(earlier_track != first_det_id) switches",
            "int(earlier_boat != boat) joins",
        )
    )
    base_counts = points.selectExpr(
        *_RESULT_KEY,
        "1 AS boxes",
        "int(boat_parent = det_id) AS boats",
        "int(previous_det_id IS NULL) AS tracks",
        "int(previous_det_id IS NULL AND boat_parent != det_id) AS switches",
    )
    all_counts = base_counts.unionByName(mismatch_counts, allowMissingColumns=True)
    return all_counts.groupBy(*_RESULT_KEY).agg(
        *sums("boxes", "boats", "tracks", "switches", "joins")
    )


def compare_trackers(
    track_boxes: DataFrame, frames: DataFrame, max_gap: timedelta = 2 * SECOND
) -> DataFrame:
    """Run the overlap and motion trackers on the boxes and count each tracker's errors per camera.

    A ground-truth boat is a run of one `track_id` with no gap longer than `max_gap`. `switches` counts a boat's
    consecutive boxes assigned to different tracks, and `joins` counts a track's consecutive boxes that belong to
    different boats. `frames` is the output of `sequence_frames`.
    """
    frames = materialize(frames.drop("width", "at_border"))
    deduplicated = join_valid_frames(
        track_boxes.repartition(*FRAME_KEY).distinct(),
        frames.select(*FRAME_KEY, "ts", "error"),
    )
    corners = (col(name).cast("int") for name in CORNERS)
    boxes = _assign_detection_ids(
        deduplicated.select(*FRAME_KEY, "track_id", "ts", *corners, "score"), max_gap
    )

    detections = boxes.drop("track_id", "ts")
    motion_config = replace(
        VIDEO_TRACKER,
        confident_score=-math.inf,
        max_missed_seconds=max_gap.total_seconds(),
    )
    overlap_points, motion_points = run_concurrently(
        boxes.sparkSession,
        lambda: link_tracks(detections, frames.select(*LINKING_COLUMNS)),
        lambda: track_by_motion(detections, frames.drop("block"), motion_config),
    )
    link_cols = [
        "camera_id",
        "det_id",
        "boat_parent",
        "previous_det_id",
        "first_det_id",
    ]
    points = overlap_points.selectExpr(*link_cols, "'overlap' AS tracker")
    points = points.union(motion_points.selectExpr(*link_cols, "'motion' AS tracker"))
    return _count_tracking_errors(points.filter("boat_parent IS NOT NULL"), boxes)
