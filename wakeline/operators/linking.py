"""IoU tracking: link boxes in consecutive frames into tracks, and aggregate tracks into gate sightings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull, lit, when

from wakeline.functions.geometry import CORNERS, intersection_over_union
from wakeline.operators.episodes import SPAN_MEASURES, last_point_measures, of_points
from wakeline.operators.gate import ZONE_VISIT_MEASURES
from wakeline.operators.ticks import (
    FRAME_KEY,
    join_valid_frames,
    with_foot_points,
    with_tick_range,
)
from wakeline.operators.zones import classify_zones
from wakeline.plans.graphs import resolve_chains
from wakeline.plans.grid import left_join_overlapping
from wakeline.plans.joins import select_best_matches
from wakeline.plans.ordered import SlicedWindow
from wakeline.plans.scratch import materialize

BLOCK_KEY = ["camera_id", "block"]

# Frame columns required by `link_tracks`.
LINKING_COLUMNS = [*FRAME_KEY, "error", "next_tick", "block"]


def chains_as_tracks(chains: DataFrame) -> DataFrame:
    """Convert resolved box chains to tracks with `first_det_id` (the ID of the earliest box) and `point_no`."""
    renamed = chains.withColumnsRenamed({"node": "det_id", "root": "first_det_id"})
    return renamed.withColumn("point_no", col("depth") + 1).drop("depth")


def resolve_tracks(boxes: DataFrame) -> DataFrame:
    """Follow `parent` links to add `first_det_id` and `point_no`. `parent` is returned as `previous_det_id`."""
    nodes = boxes.withColumnRenamed("det_id", "node").withColumn(
        "previous_det_id", col("parent")
    )
    return chains_as_tracks(resolve_chains(nodes, BLOCK_KEY, ["tick"]))


def link_tracks(boxes: DataFrame, frames: DataFrame, min_iou: float = 0.2) -> DataFrame:
    """Link boxes in consecutive frames into tracks by mutual best match, with an IoU of at least `min_iou`.

    `frames` comes from `sequence_frames`, and its columns are joined onto the boxes. A failed or empty frame ends
    all tracks of its camera.
    """
    frame_boxes = materialize(
        join_valid_frames(boxes.drop("score"), frames.drop("frame_index", "at_border"))
    )
    previous_boxes = frame_boxes.selectExpr(
        "det_id", "camera_id", *CORNERS, "next_tick AS tick"
    )
    iou = intersection_over_union("a", "b")
    candidates = left_join_overlapping(
        frame_boxes, previous_boxes, FRAME_KEY, iou >= min_iou
    ).select(
        *(f"a.{name}" for name in frame_boxes.columns),
        col("b.det_id").alias("parent"),
        when(isnotnull("b.det_id"), iou).alias("overlap"),
    )
    # Competing candidates share a frame, so one shuffle by block covers both rankings and track resolution.
    matches = select_best_matches(
        candidates.repartition(*BLOCK_KEY),
        own_key=["det_id", *BLOCK_KEY],
        own_order=[desc_nulls_last("overlap"), "parent"],
        partner_key=["parent", *BLOCK_KEY],
        partner_order=[desc("overlap"), "det_id"],
    )
    return resolve_tracks(
        matches.selectExpr(
            *frame_boxes.columns, "if(is_mutual, parent, NULL) AS parent"
        )
    )


def track_sightings(
    track_boxes: DataFrame, zones: DataFrame, *last_columns: str
) -> DataFrame:
    """Return one gate sighting per track, keyed by `first_det_id`, with its last box and that box's `last_columns`."""
    frame_boxes = track_boxes.withColumns(
        {f"frame_{name}": col(name) for name in CORNERS}
    )
    points = classify_zones(with_foot_points(frame_boxes), zones)
    passthrough = {name: name for name in ("det_id", "width", *last_columns)}
    last_box = last_point_measures(
        **passthrough, **{name: f"frame_{name}" for name in CORNERS}
    )
    return points.groupBy("camera_id", "first_det_id").agg(
        *of_points(SPAN_MEASURES | ZONE_VISIT_MEASURES | last_box)
    )


def assign_track_ids(sightings: DataFrame, counts: Column | None = None) -> DataFrame:
    """Add `track_id`, a per-camera running count of sightings in start order.

    If the `counts` predicate is given, only matching sightings increment the count. Scans `sightings` twice.
    """
    increment = lit(1) if counts is None else counts.cast("int")
    window = SlicedWindow(["camera_id"], "tick_range", ["first_tick", "first_det_id"])
    numbered = window.running_sums(
        with_tick_range(sightings, "first_tick"), track_id=increment
    )
    return numbered.select(*sightings.columns, col("track_id").cast("int"))
