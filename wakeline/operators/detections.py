"""Post-processing of raw per-tile detections into one bounding box per boat and frame."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    expr,
    min_by,
    nullif,
    struct,
    when,
)

from wakeline.functions.columns import all_not_null
from wakeline.functions.geometry import CORNERS, has_area, intersection_over_union
from wakeline.operators.ticks import FRAME_KEY
from wakeline.plans.chunks import map_chunks, append_columns
from wakeline.plans.graphs import connected_components, merge_component_labels
from wakeline.plans.grid import (
    CELL_KEY,
    cell_index,
    explode_to_cells,
    filter_uncovered_boxes,
)
from wakeline.plans.joins import broadcast_if_small

# The COCO class id for boats, and the minimum confidence score for a detection.
BOAT_CLASS = 8
MIN_SCORE = 0.35

BOX_COLUMNS = ["det_id", "camera_id", "tick", *CORNERS, "score"]

SMALL_FRAME_BOXES = 128

_PAIR_BATCH_SIZE = 250_000
# Limits a batch to about two million pairs, even if all boxes in every small frame overlap.
_FUSION_BATCH_SIZE = 30_000


def extract_boat_boxes(
    detections: DataFrame,
    min_score: float = MIN_SCORE,
    class_ids: Sequence[int] = (BOAT_CLASS,),
) -> DataFrame:
    """Filter to confident boat detections and convert their corners from tile to integer frame coordinates."""
    boats = detections.filter(
        col("class_id").isin(*class_ids) & (col("score") >= min_score)
    )
    corners = {name: expr(f"int({name} + tile_{name[0]})") for name in CORNERS}
    return boats.withColumns(corners).drop("tile_x", "tile_y", "class_id")


def _deduplicate_boxes(boxes: DataFrame) -> DataFrame:
    """Deduplicate re-sent boxes, keeping the lowest id, so that duplicates are never joined to each other.

    The `boxes` column counts the copies. Zero-area boxes do not even overlap their duplicates, so all are kept.
    """
    dedup_key = [
        *FRAME_KEY,
        *CORNERS,
        "score",
        when(~has_area(), col("det_id")).alias("_alone"),
    ]
    return (
        boxes.groupBy(*dedup_key)
        .agg(F.min("det_id").alias("det_id"), count("*").alias("boxes"))
        .drop("_alone")
    )


def _validate_overlap_threshold(threshold: float) -> None:
    if threshold < 0.5:
        raise ValueError(
            f"Boxes are matched by their centres, which needs an overlap of at least 0.5, not {threshold}"
        )


def suppress_overlapping_boxes(boxes: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """Drop boxes with IoU >= `min_iou` against a higher-ranked box (by score, then lower id) in the same frame."""
    _validate_overlap_threshold(min_iou)
    is_outranked = expr(
        "b.score > a.score OR b.score = a.score AND b.det_id < a.det_id"
    )
    deduped = _deduplicate_boxes(boxes).select(*BOX_COLUMNS)
    return filter_uncovered_boxes(
        deduped,
        FRAME_KEY,
        is_outranked & (intersection_over_union("a", "b") >= min_iou),
    )


def _is_fragment_of(a: np.ndarray, b: np.ndarray, min_share: float) -> np.ndarray:
    area_a, area_b = ((boxes[:, 2:] - boxes[:, :2]).prod(axis=1) for boxes in (a, b))
    intersection = np.maximum(
        np.minimum(a[:, 2:], b[:, 2:]) - np.maximum(a[:, :2], b[:, :2]), 0
    ).prod(axis=1)
    return (
        (area_a <= area_b) & (intersection > 0) & (intersection >= area_a * min_share)
    )


def _connect_boxes_in_cells(chunk: pa.Table, min_share: float) -> pa.Table:
    """Add `neighbour`: the first box of each box's connected component within its grid cell.

    Boxes in a cell must be sorted by x centre. Each box scans the centres within its x range, skipping runs that are
    already in its component, so dense clusters need only a few comparisons per box.
    """
    corners = np.column_stack([chunk[name].to_numpy() for name in CORNERS]).astype(
        float
    )
    camera_idx = chunk["camera_id"].combine_chunks().dictionary_encode().indices
    keys = np.column_stack([camera_idx, *(chunk[name] for name in ("tick", *CELL_KEY))])
    offset = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)]) * 2.0**32
    centres = offset + (corners[:, 0] + corners[:, 2]) / 2
    cursor = centres.searchsorted(offset + corners[:, 0])
    stop = centres.searchsorted(offset + corners[:, 2], "right")
    components = np.arange(len(chunk))
    while len(active := np.flatnonzero(cursor < stop)):
        pair_counts = np.minimum(
            stop[active] - cursor[active], _PAIR_BATCH_SIZE // len(active) + 1
        )
        larger = np.repeat(active, pair_counts)
        smaller = np.repeat(
            cursor[active] - (np.cumsum(pair_counts) - pair_counts), pair_counts
        ) + np.arange(len(larger))
        matches = _is_fragment_of(corners[smaller], corners[larger], min_share)
        components = merge_component_labels(
            components, smaller[matches], larger[matches]
        )
        cursor[active] += pair_counts
        connected = np.flatnonzero(
            (cursor < stop) & (components.take(cursor, mode="clip") == components)
        )
        run_ends = np.append(np.flatnonzero(np.diff(components)) + 1, len(chunk))
        cursor[connected] = run_ends[run_ends.searchsorted(cursor[connected], "right")]
    return append_columns(chunk, neighbour=chunk["node"].take(components))


def build_fragment_edges(boxes: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Build the (`node`, `neighbour`) edges connecting boxes that `fuse_boxes` merges, plus a self-loop per box.

    Each box has at most one edge per grid cell it touches, regardless of how many boxes it matches.
    """
    _validate_overlap_threshold(min_share)
    keys = [*FRAME_KEY, *CELL_KEY]
    cell_boxes = explode_to_cells(
        _deduplicate_boxes(boxes).withColumnRenamed("det_id", "node")
    )
    cell_boxes = cell_boxes.withColumn("centre", expr("bigint(x1) + x2"))
    connect = partial(_connect_boxes_in_cells, min_share=min_share)
    edges = map_chunks(
        cell_boxes,
        keys,
        [*keys, "centre", "node"],
        connect,
        "neighbour bigint",
        split_groups=False,
    )
    is_first_cell = (col("cell_x") == cell_index("x1")) & (
        col("cell_y") == cell_index("y1")
    )
    neighbours = array(when(is_first_cell, col("node")), nullif("neighbour", "node"))
    return (
        edges.withColumn("neighbour", explode(neighbours))
        .filter("neighbour IS NOT NULL")
        .drop("centre", *CELL_KEY)
    )


def _fuse_by_cells(boxes: DataFrame, min_share: float) -> DataFrame:
    """Implement `fuse_boxes` for frames of any size by partitioning boxes into grid cells."""
    return (
        connected_components(build_fragment_edges(boxes, min_share), FRAME_KEY)
        .withColumnRenamed("node", "det_id")
        .groupBy("component", *FRAME_KEY)
        .agg(
            min_by("det_id", struct(-col("score"), "det_id")).alias("det_id"),
            F.max("score").alias("score"),
            *(F.min(name).alias(name) for name in ("x1", "y1")),
            *(F.max(name).alias(name) for name in ("x2", "y2")),
            F.sum("boxes").alias("boxes"),
        )
        .select(*BOX_COLUMNS, "boxes")
    )


def _fuse_whole_frames(chunk: pa.Table, min_share: float) -> pa.Table:
    """Implement `fuse_boxes` for small frames whose boxes are sorted by left edge.

    Each box is compared with the subsequent boxes that start within its x range.
    """
    indices = np.arange(len(chunk))
    corners = {name: chunk[name].to_numpy() for name in CORNERS}
    x1, y1, x2, y2 = (corners[name].astype(float) for name in CORNERS)
    camera_idx = (
        chunk["camera_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    offset = (
        np.cumsum(
            np.r_[
                False,
                (np.diff(camera_idx) != 0) | (np.diff(chunk["tick"].to_numpy()) != 0),
            ]
        )
        * 2.0**32
    )
    pair_counts = np.maximum((offset + x1).searchsorted(offset + x2) - indices - 1, 0)
    a = np.repeat(indices, pair_counts)
    b = np.repeat(
        indices + 1 - (np.cumsum(pair_counts) - pair_counts), pair_counts
    ) + np.arange(len(a))
    width = np.minimum(x2[a], x2[b]) - x1[b]
    height = np.minimum(y2[a], y2[b]) - np.maximum(y1[a], y1[b])
    area = (x2 - x1) * (y2 - y1)
    matches = (
        (width > 0)
        & (height > 0)
        & (width * height >= np.minimum(area[a], area[b]) * min_share)
    )
    components = merge_component_labels(indices.copy(), a[matches], b[matches])

    score = chunk["score"].to_numpy()
    order = np.lexsort((chunk["det_id"].to_numpy(), -score, components))
    component_starts = np.flatnonzero(np.diff(components[order], prepend=-1))
    return append_columns(
        chunk.take(order[component_starts]),
        **{
            name: np.minimum.reduceat(corners[name][order], component_starts)
            for name in ("x1", "y1")
        },
        **{
            name: np.maximum.reduceat(corners[name][order], component_starts)
            for name in ("x2", "y2")
        },
        score=np.maximum.reduceat(score[order], component_starts),
        boxes=np.diff(component_starts, append=len(chunk)),
    )


def fuse_boxes(
    boxes: DataFrame, min_share: float = 0.5, small_frame_boxes: int = SMALL_FRAME_BOXES
) -> DataFrame:
    """Merge the fragments of a boat split across tile boundaries into one enclosing bounding box.

    Two boxes match if at least `min_share` of the smaller lies inside the larger, and matches merge transitively.
    Each result has the id and score of its highest-scoring fragment, and the fragment count in `boxes`.

    Frames with at most `small_frame_boxes` boxes and no nulls are fused whole, with one shuffle. Other frames are
    partitioned by grid cell, which takes four. The threshold never affects the result. The input is read repeatedly.
    """
    _validate_overlap_threshold(min_share)
    boxes = boxes.select(*BOX_COLUMNS)
    is_small = (count("*") <= small_frame_boxes) & every(all_not_null(*BOX_COLUMNS))
    grid_frames = (
        boxes.groupBy(*FRAME_KEY).agg(is_small.alias("is_small")).filter("NOT is_small")
    )
    grid_frames = broadcast_if_small(
        grid_frames.selectExpr(*(f"{name} AS other_{name}" for name in FRAME_KEY))
    )

    def fuse_small_frames(df: DataFrame) -> DataFrame:
        fuse = partial(_fuse_whole_frames, min_share=min_share)
        sort_cols = [*FRAME_KEY, "x1"]
        return map_chunks(
            df,
            FRAME_KEY,
            sort_cols,
            fuse,
            "boxes bigint",
            _FUSION_BATCH_SIZE,
            split_groups=False,
        )

    if grid_frames.isEmpty():
        return fuse_small_frames(boxes)
    join_condition = expr(
        " AND ".join(f"{name} <=> other_{name}" for name in FRAME_KEY)
    )
    small_frames_df, remaining_df = (
        boxes.join(grid_frames, join_condition, how) for how in ("anti", "semi")
    )
    return fuse_small_frames(small_frames_df).unionByName(
        _fuse_by_cells(remaining_df, min_share)
    )
