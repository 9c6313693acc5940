"""Precision and recall of detections against ground-truth bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from wakeline.functions.geometry import CORNERS

IMAGE_KEY = ["camera_id", "frame_no"]
SCORE_THRESHOLDS = tuple(range(35, 100, 5))


def is_valid_annotation(box: Column) -> Column:
    """Return whether an annotated box has a label and a positive width and height."""
    return coalesce(
        box["label"].isNotNull() & (box["x2"] > box["x1"]) & (box["y2"] > box["y1"]),
        lit(False),
    )


def with_ground_truth_boats(labels_df: DataFrame) -> DataFrame:
    """Filter to annotated frames and replace `boxes` with a `boats` column of valid boat annotations."""
    boats = F.filter(
        "boxes", lambda box: is_valid_annotation(box) & (box["label"] == "boat")
    )
    return (
        labels_df.filter("boxes IS NOT NULL").withColumn("boats", boats).drop("boxes")
    )


def _iou(a: Column, b: Column) -> Column:
    def overlap_length(low: str, high: str) -> Column:
        return greatest(
            least(a[high], b[high]).cast("double") - greatest(a[low], b[low]), lit(0)
        )

    intersection = overlap_length("x1", "x2") * overlap_length("y1", "y2")
    areas = (
        (box["x2"].cast("double") - box["x1"]) * (box["y2"].cast("double") - box["y1"])
        for box in (a, b)
    )
    return try_divide(intersection, sum(areas) - intersection)


def _match(
    detections_df: DataFrame, labelled_df: DataFrame, min_iou: float
) -> DataFrame:
    """Return each labelled frame's `boats`, detection `scores` and `matched` scores (null where unmatched).

    Detections are matched greedily, by descending score, to the unmatched ground-truth box with the highest IoU of at
    least `min_iou`. Ties go to the first box listed.
    """

    def assign_match(assignments: Column, box: Column) -> Column:
        def score_candidate(boat: Column, index: Column) -> Column:
            is_eligible = ~array_contains(assignments, index) & (
                _iou(box, boat) >= min_iou
            )
            return when(
                is_eligible,
                struct((-_iou(box, boat)).alias("loss"), index.alias("number")),
            )

        return array_append(
            assignments,
            coalesce(array_min(transform("boats", score_candidate))["number"], lit(-1)),
        )

    sorted_boxes = sort_array(
        collect_list(struct((-col("score")).alias("rank"), *CORNERS, "score"))
    )
    frames_df = labelled_df.join(
        detections_df.groupBy(IMAGE_KEY).agg(sorted_boxes.alias("found")),
        IMAGE_KEY,
        "left",
    )
    boxes = coalesce("found", array())
    assignments = aggregate(boxes, array().cast("array<int>"), assign_match)
    matched_scores = zip_with(
        boxes["score"], assignments, lambda score, index: when(index >= 0, score)
    )
    return frames_df.select(
        "boats", boxes["score"].alias("scores"), matched_scores.alias("matched")
    )


def precision_and_recall(
    detections_df: DataFrame,
    labelled_df: DataFrame,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
    min_iou: float = 0.5,
) -> DataFrame:
    """Compute precision and recall, with one row per score threshold (in percent).

    Detections must be in frame pixel coordinates, and `labelled_df` must come from `with_ground_truth_boats`.
    """

    def count_at_threshold(scores_col: str, threshold: int) -> Column:
        return zeroifnull(
            F.sum(size(F.filter(scores_col, lambda score: score >= threshold / 100)))
        )

    counts = [
        struct(
            lit(threshold).alias("min_score_pct"),
            count_at_threshold("scores", threshold).alias("found"),
            count_at_threshold("matched", threshold).alias("matched"),
            zeroifnull(F.sum(size("boats"))).alias("boats"),
        )
        for threshold in thresholds
    ]
    totals_df = (
        _match(detections_df, labelled_df, min_iou)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(matched, found) AS precision",
        "try_divide(matched, boats) AS recall",
    )
