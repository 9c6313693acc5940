"""Train and evaluate boat detectors on packed images with manually annotated bounding boxes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, row_number

from wakeline.functions.geometry import CORNERS
from wakeline.ml.colour_detector import ColourDetector
from wakeline.ml.detection_quality import (
    IMAGE_KEY,
    SCORE_THRESHOLDS,
    is_valid_annotation,
    precision_and_recall,
    with_ground_truth_boats,
)
from wakeline.ml.detectors import NoPositiveExamplesError
from wakeline.ml.features import split_sizes
from wakeline.operators.detections import extract_boat_boxes, fuse_boxes
from wakeline.operators.pictures import (
    Detector,
    as_detections,
    as_frame_rows,
    detect_objects,
    map_images,
)
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.scratch import materialize
from wakeline.sources.tables import report, create_local_table

log = logging.getLogger(__name__)

MODEL_FILE = "boat_detector.json"
BOATS_DDL = "camera_id string, frame_no bigint, box_no int, x1 int, y1 int, x2 int, y2 int, score double"


@dataclass(frozen=True)
class TrainingResult:
    """The saved model (None without positive examples), its holdout metrics and its test-camera detections."""

    model: ColourDetector | None
    metrics: dict
    boats: DataFrame


def detect_boats(frames: DataFrame, detector: Detector) -> DataFrame:
    """Return one fused box per boat in each valid packed frame; `box_no` ranks a frame's boxes by descending score."""
    detections = as_detections(
        as_frame_rows(detect_objects(frames, detector, packed=True))
    )
    boats = fuse_boxes(extract_boat_boxes(detections)).withColumnRenamed(
        "tick", "frame_no"
    )
    box_no = row_number().over(
        Window.partitionBy(IMAGE_KEY).orderBy(desc("score"), *CORNERS)
    )
    return boats.select(*IMAGE_KEY, box_no.alias("box_no"), *CORNERS, "score")


def _filter_frames(frames: DataFrame, keys_df: DataFrame) -> DataFrame:
    return frames.join(broadcast_if_small(keys_df.distinct()), keys_df.columns, "semi")


def _labelled_frames(
    frames: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Return the valid labelled frames without image data, and report unusable labels."""
    images = _filter_frames(frames, labels.select(IMAGE_KEY))
    validated = map_images(images, lambda _: [(True,)], "ok boolean", packed=True)
    labels = materialize(
        labels.join(validated.select(*IMAGE_KEY, "ok", "refusal"), IMAGE_KEY, "left")
    )
    unmatched_labels = labels.filter("ok IS NULL").selectExpr(
        *IMAGE_KEY, "coalesce(refusal, 'no_frame') AS reason"
    )
    report(unmatched_labels, output_dir, "labels_without_a_valid_frame")
    invalid_box = explode(
        F.filter("boxes", lambda box: ~is_valid_annotation(box))
    ).alias("box")
    report(labels.select(*IMAGE_KEY, invalid_box), output_dir, "unusable_boxes")
    return with_ground_truth_boats(labels.filter("ok").drop("ok", "refusal"))


def run_detector_evaluation(
    frames: DataFrame, labels: DataFrame, detector: Detector, output_dir: str
) -> DataFrame:
    """Compute a detector's precision and recall over all labelled frames at each score threshold."""
    labelled = _labelled_frames(frames, labels, output_dir)
    return precision_and_recall(
        detect_boats(_filter_frames(frames, labelled.select(IMAGE_KEY)), detector),
        labelled,
    )


def run_detector_training(
    frames: DataFrame, labels: DataFrame, model_dir: str
) -> TrainingResult:
    """Fit a detector on the `train` split, save and reload it, and run inference on all frames of the `test` cameras.

    If there are no positive examples, log a warning and return no detections without saving a model.
    """
    spark = frames.sparkSession
    model_path = f"{model_dir}/{MODEL_FILE}"
    labelled = _labelled_frames(frames, labels, model_dir)
    metrics = labelled.agg(*split_sizes()).first().asDict()
    train_labels = labelled.filter("split = 'train'")
    examples = _filter_frames(frames, train_labels.select(IMAGE_KEY)).join(
        train_labels, IMAGE_KEY
    )
    try:
        ColourDetector.fit(examples).save(spark, model_path)
    except NoPositiveExamplesError as error:
        log.warning("No detector was saved: %s", error)
        return TrainingResult(None, metrics, create_local_table(spark, [], BOATS_DDL))

    model = ColourDetector.load(spark, model_path)
    boats = materialize(
        detect_boats(
            _filter_frames(frames, labels.filter("split = 'test'").select("camera_id")),
            model,
        )
    )
    metrics |= (
        precision_and_recall(
            boats, labelled.filter("split = 'test'"), SCORE_THRESHOLDS[:1]
        )
        .first()
        .asDict()
    )
    log.info("Boat detector: %s", metrics)
    return TrainingResult(model, metrics, boats)
