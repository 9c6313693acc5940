"""Queries over decoded frames and raw detections."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from wakeline.functions.geometry import CORNERS
from wakeline.jobs.crossings import (
    CAMERA_EVENTS,
    Site,
    run_detection_crossings,
    run_video_crossings,
)
from wakeline.jobs.detectors import run_detector_evaluation, run_detector_training
from wakeline.jobs.publishing import Publisher
from wakeline.ml.detectors import (
    NoPositiveExamplesError,
    PixelDetector,
    bright_box,
    bright_patches,
)
from wakeline.operators import camera_reports, linking, motion, pictures
from wakeline.operators.detections import (
    extract_boat_boxes,
    fuse_boxes,
    suppress_overlapping_boxes,
)
from wakeline.operators.ticks import sequence_frames
from wakeline.plans.concurrent import repartition_if_few_splits
from wakeline.plans.scratch import new_scratch_path
from wakeline.sources.tables import load, load_tables, replace_table, create_local_table

log = logging.getLogger(__name__)

_FRAME_KEY = ["camera_id", "frame_no"]
_TRACKED_BOX_COLUMNS = [
    "det_id",
    "camera_id",
    "tick",
    *CORNERS,
    "first_det_id",
    "point_no",
]


def _load_repartitioned_frames(
    spark: SparkSession, data_dir: str, table: str = "frames"
) -> DataFrame:
    return repartition_if_few_splits(load(spark, data_dir, table), *_FRAME_KEY)


def downsample_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample valid frames to at most 15 fps, write them and return their metadata with a checksum."""
    sampled = pictures.downsample_frames(load(spark, data_dir, "frames")).withColumn(
        "byte_sum", pictures.byte_sum("data")
    )
    return replace_table(sampled, new_scratch_path(spark, "thinned-frames")).drop(
        "data"
    )


def tile_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles of every valid frame, each with a pixel checksum."""
    return pictures.tile_frames(
        _load_repartitioned_frames(spark, data_dir).drop("ts"), with_pixels=False
    ).drop("width", "height")


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-pixel detector on every tile, write the per-frame results and return the bounding boxes."""
    detections = pictures.detect_objects(
        _load_repartitioned_frames(spark, data_dir), bright_box
    )
    saved_detections = replace_table(
        detections, new_scratch_path(spark, "detected-frames")
    )
    boxes = saved_detections.select(*_FRAME_KEY, inline("boxes"), "inference_ms")
    return boxes.withColumns({name: col(name).cast("int") for name in CORNERS})


def filter_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boat detections that meet the confidence threshold, in frame coordinates."""
    return extract_boat_boxes(load(spark, data_dir, "detections"))


def merge_tile_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections from overlapping tiles, keeping the best box for each boat."""
    return suppress_overlapping_boxes(filter_detections(spark, data_dir))


def fuse_tile_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse partial detections into one bounding box per boat."""
    return fuse_boxes(filter_detections(spark, data_dir))


def link_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link deduplicated boxes across consecutive frames into tracks."""
    frames = sequence_frames(load(spark, data_dir, "ticks")).select(
        *linking.LINKING_COLUMNS
    )
    return linking.link_tracks(merge_tile_detections(spark, data_dir), frames).select(
        *_TRACKED_BOX_COLUMNS
    )


def motion_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fused boxes using motion prediction, handling missed frames and boats that pass each other."""
    detections, ticks = load_tables(spark, data_dir, "detections", "ticks")
    tracks = motion.motion_tracks(detections, sequence_frames(ticks))
    return tracks.select(
        *_TRACKED_BOX_COLUMNS, "ts", "score", "missed_frames", "speed_x", "speed_y"
    )


def detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, empty and slow frames per camera and day."""
    return camera_reports.detector_health(
        *load_tables(spark, data_dir, "ticks", "detections", "track_boxes")
    )


def inference_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail inference latency per frame size."""
    return camera_reports.latency_quantiles(load(spark, data_dir, "ticks"))


def detection_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the enter and exit events derived from the raw detections."""
    detections, ticks = load_tables(spark, data_dir, "detections", "ticks")
    publisher = Publisher.to_folder(new_scratch_path(spark, "detection-crossings"))
    published = run_detection_crossings(
        detections, ticks, Site.load(spark, data_dir), publisher
    )
    return published.records.select(*CAMERA_EVENTS.columns)


def video_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on unlabelled clips, downsample them, then publish and return their enter and exit events."""
    try:
        detector = PixelDetector.fit(_load_repartitioned_frames(spark, data_dir))
    except NoPositiveExamplesError as exc:
        log.warning("No detector was trained, so nothing is published: %s", exc)
        return create_local_table(spark, [], CAMERA_EVENTS.schema)
    frames = repartition_if_few_splits(
        pictures.downsample_frames(load(spark, data_dir, "frames")), *_FRAME_KEY
    )
    publisher = Publisher.to_folder(new_scratch_path(spark, "video-crossings"))
    published = run_video_crossings(
        frames, detector, Site.load(spark, data_dir), publisher
    )
    return published.records.select(*CAMERA_EVENTS.columns)


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bright-patch detector's precision and recall against ground truth at each confidence threshold."""
    frames = _load_repartitioned_frames(spark, data_dir, "video_frames")
    labels = load(spark, data_dir, "frame_labels")
    return run_detector_evaluation(
        frames, labels, bright_patches, new_scratch_path(spark, "detector-evaluation")
    )


def detector_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on the annotated boats, save it and return its detections for the held-out cameras."""
    frames = _load_repartitioned_frames(spark, data_dir, "video_frames")
    labels = load(spark, data_dir, "frame_labels")
    return run_detector_training(
        frames, labels, new_scratch_path(spark, "detector")
    ).boats
