"""Zone, episode and gate queries for cameras that run their own tracker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions.geometry import CORNERS
from wakeline.jobs.crossings import Site, run_tracker_traffic
from wakeline.jobs.publishing import Publisher
from wakeline.operators import camera_reports, gate, stitching, tracker_quality, zones
from wakeline.operators.episodes import episodes, track_points
from wakeline.operators.history import running_occupancy
from wakeline.operators.registry import with_camera_locations, resolve_cameras
from wakeline.operators.suitability import label_hours
from wakeline.operators.ticks import join_valid_frames, sequence_frames
from wakeline.plans.scratch import materialize, new_scratch_path
from wakeline.sources.tables import load, load_tables

_POINT_KEY = ["camera_id", "tick", "track_id"]


def _load_sequenced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    boxes, ticks, zone_polygons = load_tables(
        spark, data_dir, "track_boxes", "ticks", "zones"
    )
    return gate.zoned_points(boxes, sequence_frames(ticks), zone_polygons)


def resolve_camera_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each camera's harbor, location and broker topics."""
    return resolve_cameras(*load_tables(spark, data_dir, "cameras", "harbors"))


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calibration point with the zone that actually contains it."""
    return zones.validate_zones(*load_tables(spark, data_dir, "cameras", "zones"))


def track_foot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker bounding boxes and their waterline points in display pixels."""
    points = track_points(*load_tables(spark, data_dir, "track_boxes", "ticks"))
    return points.select(
        *_POINT_KEY,
        "ts",
        *CORNERS,
        "foot_x",
        "foot_y",
        "score",
        lit("boat").alias("label"),
    )


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each track point by zone."""
    points = gate.zoned_points(
        *load_tables(spark, data_dir, "track_boxes", "ticks", "zones")
    )
    return points.select(*_POINT_KEY, "foot_x", "foot_y", "zone")


def track_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each track ID's observations into contiguous episodes."""
    boxes, ticks = load_tables(spark, data_dir, "track_boxes", "ticks")
    return episodes(
        join_valid_frames(boxes.select(*_POINT_KEY).distinct(), sequence_frames(ticks))
    ).drop("closing_ts")


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transitions between the harbor mouth and the inner basin."""
    return gate.zone_transitions(_load_sequenced_points(spark, data_dir))


def track_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each track point as approaching, inside or leaving."""
    return gate.track_phases(_load_sequenced_points(spark, data_dir))


def gate_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enter and exit events with running totals per camera."""
    return gate.gate_crossings(_load_sequenced_points(spark, data_dir))


def passage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each camera's track episodes."""
    return gate.passage_outcomes(_load_sequenced_points(spark, data_dir))


def zone_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute occupancy of the harbor mouth and the inner basin."""
    boxes, ticks, zone_polygons = load_tables(
        spark, data_dir, "track_boxes", "ticks", "zones"
    )
    return camera_reports.zone_headcounts(
        gate.zoned_points(boxes, ticks, zone_polygons), ticks, boxes
    )


def track_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of boat positions per camera, showing gaps in zone coverage."""
    return camera_reports.track_heatmap(_load_sequenced_points(spark, data_dir))


def stitch_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch fragmented tracks into one passage per boat."""
    boxes, ticks = load_tables(spark, data_dir, "track_boxes", "ticks")
    return stitching.stitch_tracks(
        track_points(boxes, sequence_frames(ticks), display_width=None)
    )


def compare_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fragmentation and identity errors of the overlap and motion trackers against camera track IDs."""
    boxes, ticks = load_tables(spark, data_dir, "track_boxes", "ticks")
    return tracker_quality.compare_trackers(boxes, sequence_frames(ticks))


def camera_crossings_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and departures by camera and weather suitability."""
    events = gate.gate_events(
        gate.aggregate_sightings(_load_sequenced_points(spark, data_dir))
    )
    labeled_hours = label_hours(load(spark, data_dir, "weather_readings"))
    return camera_reports.crossings_by_weather(
        events, resolve_camera_locations(spark, data_dir), labeled_hours
    )


def camera_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counters and occupancy for each location across all of its cameras."""
    events = gate.gate_events(
        gate.aggregate_sightings(_load_sequenced_points(spark, data_dir))
    )
    events_with_location = with_camera_locations(
        events, resolve_camera_locations(spark, data_dir)
    )
    return running_occupancy(
        materialize(events_with_location.select("location", "ts", "event"))
    )


def tracker_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trackers' crossings to a ship log and return the hourly traffic aggregated from it."""
    boxes, ticks = load_tables(spark, data_dir, "track_boxes", "ticks")
    work_dir = new_scratch_path(spark, "tracker-traffic")
    return run_tracker_traffic(
        boxes,
        ticks,
        Site.load(spark, data_dir),
        Publisher(f"{work_dir}/logs"),
        work_dir,
    )
