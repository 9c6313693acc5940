"""Camera jobs that derive and publish enter and exit events from frames, detections or tracker boxes."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.jobs.publishing import PublishResult, Publisher
from wakeline.operators.detections import extract_boat_boxes, suppress_overlapping_boxes
from wakeline.operators.events import encode_events, parse_messages
from wakeline.operators.gate import (
    gate_crossings,
    gate_events,
    with_running_totals,
    zoned_points,
)
from wakeline.operators.linking import link_tracks, assign_track_ids, track_sightings
from wakeline.operators.motion import VIDEO_TRACKER, TrackerSettings, motion_tracks
from wakeline.operators.pictures import (
    Detector,
    as_detections,
    as_frame_rows,
    detect_objects,
)
from wakeline.operators.registry import (
    with_camera_locations,
    resolve_cameras,
    unplaced_cameras,
)
from wakeline.operators.ticks import sequence_frames
from wakeline.operators.traffic import hourly_traffic
from wakeline.operators.zones import validate_zones
from wakeline.plans.concurrent import run_concurrently, repartition_if_few_splits
from wakeline.plans.scratch import materialize
from wakeline.schemas import CROSSING_DDL, SHIPS
from wakeline.sources.logs import read_lines
from wakeline.sources.tables import load_tables, replace_table
from wakeline.streaming.gate import (
    StreamingGate,
    BatchContext,
    follow_detections,
    follow_motion,
)
from wakeline.streaming.runs import StreamRun
from wakeline.streaming.tables import StreamTable

CAMERA_EVENTS = StreamTable(
    "camera_events",
    f"camera_id string, tick bigint, ts timestamp, location string, {CROSSING_DDL}",
)


@dataclass(frozen=True)
class Site:
    """Static reference tables describing each camera's location and zones."""

    zones: DataFrame
    cameras: DataFrame
    harbors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Site":
        return cls(*load_tables(spark, data_dir, "zones", "cameras", "harbors"))

    @cached_property
    def resolved_cameras(self) -> DataFrame:
        return resolve_cameras(self.cameras, self.harbors)

    def report_calibration(self, publisher: Publisher) -> DataFrame:
        """Report the calibration points that lie outside their zone."""
        failures = (
            validate_zones(self.cameras, self.zones)
            .filter("NOT ok")
            .drop("ok", "camera_ok")
        )
        return publisher.report(failures, "calibration_misses")

    def report_unplaced(self, ticks: DataFrame, publisher: Publisher) -> DataFrame:
        """Report cameras whose events cannot be published because their harbor is unknown."""
        return publisher.report(
            unplaced_cameras(ticks, self.resolved_cameras), "unplaced_cameras"
        )

    def check(self, ticks: DataFrame, publisher: Publisher) -> None:
        """Report calibration failures and cameras with no known harbor."""
        reports = partial(self.report_calibration, publisher), partial(
            self.report_unplaced, ticks, publisher
        )
        run_concurrently(ticks.sparkSession, *reports)

    def publish(
        self, events: DataFrame, publisher: Publisher, segment: str | None = None
    ) -> PublishResult:
        """Publish gate events as ship records with the camera's location and the triggering frame's timestamp."""
        enriched = with_camera_locations(
            events, self.resolved_cameras
        ).withColumnRenamed(SHIPS.topic_column, "topic")
        ordered = enriched.withColumn("stream", lit(SHIPS.name)).sort(
            "ts", "camera_id", "tick", "track_id"
        )
        return publisher.publish(encode_events(ordered, SHIPS), SHIPS, segment)


def _publish_track_crossings(
    sightings: DataFrame, site: Site, publisher: Publisher, segment: str | None
) -> PublishResult:
    events = gate_events(assign_track_ids(materialize(sightings)))
    return site.publish(with_running_totals(materialize(events)), publisher, segment)


def run_detection_crossings(
    detections: DataFrame,
    ticks: DataFrame,
    site: Site,
    publisher: Publisher,
    segment: str | None = None,
) -> PublishResult:
    """Filter, deduplicate and track raw tile detections, then count gate crossings and publish the events.

    Calibration failures and cameras without a harbor are reported first and do not fail the job. Pass a log
    `segment` to make reruns idempotent: they overwrite its events instead of appending duplicates.
    """
    site.check(ticks, publisher)
    tracks = link_tracks(
        suppress_overlapping_boxes(extract_boat_boxes(detections)),
        sequence_frames(ticks),
    )
    return _publish_track_crossings(
        track_sightings(tracks, site.zones), site, publisher, segment
    )


def run_video_crossings(
    frames: DataFrame,
    detector: Detector,
    site: Site,
    publisher: Publisher,
    segment: str | None = None,
    packed: bool = False,
    tracker: TrackerSettings = VIDEO_TRACKER,
) -> PublishResult:
    """Run tiled boat detection and motion tracking on stored clips, then publish the gate events.

    An exit is assigned to the frame in which its track expires. With `packed` input, rejected frames are reported.
    """
    detections = materialize(
        detect_objects(frames, detector, packed=packed)
    ).withColumnRenamed("frame_no", "tick")
    site.check(detections, publisher)
    if packed:
        publisher.report(
            detections.filter("refusal IS NOT NULL").select(
                "camera_id", "tick", "refusal"
            ),
            "refused_frames",
        )
        detections = detections.filter("refusal IS NULL")
    tracks = motion_tracks(
        as_detections(as_frame_rows(detections)), sequence_frames(detections), tracker
    )
    return _publish_track_crossings(
        track_sightings(tracks, site.zones), site, publisher, segment
    )


def run_tracker_traffic(
    track_boxes: DataFrame,
    ticks: DataFrame,
    site: Site,
    publisher: Publisher,
    output_dir: str,
    segment: str = "tracker",
) -> DataFrame:
    """Publish crossings from cameras with built-in tracking, then recompute `hourly_traffic` from the ship log.

    Reruns with the same `segment` are idempotent.
    """
    spark = ticks.sparkSession
    points = zoned_points(track_boxes, sequence_frames(ticks), site.zones)
    run_concurrently(
        spark,
        lambda: site.report_unplaced(ticks, publisher),
        lambda: site.publish(gate_crossings(points), publisher, segment),
    )
    ship_events = parse_messages(read_lines(spark, publisher.log_of(SHIPS)), SHIPS)
    return replace_table(hourly_traffic(ship_events), f"{output_dir}/hourly_traffic")


def _start_publishing(
    gate: StreamingGate, frames: DataFrame, site: Site, publisher: Publisher
) -> StreamingQuery:
    stream_id = gate.run.identity(frames.sparkSession, gate.name)

    def publish_batch(events: DataFrame, batch_id: int) -> None:
        result = site.publish(events, publisher, f"{stream_id}-{batch_id:010d}")
        CAMERA_EVENTS.append_batch(result.records, batch_id, gate.run)

    def track_and_report(context: BatchContext) -> DataFrame:
        cameras = context.counters.select("camera_id").union(
            context.ticks.select("camera_id")
        )
        actions = partial(gate.follow, context), partial(
            site.report_unplaced, cameras, publisher
        )
        return run_concurrently(cameras.sparkSession, *actions)[0]

    return replace(gate, follow=track_and_report).start(frames, publish_batch)


def start_live_crossings(
    frames: DataFrame, site: Site, publisher: Publisher, run: StreamRun
) -> StreamingQuery:
    """Start the streaming version of `run_detection_crossings` on frame rows (see `wakeline.streaming.gate`).

    Each micro-batch publishes to a segment named after its checkpoint and batch ID, so a replayed batch overwrites
    its own records without affecting other streams that share the log. Events are also appended to
    `CAMERA_EVENTS` with their camera and tick.
    """
    return _start_publishing(
        StreamingGate(follow_detections, site.zones, run, "live_crossings"),
        frames,
        site,
        publisher,
    )


def start_live_video(
    pictures: DataFrame,
    detector: Detector,
    site: Site,
    publisher: Publisher,
    run: StreamRun,
    tracker: TrackerSettings = VIDEO_TRACKER,
) -> StreamingQuery:
    """Start the streaming version of `run_video_crossings` on packed images, publishing like `start_live_crossings`.

    Active tracks and their motion state persist across micro-batches, so the events match the batch job's exactly.
    """

    def detect_batch(batch_df: DataFrame) -> DataFrame:
        # Each file of packed images takes minutes to process, so repartition unless there are many files per core.
        repartitioned = repartition_if_few_splits(
            batch_df, "camera_id", "frame_no", splits_per_core=4
        )
        return as_frame_rows(detect_objects(repartitioned, detector, packed=True))

    gate = StreamingGate(
        partial(follow_motion, settings=tracker),
        site.zones,
        run,
        "live_video",
        detect_batch,
    )
    return _start_publishing(gate, pictures, site, publisher)
