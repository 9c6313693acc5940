"""Streaming detection of gate crossings from camera frames.

The input consists of frame rows: one per box, with its frame's columns, or one with null box columns for an empty
frame. All rows of a frame must arrive in the same batch, and each camera's frames must be in tick order across batches.
Only a frame can close a track; a pause or restart cannot. Frames at or before a camera's last processed tick, and rows
with a non-null `refusal`, are routed to `REJECTED_FRAMES`. Failed frames are also recorded there.

Each micro-batch prepends the active tracks to its frames and runs the batch operators. A sighting that starts from an
active track inherits that track's state. The only other state kept between batches is the per-camera counters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from wakeline.functions.columns import all_not_null, prevent_inlining, sums
from wakeline.functions.geometry import CORNERS
from wakeline.operators.detections import extract_boat_boxes, suppress_overlapping_boxes
from wakeline.operators.gate import (
    EVENT_COLUMNS,
    EVENT_DDL,
    gate_events,
    aggregate_sightings,
    with_running_totals,
    zoned_points,
)
from wakeline.operators.linking import link_tracks, assign_track_ids, track_sightings
from wakeline.operators.motion import VIDEO_TRACKER, TrackerSettings, motion_tracks
from wakeline.operators.pictures import as_detections
from wakeline.operators.ticks import FRAME_COLUMNS, FRAME_KEY, sequence_frames
from wakeline.operators.traffic import counter_increments
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import cached, materialize
from wakeline.schemas import TABLES
from wakeline.streaming.runs import StreamRun
from wakeline.streaming.tables import MicroBatchState, StreamTable

GATE_EVENTS = StreamTable("gate_events", EVENT_DDL)
REJECTED_FRAMES = StreamTable(
    "refused_frames", "camera_id string, tick bigint, reason string, message string"
)

# State per camera: last processed tick, highest track id and running totals.
_COUNTERS_DDL = (
    "camera_id string, tick bigint, track_id int, enter_total int, exit_total int"
)
# State per active track: last frame, box (if detected by this pipeline), zone visits and motion (if predicted).
_ACTIVE_TRACKS_DDL = (
    "camera_id string, tick bigint, ts timestamp, width int, det_id bigint, x1 int, y1 int, x2 int, y2 int, "
    "track_id int, first_mouth bigint, first_inner bigint, last_mouth bigint, last_inner bigint, motion array<double>"
)
_VISIT_MERGE_FUNCTIONS = {
    "first_mouth": least,
    "first_inner": least,
    "last_mouth": greatest,
    "last_inner": greatest,
}


def build_frame_rows(ticks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Left-join stored frames to their boxes to produce frame rows."""
    return ticks.select(*FRAME_COLUMNS).join(boxes, FRAME_KEY, "left")


def parse_frames(messages: DataFrame, box_table: str) -> DataFrame:
    """Parse JSON messages into frame rows. Each message is a `ticks` row with a `boxes` array of `box_table` rows.

    A message with a missing or malformed camera, tick, timestamp or width gets a `refusal`. Any other parse error
    marks the frame as failed. In both cases, the raw text is kept in `message`.
    """
    box_schema = StructType(
        [
            field
            for field in StructType.fromDDL(TABLES[box_table])
            if field.name not in FRAME_KEY
        ]
    )
    frame_fields = [
        field
        for field in StructType.fromDDL(TABLES["ticks"])
        if field.name in FRAME_COLUMNS
    ]
    schema = (
        StructType(frame_fields)
        .add("boxes", ArrayType(box_schema))
        .add("_unread", "string")
    )
    text = col("value").cast("string")
    parsed = prevent_inlining(
        from_json(text, schema, {"columnNameOfCorruptRecord": "_unread"})
    )
    frames = messages.select(text, parsed.alias("frame")).select("value", "frame.*")
    has_required_fields = all_not_null(*FRAME_KEY, "ts", "width")
    is_well_formed = isnull("_unread")
    error_columns = {
        "refusal": when(~has_required_fields, "unreadable_frame"),
        "error": coalesce("error", when(~is_well_formed, "unreadable_boxes")),
        "message": when(~has_required_fields | ~is_well_formed, col("value")),
    }
    boxes = inline_outer(when(has_required_fields & is_well_formed, col("boxes")))
    return frames.withColumns(error_columns).select(
        *FRAME_COLUMNS, "refusal", "message", boxes
    )


@dataclass(frozen=True)
class BatchContext:
    """The inputs of one micro-batch: new boxes and frames, state from the previous batch, and zones."""

    boxes: DataFrame
    ticks: DataFrame
    in_view: DataFrame
    counters: DataFrame
    zones: DataFrame

    @property
    def frames(self) -> DataFrame:
        """The new frames in sequence, preceded by the last frame of each active track."""
        previous_frames = self.in_view.select(*FRAME_KEY, "ts", "width").distinct()
        return sequence_frames(
            self.ticks.unionByName(previous_frames, allowMissingColumns=True)
        )


def _with_counters(rows: DataFrame, counters: DataFrame) -> DataFrame:
    """Add a `counters` struct with the camera's state from the previous batch, or null for a new camera."""
    return rows.join(
        counters.select("camera_id", struct("*").alias("counters")), "camera_id", "left"
    )


def _filter_unprocessed(rows: DataFrame) -> DataFrame:
    return rows.filter("counters IS NULL OR tick > counters.tick")


def _resume_tracks(
    sightings: DataFrame, step: BatchContext, state_id_col: str, first_id_col: str
) -> DataFrame:
    """Merge saved track state, added as the `earlier` struct, into sightings that continue an active track."""
    previous_state = struct("track_id", *_VISIT_MERGE_FUNCTIONS).alias("earlier")
    active_tracks = step.in_view.select(
        "camera_id", "tick", state_id_col, previous_state
    )
    join_keys = ["camera_id", "first_tick", first_id_col]
    visits = {
        name: merge(name, f"earlier.{name}")
        for name, merge in _VISIT_MERGE_FUNCTIONS.items()
    }
    resumed = sightings.join(
        active_tracks.toDF(*join_keys, "earlier"), join_keys, "left"
    ).withColumns(visits)
    return materialize(_with_counters(resumed, step.counters))


def follow_tracks(step: BatchContext) -> DataFrame:
    """Build sightings from `track_boxes` rows, for cameras that run their own tracker."""
    active_tracks = step.in_view.select(*FRAME_KEY, "track_id")
    boxes = step.boxes.filter("track_id IS NOT NULL").unionByName(
        active_tracks, allowMissingColumns=True
    )
    return _resume_tracks(
        aggregate_sightings(zoned_points(boxes, step.frames, step.zones)),
        step,
        "track_id",
        "track_id",
    )


def _assign_track_ids(sightings: DataFrame, step: BatchContext) -> DataFrame:
    """Resume tracks linked by this pipeline, and assign each camera's next available ids to new tracks."""
    resumed = _resume_tracks(sightings, step, "det_id", "first_det_id")
    stable_id = expr(
        "coalesce(earlier.track_id, track_id + coalesce(counters.track_id, 0))"
    )
    return assign_track_ids(resumed, counts=isnull("earlier")).withColumn(
        "track_id", stable_id
    )


def follow_detections(step: BatchContext) -> DataFrame:
    """Build sightings from `detections` rows by suppressing overlaps, linking boxes and assigning track ids."""
    active_tracks = step.in_view.select(*FRAME_KEY, "det_id", *CORNERS)
    boxes = suppress_overlapping_boxes(extract_boat_boxes(step.boxes)).unionByName(
        active_tracks, allowMissingColumns=True
    )
    return materialize(
        _assign_track_ids(
            track_sightings(link_tracks(boxes, step.frames), step.zones), step
        )
    )


def follow_motion(
    step: BatchContext, settings: TrackerSettings = VIDEO_TRACKER
) -> DataFrame:
    """Build sightings from image detection frame rows, using motion tracking to bridge missed frames."""
    active_tracks = step.in_view.select(
        *FRAME_KEY, "ts", "width", "det_id", *CORNERS, "motion"
    )
    tracked = motion_tracks(
        as_detections(step.boxes), sequence_frames(step.ticks), settings, active_tracks
    )
    sightings = _assign_track_ids(track_sightings(tracked, step.zones, "motion"), step)
    # Detection ids restart at 0 in each batch, so boxes that may be saved as state get order-preserving negative ids.
    ordered = sightings.repartition("camera_id", "last_tick").sortWithinPartitions(
        "det_id"
    )
    return materialize(
        ordered.withColumn("det_id", monotonically_increasing_id() - 2**62)
    )


def _validate_frames(batch: DataFrame, counters: DataFrame) -> DataFrame:
    """Return one row per frame with its `refusal`, if any. Only these narrow rows are joined on camera alone."""
    frames = _with_counters(
        batch.select(*FRAME_COLUMNS, "refusal", "message").distinct(), counters
    )
    rejection_reason = expr(
        "coalesce(refusal, if(tick <= counters.tick, 'not_after_last_tick', NULL))"
    )
    return materialize(frames.withColumn("refusal", rejection_reason).drop("counters"))


def _update_counters(
    counters: DataFrame, ticks: DataFrame, sightings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the per-camera counters updated with a batch's frames, sightings and events."""
    increments = counter_increments()
    updates = (
        ticks.select(*FRAME_KEY),
        sightings.select("camera_id", "track_id"),
        events.withColumns(increments),
    )
    for update in updates:
        counters = counters.unionByName(update, allowMissingColumns=True)
    max_exprs = (F.max(name).alias(name) for name in ("tick", "track_id"))
    return counters.groupBy("camera_id").agg(*max_exprs, *sums(*increments))


@dataclass(frozen=True)
class StreamingGate:
    """A named streaming query that derives gate events from the sightings built by a `follow_` function.

    If the stream does not already contain frame rows, `prepare` converts each batch to them.
    """

    follow: Callable[[BatchContext], DataFrame]
    zones: DataFrame
    run: StreamRun
    name: str
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, rows: DataFrame, emit: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start the query, calling `emit(events, batch_id)` with each batch's gate events."""
        return self.run.for_each_batch(
            rows, self.name, lambda batch, batch_id: self.process(batch, batch_id, emit)
        )

    def process(
        self, batch: DataFrame, batch_id: int, emit: Callable[[DataFrame, int], object]
    ) -> None:
        """Emit one batch's events and save the state for the next. Reprocessing the latest batch is idempotent."""
        batch = self.prepare(batch) if self.prepare else batch
        defaults = {
            name: lit(None).cast("string")
            for name in ("refusal", "message")
            if name not in batch.columns
        }
        with cached(batch.withColumns(defaults)) as rows:
            self._process(rows, batch_id, emit)

    def _process(
        self, batch: DataFrame, batch_id: int, emit: Callable[[DataFrame, int], object]
    ) -> None:
        spark = batch.sparkSession
        counter_state = MicroBatchState(
            f"{self.run.checkpoint(self.name)}/counters", _COUNTERS_DDL
        )
        track_state = MicroBatchState(
            f"{self.run.checkpoint(self.name)}/in_view", _ACTIVE_TRACKS_DDL
        )
        counters = counter_state.before(spark, batch_id)
        active_tracks = track_state.before(spark, batch_id)

        frames = _validate_frames(batch, counters)
        ticks = frames.filter("refusal IS NULL").select(*FRAME_COLUMNS)
        boxes = batch.drop("ts", "width", "error", "refusal", "message").join(
            ticks, FRAME_KEY, "semi"
        )
        sightings = self.follow(
            BatchContext(boxes, ticks, active_tracks, counters, self.zones)
        )

        events = _filter_unprocessed(gate_events(sightings, "counters"))
        totals = {
            name: col(name) + zeroifnull(f"counters.{name}")
            for name in counter_increments()
        }
        still_active = sightings.filter("closing_tick IS NULL").withColumnsRenamed(
            {"last_tick": "tick", "last_ts": "ts"}
        )
        rejected = frames.withColumn("reason", coalesce("refusal", "error")).filter(
            "reason IS NOT NULL"
        )
        run_concurrently(
            spark,
            lambda: emit(
                with_running_totals(events).withColumns(totals).select(*EVENT_COLUMNS),
                batch_id,
            ),
            lambda: counter_state.save(
                _update_counters(counters, ticks, sightings, events), batch_id
            ),
            lambda: track_state.save(still_active, batch_id),
            lambda: rejected.isEmpty()
            or REJECTED_FRAMES.append_batch(rejected, batch_id, self.run),
        )


def start_gate(rows: DataFrame, zones: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append enter and exit events from a stream of tracked frame rows to `GATE_EVENTS`."""
    gate = StreamingGate(follow_tracks, zones, run, GATE_EVENTS.name)
    return gate.start(
        rows, lambda events, batch_id: GATE_EVENTS.append_batch(events, batch_id, run)
    )
