"""Motion-based tracking that handles missed frames and boats passing each other.

The method follows ByteTrack (Zhang et al., ECCV 2022): predict each track's box, match high-confidence detections
first, then match low-confidence detections to the remaining tracks. Prediction uses an alpha-beta filter, the steady
state of a constant-velocity Kalman filter.

Each frame depends on the previous one, but a camera's full history must not run in a single task. Frames are split
into segments (the `stretch` column) that are tracked in parallel. Each segment carries its open tracks over to the
next, and segments whose initial state changed are reprocessed until none change. The result is identical to that of
a sequential tracker. The effect of the initial state decays quickly, so two or three passes usually suffice; only a
boat that stays low-confidence for a whole segment needs one extra pass for each such segment.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, size, when

from wakeline.functions.columns import floor_div
from wakeline.functions.geometry import CORNERS, has_area
from wakeline.operators.detections import MIN_SCORE, extract_boat_boxes, fuse_boxes
from wakeline.operators.linking import chains_as_tracks
from wakeline.operators.ticks import FRAME_KEY
from wakeline.plans.chunks import map_chunks, append_columns
from wakeline.plans.graphs import POINTERS_DDL, chain_pointers, resolve_chain_pointers
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.scratch import materialize

_SEGMENT_KEY = ["camera_id", "stretch"]
# State carried over with an open track's last box. `motion` holds its corners, speed, age and frames since that box.
# Other rows have an empty `motion` until the end: Spark takes quadratic time to send a run of null arrays to Python.
_CARRYOVER_FIELDS = {
    "parent": "bigint",
    "missed_frames": "int",
    "motion": "array<double>",
}
_MOTION_STATE_SIZE = 8
_TRACKER_OUTPUT_DDL = (
    f"speed_x double, speed_y double, is_handed_on boolean, {POINTERS_DDL}"
)
_MAX_PIXEL = 2.0**31
_STEPS_PER_PIXEL = 256


@dataclass(frozen=True)
class TrackerSettings:
    """Motion tracker thresholds. Only boxes scoring at least `confident_score` can start a track.

    A track ends at the first frame that exceeds either `max_missed_` limit. `stretch_frames` only affects task size.
    """

    faint_score: float = 0.1
    confident_score: float = MIN_SCORE
    confident_iou: float = 0.2
    faint_iou: float = 0.5
    max_missed_frames: float = 15
    max_missed_seconds: float = 10.0
    position_gain: float = 0.7
    speed_gain: float = 0.2
    stretch_frames: int = 1024


DEFAULT_TRACKER = TrackerSettings()

# Tracks high-confidence boxes only, with a two-second timeout regardless of frame rate.
VIDEO_TRACKER = TrackerSettings(
    faint_score=MIN_SCORE, max_missed_frames=math.inf, max_missed_seconds=2.0
)


def _iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the row-wise intersection over union of two arrays of boxes."""
    intersection = np.maximum(
        np.minimum(a[:, 2:], b[:, 2:]) - np.maximum(a[:, :2], b[:, :2]), 0
    ).prod(axis=1)
    union = (
        (a[:, 2:] - a[:, :2]).prod(axis=1)
        + (b[:, 2:] - b[:, :2]).prod(axis=1)
        - intersection
    )
    return intersection / np.where(intersection > 0, union, 1)


def _quantize(pixels: np.ndarray) -> np.ndarray:
    """Truncate to a subpixel grid so that the effect of a track's initial state decays to exactly zero."""
    return np.trunc(pixels * _STEPS_PER_PIXEL) / _STEPS_PER_PIXEL + 0.0


def _greedy_assign(tracks: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs selected by greedy one-to-one assignment. Pairs must be sorted best first."""
    matched, pending = np.zeros(len(tracks), bool), np.arange(len(tracks))
    while len(pending):
        first_indices = (
            np.unique(side[pending], return_index=True)[1] for side in (tracks, boxes)
        )
        matched[pending[np.intersect1d(*first_indices, assume_unique=True)]] = True
        pending = pending[
            ~np.isin(tracks[pending], tracks[matched])
            & ~np.isin(boxes[pending], boxes[matched])
        ]
    return matched


class _Tracker:
    """Vectorized tracker that advances all segments of a chunk together, one frame at a time.

    A track is identified by the row index of its latest box, which holds its filtered position and speed.
    """

    def __init__(self, chunk: pa.Table, settings: TrackerSettings) -> None:
        self.settings = settings
        camera = (
            chunk["camera_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.stretch = np.cumsum(
            np.r_[
                False,
                (np.diff(camera) != 0) | (np.diff(chunk["stretch"].to_numpy()) != 0),
            ]
        )
        self.step = (
            chunk["frame_index"].fill_null(0).to_numpy() % settings.stretch_frames
        )
        self.micros = chunk["ts"].cast(pa.int64()).to_numpy()
        self.has_box = chunk["det_id"].is_valid().to_numpy()
        self.is_faint = (
            chunk["score"].fill_null(1).to_numpy() < settings.confident_score
        )
        self.position = np.column_stack(
            [chunk[name].fill_null(0).to_numpy() for name in CORNERS]
        ).astype(float)
        self.speed = np.zeros((len(chunk), 2))
        self.age = np.zeros(len(chunk))
        self.parent = np.full(len(chunk), -1)
        self.closing = np.full(len(chunk), -1)

        self.is_carried = pc.list_value_length(chunk["motion"]).to_numpy() > 0
        motion = (
            pc.list_flatten(chunk["motion"]).to_numpy().reshape(-1, _MOTION_STATE_SIZE)
        )
        self.position[self.is_carried], self.speed[self.is_carried] = (
            motion[:, :4],
            motion[:, 4:6],
        )
        self.age[self.is_carried], self.step[self.is_carried] = (
            motion[:, 6],
            -1 - motion[:, 7],
        )

    def _place(
        self, rows: np.ndarray, boxes: np.ndarray, shift: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return a sort key that orders boxes by segment, then from left to right."""
        center_x = np.clip(
            (boxes[:, 0] + boxes[:, 2]) / 2 + shift, -_MAX_PIXEL, _MAX_PIXEL
        )
        return self.stretch[rows] * 4 * _MAX_PIXEL + center_x

    def run(self) -> None:
        rows = np.flatnonzero(~self.is_carried)
        active = np.flatnonzero(self.is_carried)
        rows = rows[
            np.lexsort((self._place(rows, self.position[rows]), self.step[rows]))
        ]
        for frames in filter(
            len, np.split(rows, np.flatnonzero(np.diff(self.step[rows])) + 1)
        ):
            (active, seconds), boxes = (
                self._expire(active, frames),
                frames[self.has_box[frames]],
            )
            unmatched = (
                np.delete(active, self._continue(active, seconds, boxes))
                if len(boxes)
                else active
            )
            active = np.concatenate(
                [unmatched, boxes[(self.parent[boxes] >= 0) | ~self.is_faint[boxes]]]
            )

    def _expire(
        self, active: np.ndarray, frames: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Close timed-out tracks. Return the remaining tracks and the seconds since each was last detected."""
        current = frames[
            np.searchsorted(self.stretch[frames], self.stretch[active]).clip(
                max=len(frames) - 1
            )
        ]
        has_frame = self.stretch[current] == self.stretch[active]
        active = active[has_frame]
        current = current[has_frame]
        seconds = np.maximum(self.micros[current] - self.micros[active], 0) / 1e6
        n_missed = self.step[current] - self.step[active] - 1
        is_expired = (seconds > self.settings.max_missed_seconds) | (
            n_missed > self.settings.max_missed_frames
        )
        self.closing[active[is_expired]] = current[is_expired]
        return active[~is_expired], seconds[~is_expired, None]

    def _neighbours(
        self, active: np.ndarray, pred: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `active`, box) pairs where box and prediction are close enough along x to match."""
        min_iou = min(self.settings.confident_iou, self.settings.faint_iou)
        radius = np.maximum(pred[:, 2] - pred[:, 0], 0) / (2 * min_iou)
        sort_keys = self._place(boxes, self.position[boxes])
        start, end = (
            np.searchsorted(sort_keys, self._place(active, pred, sign * radius))
            for sign in (-1, 1)
        )
        tracks = np.repeat(np.arange(len(active)), end - start)
        return (
            tracks,
            boxes[
                start[tracks] + np.arange(len(tracks)) - np.searchsorted(tracks, tracks)
            ],
        )

    def _continue(
        self, active: np.ndarray, seconds: np.ndarray, boxes: np.ndarray
    ) -> np.ndarray:
        """Match the boxes of one frame per segment to active tracks. Return the matched indices into `active`."""
        settings = self.settings
        pred = self.position[active] + np.tile(self.speed[active] * seconds, 2)

        tracks, boxes = self._neighbours(active, pred, boxes)
        iou = _iou(pred[tracks], self.position[boxes])
        is_eligible = iou >= np.where(
            self.is_faint[boxes], settings.faint_iou, settings.confident_iou
        )
        pairs = np.lexsort(
            (boxes, active[tracks], -iou, self.is_faint[boxes], ~is_eligible)
        )[: is_eligible.sum()]
        pairs = pairs[_greedy_assign(tracks[pairs], boxes[pairs])]

        tracks, boxes = tracks[pairs], boxes[pairs]
        self._correct(active[tracks], boxes, pred[tracks], seconds[tracks])
        return tracks

    def _correct(
        self,
        tracks: np.ndarray,
        boxes: np.ndarray,
        pred: np.ndarray,
        seconds: np.ndarray,
    ) -> None:
        """Update each track with its matched box, blending the prediction with the measurement."""
        residual = self.position[boxes] - pred
        speed_residual = (
            (residual[:, :2] + residual[:, 2:])
            / 2
            / np.where(seconds > 0, seconds, np.inf)
        )
        # A new track has no reliable speed, so average its first measurements. Capping the age then fixes the gain.
        self.parent[boxes], self.age[boxes] = tracks, np.minimum(
            self.age[tracks] + 1, 1 / self.settings.speed_gain
        )
        self.speed[boxes] = _quantize(
            self.speed[tracks] + speed_residual / self.age[boxes, None]
        )
        self.position[boxes] -= _quantize((1 - self.settings.position_gain) * residual)


def _track_chunk(chunk: pa.Table, settings: TrackerSettings) -> pa.Table:
    tracker = _Tracker(chunk, settings)
    tracker.run()
    parent, closing = (
        pa.array(rows, mask=rows < 0) for rows in (tracker.parent, tracker.closing)
    )
    is_linked = tracker.parent >= 0
    last_row = np.searchsorted(tracker.stretch, tracker.stretch, "right") - 1
    is_open = (tracker.closing < 0) & ~np.isin(np.arange(len(chunk)), tracker.parent)
    frames_since_update = np.maximum(tracker.step[last_row], -1) - tracker.step
    motion = np.column_stack(
        [tracker.position, tracker.speed, tracker.age, frames_since_update]
    )
    offsets = np.append(0, np.cumsum(is_open)) * _MOTION_STATE_SIZE
    n_missed = np.where(
        is_linked,
        tracker.step - tracker.step[tracker.parent] - 1,
        chunk["missed_frames"].fill_null(0),
    )
    tracked = append_columns(
        chunk,
        next_tick=chunk["tick"].take(closing),
        next_ts=chunk["ts"].take(closing),
        parent=pc.coalesce(chunk["parent"], chunk["det_id"].take(parent)),
        missed_frames=n_missed.astype(np.int32),
        motion=pa.ListArray.from_arrays(offsets, motion[is_open].ravel()),
        speed_x=tracker.speed[:, 0],
        speed_y=tracker.speed[:, 1],
        is_handed_on=is_open & chunk["next_tick"].is_valid().to_numpy()[last_row],
        **chain_pointers(chunk["det_id"], chunk["parent"], tracker.parent),
    )
    return tracked.filter(
        tracker.is_carried | is_linked | tracker.has_box & ~tracker.is_faint
    )


def _track_segments(
    rows: DataFrame, seeds: DataFrame, settings: TrackerSettings
) -> DataFrame:
    """Run one tracking pass over the segments in `rows`, initializing each with its open tracks from `seeds`."""
    track_fn = partial(_track_chunk, settings=settings)
    sort_columns = [*_SEGMENT_KEY, "tick", "det_id"]
    inputs = rows.unionByName(seeds).withColumn("motion", coalesce("motion", array()))
    return materialize(
        map_chunks(
            inputs,
            _SEGMENT_KEY,
            sort_columns,
            track_fn,
            _TRACKER_OUTPUT_DDL,
            split_groups=False,
        )
    )


def _shift_to_next_segment(rows: DataFrame) -> DataFrame:
    return rows.withColumn("stretch", col("stretch") + 1)


def _union_passes(passes: list[DataFrame], start: int) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (rows.withColumn("pass", lit(n)) for n, rows in enumerate(passes, start)),
    )


def _track_until_converged(
    rows: DataFrame, seeds: DataFrame, settings: TrackerSettings
) -> DataFrame:
    """Reprocess segments until each is seeded with its predecessor's open tracks. Return each segment's last pass."""
    results = [_track_segments(rows, seeds, settings)]
    reprocessed = []
    prev_seeds = seeds.limit(0)
    while True:
        carryover = _shift_to_next_segment(results[-1].filter("is_handed_on")).select(
            rows.columns
        )
        state_counts = (
            carryover.unionByName(prev_seeds)
            .groupBy(*_SEGMENT_KEY, "det_id", *_CARRYOVER_FIELDS)
            .count()
        )
        changed = broadcast_if_small(
            state_counts.filter("count = 1").select(_SEGMENT_KEY).distinct()
        )
        if changed.isEmpty():
            break
        seeds = seeds.join(changed, _SEGMENT_KEY, "anti").unionByName(
            carryover.join(changed, _SEGMENT_KEY, "semi")
        )
        seeds = materialize(seeds)
        changed_rows, changed_seeds = (
            df.join(changed, _SEGMENT_KEY, "semi") for df in (rows, seeds)
        )
        results.append(_track_segments(changed_rows, changed_seeds, settings))
        reprocessed.append(changed)
        prev_seeds = seeds.join(_shift_to_next_segment(changed), _SEGMENT_KEY, "semi")
    if not reprocessed:
        return results[0]
    last_passes = (
        _union_passes(reprocessed, 1)
        .groupBy(_SEGMENT_KEY)
        .agg(F.max("pass").alias("last_pass"))
    )
    all_passes = _union_passes(results, 0).join(
        broadcast_if_small(last_passes), _SEGMENT_KEY, "left"
    )
    return all_passes.filter("pass = coalesce(last_pass, 0)").drop("pass", "last_pass")


def track_by_motion(
    boxes: DataFrame,
    frames: DataFrame,
    settings: TrackerSettings = DEFAULT_TRACKER,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Track boxes given in frame pixel coordinates; `frames` comes from `sequence_frames`.

    Returns all high-confidence boxes and the low-confidence ones that extend a track, with `first_det_id`,
    `previous_det_id`, `point_no`, `missed_frames` since the previous box, and estimated speed in pixels per second.
    A track's last box has the frame that closed it in `next_tick` and `next_ts` or, if the track is still open, its
    `motion` state. Pass the last boxes of open tracks as `carried` to resume them in a later call.
    """
    flagged_frames = frames.withColumn("is_good", isnull("error"))
    rows = flagged_frames.join(
        boxes.withColumn("is_good", lit(True)), [*FRAME_KEY, "is_good"], "left"
    )
    rows = rows.drop("is_good", "error", "at_border").withColumns(
        {"stretch": floor_div(col("frame_index"), settings.stretch_frames)}
        | {name: lit(None).cast(dtype) for name, dtype in _CARRYOVER_FIELDS.items()}
    )
    rows = materialize(rows)
    seeds = rows.limit(0)
    if carried is not None:
        first_segment_seeds = carried.withColumns(
            dict.fromkeys(("stretch", "block"), lit(0))
        )
        seeds = seeds.unionByName(first_segment_seeds, allowMissingColumns=True)
    tracked = _track_until_converged(rows, seeds, settings).filter("NOT is_handed_on")
    chains = tracked.withColumnsRenamed({"det_id": "node", "parent": "previous_det_id"})
    tracks = chains_as_tracks(
        resolve_chain_pointers(chains.drop("stretch", "frame_index", "is_handed_on"))
    )
    return tracks.withColumn("motion", when(size("motion") > 0, col("motion")))


def motion_tracks(
    detections: DataFrame,
    frames: DataFrame,
    settings: TrackerSettings = DEFAULT_TRACKER,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Fuse raw tile detections and track the resulting boxes with `track_by_motion`."""
    boxes = fuse_boxes(
        extract_boat_boxes(detections, settings.faint_score).filter(has_area())
    ).drop("boxes")
    return track_by_motion(boxes, frames, settings, carried)
