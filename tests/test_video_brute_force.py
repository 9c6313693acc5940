"""Compare the video and tracker queries with brute-force reference implementations over the same tables."""

import zlib
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby, pairwise

import numpy as np

from tests.support import run_duckdb, run_named_statement, collect_tuples
from wakeline.ml.detectors import bright_patches
from wakeline.operators.pictures import Tiling
from wakeline.queries.catalog import QUERIES

TWO_SECONDS = timedelta(seconds=2)


def area(box):
    return max(box[2] - box[0], 0) * max(box[3] - box[1], 0)


def shared(a, b):
    return area((max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), min(a[3], b[3])))


def overlap(a, b):
    return shared(a, b) and shared(a, b) / (area(a) + area(b) - shared(a, b))


def mutual_best_matches(prev_boxes, curr_boxes):
    """Map indices in `curr_boxes` to indices in `prev_boxes` for mutual best matches with IoU of at least 0.2."""

    def best_match(box, candidates):
        return max(range(len(candidates)), key=lambda n: overlap(box, candidates[n]))

    matches = {
        n: best_match(box, prev_boxes) for n, box in enumerate(curr_boxes) if prev_boxes
    }
    return {
        n: m
        for n, m in matches.items()
        if overlap(curr_boxes[n], prev_boxes[m]) >= 0.2
        and best_match(prev_boxes[m], curr_boxes) == n
    }


def reference_fused_boxes(image):
    """Return the fused (x1, y1, x2, y2, score) box of each boat in an image, by descending score."""
    groups = []
    for x, y, tile in Tiling().cut(image):
        for x1, y1, x2, y2, score, _ in (
            box for box in bright_patches(tile) if box[4] >= 0.35
        ):
            box = (x + x1, y + y1, x + x2, y + y2, score)
            overlapping = [
                group
                for group in groups
                if any(2 * shared(box, b) >= min(area(box), area(b)) for b in group)
            ]
            groups = [group for group in groups if group not in overlapping] + [
                sum(overlapping, [box])
            ]
    boxes = (
        (*np.min(group, axis=0)[:2], *np.max(group, axis=0)[2:]) for group in groups
    )
    return sorted(boxes, key=lambda box: (-box[4], box))


@cache
def valid_frames(folder):
    frames = []
    for row in run_duckdb(
        folder, "FROM video_frames ORDER BY camera_id, frame_no"
    ).to_pylist():
        try:
            pixels = np.frombuffer(zlib.decompress(row["data"] or b""), np.uint8)
        except zlib.error:
            continue
        if len(pixels) == row["height"] * row["width"] * 3:
            frames.append(
                row
                | {
                    "found": reference_fused_boxes(
                        pixels.reshape(row["height"], row["width"], 3)
                    )
                }
            )
    return frames


def test_detector_evaluation_matches_reference(spark, folder):
    label_rows = run_duckdb(folder, "FROM frame_labels").to_pylist()
    labels = {(row["camera_id"], row["frame_no"]): row["boxes"] for row in label_rows}
    n_boats, outcomes = 0, []
    for frame in valid_frames(folder):
        if (boxes := labels.get((frame["camera_id"], frame["frame_no"]))) is not None:
            unmatched = [
                box
                for label, *box in (box.values() for box in boxes if box)
                if label == "boat" and area(box)
            ]
            n_boats += len(unmatched)
            for box in frame["found"]:
                candidates = [boat for boat in unmatched if overlap(box, boat) >= 0.5]
                outcomes.append((box[4], bool(candidates)))
                if candidates:
                    unmatched.remove(
                        max(candidates, key=lambda boat: overlap(box, boat))
                    )
    by_threshold = {
        threshold: [matched for score, matched in outcomes if score >= threshold / 100]
        for threshold in range(35, 100, 5)
    }
    actual = collect_tuples(
        QUERIES["evaluate_detector"](spark, folder),
        "min_score_pct",
        "found",
        "matched",
        "boats",
    )
    assert actual == [
        (threshold, len(matched), sum(matched), n_boats)
        for threshold, matched in by_threshold.items()
    ]


def point_in_polygon(vertices, x, y):
    inside = False
    for (xa, ya), (xb, yb) in pairwise(
        [vertex.values() for vertex in vertices + vertices[:1]]
    ):
        cross_product = (xb - xa) * (y - ya) - (yb - ya) * (x - xa)
        if cross_product == 0 and (x - xa) * (x - xb) <= 0 and (y - ya) * (y - yb) <= 0:
            return True
        inside ^= (ya > y) != (yb > y) and cross_product * (yb - ya) > 0
    return inside


def events_by_overlap(frames, zones):
    """Yield (frame_no, event) for one camera, matching each box to the last box of an active track by IoU."""
    tracks = []
    for frame in frames:
        expired = [track for track in tracks if frame["ts"] - track["ts"] > TWO_SECONDS]
        yield from (
            (frame["frame_no"], "exit")
            for track in expired
            if track["zones"][-2:] == ["inner", "mouth"]
        )
        tracks = [track for track in tracks if track not in expired]
        matches = mutual_best_matches(
            [track["box"] for track in tracks], frame["found"]
        )
        scale = min(854 / frame["width"], 1)
        for box_idx, box in enumerate(frame["found"]):
            if box_idx not in matches:
                tracks.append({"zones": []})
            (track := tracks[matches.get(box_idx, -1)]).update(box=box, ts=frame["ts"])
            bottom_center = (box[0] + box[2]) / 2 * scale, box[3] * scale
            zone = [
                name
                for name in ("mouth", "inner")
                if point_in_polygon(zones.get(name, []), *bottom_center)
            ][:1]
            if zone and zone != track["zones"][-1:]:
                track["zones"] += zone
                if track["zones"] == ["mouth", "inner"]:
                    yield frame["frame_no"], "enter"


def test_live_video_events_approximately_match_reference_iou_tracker(spark, folder):
    cameras = run_named_statement(folder, "resolve_camera_locations").to_pylist()
    resolved_camera_ids = {row["camera_id"] for row in cameras if row["status"] == "ok"}
    zones, expected = defaultdict(dict), Counter()
    for row in run_duckdb(folder, "FROM zones").to_pylist():
        zones[row["camera_id"]][row["zone"]] = row["vertices"]
    for camera_id, frames in groupby(
        valid_frames(folder), lambda frame: frame["camera_id"]
    ):
        if camera_id in resolved_camera_ids:
            expected.update(
                (camera_id, *event)
                for event in events_by_overlap(frames, zones[camera_id])
            )
    actual = Counter(
        collect_tuples(
            QUERIES["live_video_job"](spark, folder), "camera_id", "frame_no", "event"
        )
    )
    # When two boats touch and merge into one box, the two trackers may separate them differently.
    assert (
        actual & expected
        and ((actual - expected) + (expected - actual)).total()
        <= 3 + 0.05 * expected.total()
    )


def test_tracker_comparison_matches_reference(spark, folder):
    frames = run_duckdb(
        folder,
        """SELECT camera_id, ts, list([trunc(x1), trunc(y1), trunc(x2), trunc(y2), track_id] ORDER BY track_id)
            FILTER (track_id IS NOT NULL AND error IS NULL) AS boxes
        FROM ticks LEFT JOIN (SELECT DISTINCT * FROM track_boxes) USING (camera_id, tick)
        GROUP BY camera_id, tick, ts ORDER BY camera_id, tick""",
    )
    counts = defaultdict(Counter)
    last_frame = defaultdict(list)
    last_seen = {}
    for camera_id, ts, boxes in (row.values() for row in frames.to_pylist()):
        prev_boxes, last_frame[camera_id] = last_frame[camera_id], []
        matches = mutual_best_matches([box for box, _, _ in prev_boxes], boxes or [])
        for box_idx, box in enumerate(boxes or []):
            seen_at, boat, boat_track = last_seen.get(
                (camera_id, box[4]), (None, None, None)
            )
            if is_new := seen_at is None or ts - seen_at > TWO_SECONDS:
                boat = object()
            _, track_boat, track = (
                prev_boxes[matches[box_idx]]
                if box_idx in matches
                else (None, boat, object())
            )
            counts[camera_id].update(
                boxes=1, boats=is_new, tracks=box_idx not in matches
            )
            counts[camera_id].update(
                switches=not is_new and track is not boat_track,
                joins=track_boat is not boat,
            )
            last_seen[camera_id, box[4]] = ts, boat, track
            last_frame[camera_id].append((box, boat, track))

    rows = collect_tuples(QUERIES["compare_trackers"](spark, folder))
    motion_rows, overlap_rows = rows[::2], rows[1::2]
    assert overlap_rows == sorted(
        (camera_id, "overlap", *totals.values()) for camera_id, totals in counts.items()
    )
    assert [row[2:4] for row in motion_rows] == [row[2:4] for row in overlap_rows]
    assert sum(row[5] for row in motion_rows) < sum(row[5] for row in overlap_rows)
