"""Tests for overlap suppression, box fusion, track linking and motion tracking."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.cameras import detection, tick_rows
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_named_statement,
    table,
    collect_tuples,
)
from wakeline.operators import motion
from wakeline.operators.detections import (
    extract_boat_boxes,
    fuse_boxes,
    suppress_overlapping_boxes,
    build_fragment_edges,
)
from wakeline.operators.linking import link_tracks
from wakeline.operators.motion import TrackerSettings, motion_tracks
from wakeline.operators.ticks import sequence_frames
from wakeline.queries.catalog import QUERIES
from wakeline.sources.tables import load_tables


def compute_boat_boxes(spark, rows):
    return extract_boat_boxes(table(spark, "detections", rows))


def test_suppressed_box_still_suppresses_lower_scoring_box(spark):
    rows = (
        detection(n, 0, (230 + 10 * n, 0, 260 + 10 * n, 10), score=0.9 - n / 10)
        for n in range(3)
    )
    assert collect_tuples(
        suppress_overlapping_boxes(compute_boat_boxes(spark, rows)), "det_id"
    ) == [(0,)]


def test_identical_boxes_are_deduplicated_without_pairwise_comparison(spark):
    box = compute_boat_boxes(spark, [detection(0, 0, (0, 0, 9, 9))])
    duplicates = box.withColumn("det_id", expr("explode(sequence(0L, 99999))"))
    scored_duplicates = duplicates.withColumn("score", expr("0.5D + det_id % 7 / 100"))
    assert collect_tuples(suppress_overlapping_boxes(scored_duplicates), "det_id") == [
        (6,)
    ]
    assert collect_tuples(fuse_boxes(scored_duplicates), "det_id", "boxes") == [
        (6, 100_000)
    ]


def test_fragments_are_fused_transitively_beyond_grid_bounds(spark):
    fragments = (
        detection(1000 - n, 0, (50 * n - 500, 0, 50 * n - 400, 10)) for n in range(200)
    )
    assert collect_tuples(
        fuse_boxes(compute_boat_boxes(spark, fragments)), "det_id", "x1", "x2", "boxes"
    ) == [(801, -500, 9550, 200)]


def test_edge_count_is_linear_in_box_count_for_dense_frames(spark):
    overlapping = [
        detection(n, 0, (n % 100, n // 100, n % 100 + 150, n // 100 + 150))
        for n in range(8000)
    ]
    disjoint = [
        detection(
            10_000 + n, 1, (n % 60 * 4, n // 60 * 4, n % 60 * 4 + 3, n // 60 * 4 + 3)
        )
        for n in range(3600)
    ]
    boxes = compute_boat_boxes(spark, overlapping + disjoint)
    assert build_fragment_edges(boxes).count() == 8000 + 7999 + 3600
    assert Counter(collect_tuples(fuse_boxes(boxes), "tick", "boxes")) == {
        (0, 8000): 1,
        (1, 1): 3600,
    }


def test_small_frames_are_fused_with_one_shuffle(spark):
    fragments = (detection(n, n // 2, (n, 0, n + 50, 10)) for n in range(6))
    plan = get_physical_plan(fuse_boxes(compute_boat_boxes(spark, fragments)))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_whole_frame_fusion_matches_grid_fusion(spark):
    rng, rows = random.Random(0), []
    for det_id in range(3000):
        x = rng.randrange(-100, 300, 10)
        y = rng.randrange(0, 60, 10)
        corners = x, y, x + rng.randrange(-10, 70, 10), y + rng.randrange(-10, 50, 10)
        score = rng.choice([0.5, 0.9, float("nan")])
        camera_id = rng.choice(["a", "b", None])
        rows.append(detection(det_id, rng.randrange(40), corners, score, camera_id))
    grid_result, *other_results = (
        fuse_boxes(compute_boat_boxes(spark, rows), small_frame_boxes=limit)
        for limit in (0, 25, 3000)
    )
    for result in other_results:
        assert_same_rows(result, grid_result)


def test_iou_threshold_below_half_is_rejected(spark):
    with pytest.raises(ValueError, match="at least 0.5"):
        suppress_overlapping_boxes(compute_boat_boxes(spark, []), min_iou=0.3)


def test_tracks_are_linked_across_blocks(spark, odd_dir):
    detections, ticks = load_tables(spark, odd_dir, "detections", "ticks")
    linked = link_tracks(
        suppress_overlapping_boxes(extract_boat_boxes(detections)),
        sequence_frames(ticks, frames_per_block=2),
    )
    expected = run_named_statement(odd_dir, "link_tracks")
    assert_same_rows(linked.select(*expected.column_names), expected)


def moving_boat_detections(boat_id, ticks, start_x, speed, score=0.9, camera_id="cam"):
    """Build detections for a boat moving `speed` pixels per frame, with IDs of `1000 * boat_id + tick`."""
    x_by_tick = {tick: start_x + speed * tick for tick in ticks}
    return [
        detection(1000 * boat_id + tick, tick, (x, 50, x + 40, 70), score, camera_id)
        for tick, x in x_by_tick.items()
    ]


def run_motion_tracker(spark, rows, frames=60, **settings):
    camera_ids = {row["camera_id"] for row in rows}
    ticks = table(
        spark,
        "ticks",
        (
            row
            for camera_id in camera_ids
            for row in tick_rows(range(frames), camera_id)
        ),
    )
    return collect_dicts(
        motion_tracks(
            table(spark, "detections", rows),
            sequence_frames(ticks),
            TrackerSettings(**settings),
        )
    )


@pytest.mark.parametrize("stretch_frames", [20, 1024])
def test_track_ids_are_preserved_when_boats_cross_during_occlusion(
    spark, stretch_frames
):
    visible_ticks = [tick for tick in range(60) if not 15 <= tick <= 25]
    rows = (
        moving_boat_detections(1, visible_ticks, 0, 8)
        + moving_boat_detections(2, visible_ticks, 320, -8)
        + moving_boat_detections(3, visible_ticks, 0, 8, camera_id="other")
    )
    points = run_motion_tracker(spark, rows, stretch_frames=stretch_frames)
    expected = {
        1000 * boat_id + tick: (1000 * boat_id, n)
        for boat_id in (1, 2, 3)
        for n, tick in enumerate(visible_ticks, 1)
    }
    assert {
        row["det_id"]: (row["first_det_id"], row["point_no"]) for row in points
    } == expected
    reacquired = {
        row["det_id"]: (row["missed_frames"], round(row["speed_x"], -1))
        for row in points
        if row["tick"] == 26
    }
    assert reacquired == {1026: (11, 80), 2026: (11, -80), 3026: (11, 80)}


def test_low_confidence_boxes_only_extend_tracks_and_long_gap_ends_track(spark):
    rows = (
        moving_boat_detections(1, range(5), 0, 2)
        + moving_boat_detections(1, range(5, 10), 0, 2, score=0.2)
        + moving_boat_detections(1, range(40, 45), 0, 2)
    )
    points = run_motion_tracker(
        spark, rows + moving_boat_detections(2, range(60), 400, 0, score=0.2)
    )
    assert Counter(row["first_det_id"] for row in points) == {1000: 10, 1040: 5}


def test_track_keeps_low_confidence_boxes_across_segment_boundary(spark):
    rows = [
        detection(n, n, (n, 50, n + 40, 70), 0.2 if 900 <= n < 1200 else 0.9)
        for n in range(1300)
    ]
    assert Counter(
        row["first_det_id"] for row in run_motion_tracker(spark, rows, frames=1300)
    ) == {0: 1300}


def test_motion_tracks_are_independent_of_segment_length(spark, odd_dir):
    detections, ticks = load_tables(spark, odd_dir, "detections", "ticks")
    settings = (TrackerSettings(stretch_frames=length) for length in (1000, 30, 13))
    baseline, *segmented_results = (
        motion_tracks(detections, sequence_frames(ticks), config).toArrow()
        for config in settings
    )
    for result in segmented_results:
        assert (
            result.sort_by("det_id").to_pylist()
            == baseline.sort_by("det_id").to_pylist()
        )


def test_open_track_state_is_preserved_across_empty_batch(spark):
    def process_batch(ticks, visible_ticks, previous_state=None):
        frames = sequence_frames(table(spark, "ticks", tick_rows(ticks)))
        points = motion_tracks(
            table(spark, "detections", moving_boat_detections(1, visible_ticks, 0, 8)),
            frames,
            carried=previous_state,
        )
        return points.filter("motion IS NOT NULL")

    state_columns = [
        "camera_id",
        "tick",
        "ts",
        "det_id",
        "x1",
        "y1",
        "x2",
        "y2",
        "motion",
    ]
    state_before = process_batch(range(8), range(5)).select(state_columns)
    state_after = process_batch([], [], state_before).select(state_columns)
    assert collect_dicts(state_after) == collect_dicts(state_before)
    assert collect_tuples(
        process_batch(range(8, 12), [11], state_after), "first_det_id", "missed_frames"
    ) == [(1004, 6)]


def test_motion_tracks_never_fork_and_are_less_fragmented_than_overlap_tracks(
    spark, folder
):
    points_by_track = defaultdict(list)
    for track, point_no, tick in collect_tuples(
        QUERIES["motion_tracks"](spark, folder), "first_det_id", "point_no", "tick"
    ):
        points_by_track[track].append((point_no, tick))
    for track in points_by_track.values():
        assert track == list(enumerate(sorted({tick for _, tick in track}), 1))
    assert (
        0
        < len(points_by_track)
        < len(
            set(run_named_statement(folder, "link_tracks")["first_det_id"].to_pylist())
        )
    )


def test_tracker_input_has_no_null_arrays_and_only_open_tracks_have_motion_state(
    spark, monkeypatch
):
    captured_inputs = []
    original_map_chunks = motion.map_chunks

    def map_chunks_spy(df, *args, **kwargs):
        captured_inputs.append(df)
        return original_map_chunks(df, *args, **kwargs)

    monkeypatch.setattr(motion, "map_chunks", map_chunks_spy)
    points = run_motion_tracker(spark, moving_boat_detections(1, range(60), 0, 2))
    assert [row["det_id"] for row in points if row["motion"] is not None] == [1059]
    assert captured_inputs and all(
        df.filter("motion IS NULL").isEmpty() for df in captured_inputs
    )
