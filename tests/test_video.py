"""Tests for the compressed video pipeline and for detector training and evaluation. Corrupt frames are synthetic."""

import zlib
from functools import partial

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import TaskContext

from tests.cameras import detection, make_site, tick_rows
from tests.clips import RED, clip, label_rows
from tests.restarts import replay_with_crash
from tests.support import assert_same_rows, read_log_lines, table, collect_tuples
from wakeline.jobs.crossings import CAMERA_EVENTS, run_video_crossings, start_live_video
from wakeline.jobs.detectors import (
    MODEL_FILE,
    run_detector_evaluation,
    run_detector_training,
)
from wakeline.jobs.publishing import Publisher
from wakeline.ml.colour_detector import ColourDetector
from wakeline.ml.detectors import bright_patches, find_connected_regions
from wakeline.operators import tracker_quality
from wakeline.operators.ticks import sequence_frames
from wakeline.operators.tracker_quality import compare_trackers
from wakeline.schemas import SHIPS
from wakeline.streaming.gate import REJECTED_FRAMES
from wakeline.streaming.replay import Replay


def flood_fill_components(mask):
    unvisited = set(zip(*np.nonzero(mask)))
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbors = unvisited & {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)}
            unvisited -= neighbors
            component += neighbors
        ys, xs = zip(*component)
        yield min(xs), min(ys), max(xs) + 1, max(ys) + 1, len(component)


@settings(deadline=None, max_examples=300)
@given(arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=9)))
def test_connected_regions_match_flood_fill(mask):
    assert sorted(find_connected_regions(mask, 2)) == sorted(
        region for region in flood_fill_components(mask) if region[-1] >= 2
    )


@settings(deadline=None, max_examples=300)
@given(arrays(np.uint8, (6, 7, 3), elements=st.sampled_from([199, 200, 200, 255])))
def test_padding_only_offsets_bright_patch_boxes(tile):
    actual = sorted(
        box[:4]
        for box in bright_patches(np.pad(tile, ((3, 1), (5, 2), (0, 0))), min_pixels=1)
    )
    assert actual == sorted(
        (x1 + 5, y1 + 3, x2 + 5, y2 + 3)
        for x1, y1, x2, y2, _ in flood_fill_components(tile.min(axis=2) >= 200)
    )


def test_frames_from_one_file_are_processed_in_parallel(spark, tmp_path):
    def raise_partition_id(tile):
        raise RuntimeError(TaskContext.get().partitionId())

    frames = table(spark, "video_frames", clip([[]] * 40))
    run = Replay(spark, str(tmp_path)).run
    frames.coalesce(1).write.parquet(input_dir := str(tmp_path / "inbox"))
    frame_stream = spark.readStream.schema(frames.schema).parquet(input_dir)
    publisher = Publisher.to_folder(str(tmp_path))
    start_live_video(
        frame_stream, raise_partition_id, make_site(spark), publisher, run
    ).awaitTermination()
    task_errors = collect_tuples(REJECTED_FRAMES.read(spark, run), "reason")
    assert len(task_errors) == 40 and len(set(task_errors)) >= min(
        spark.sparkContext.defaultParallelism, 3
    )


def test_live_video_matches_batch_job_across_restarts(spark, tmp_path):
    # At a width of 1280 pixels the inner zone ends at x = 150. The first boat enters while occluded across a batch
    # boundary. The second is last seen in the mouth in frame 15; frame 26 is the first over 2 s later, but is corrupt.
    arriving = [[] if 8 <= n <= 12 else [(max(210 - 8 * n, 20), 20)] for n in range(30)]
    leaving = [[(70 + 8 * n, 100)] if n <= 15 else [] for n in range(30)]
    rows = clip([a + b for a, b in zip(arriving, leaving)], size=(1280, 720))
    rows[3]["data"], rows[19]["data"], rows[26]["data"] = (
        None,
        zlib.compress(b"short"),
        rows[26]["data"][:-5],
    )
    frames = table(spark, "video_frames", rows)
    replay = Replay(spark, str(tmp_path / "live"))

    publisher = Publisher.to_folder(replay.work_dir)
    start_query = partial(
        start_live_video,
        replay.stream(frames, "frame_no"),
        bright_patches,
        make_site(spark),
        publisher,
    )
    replay_with_crash(replay, start_query)
    live_df = CAMERA_EVENTS.read(spark, replay.run)
    assert collect_tuples(live_df, "tick", "event", "enter_total", "exit_total") == [
        (13, "enter", 1, 0),
        (27, "exit", 1, 1),
    ]
    assert (
        len(read_log_lines(publisher.log_of(SHIPS)))
        == publisher.broker.sent(spark).count()
        == 2
    )
    rejected = collect_tuples(REJECTED_FRAMES.read(spark, replay.run), "tick", "reason")
    assert rejected == [(3, "no_data"), (19, "wrong_size"), (26, "broken_data")]

    batch_result = run_video_crossings(
        frames,
        bright_patches,
        make_site(spark),
        Publisher(str(tmp_path / "batch")),
        packed=True,
    )
    assert_same_rows(batch_result.records.select(live_df.columns), live_df)


def test_each_labeled_boat_is_matched_once_by_descending_score(spark, tmp_path):
    def stub_detector(tile):
        return [
            (10, 10, 30, 26, 0.9, 8),
            (30, 10, 50, 26, 0.6, 8),
            (150, 10, 190, 26, 0.4, 8),
            (0, 0, 9, 9, 0.3, 8),
        ]

    frames = table(spark, "video_frames", clip([[], []], size=(200, 100)))
    labels = label_rows([[(10, 10), (100, 60)], [], [(10, 10)]])
    labels[1]["boxes"] = None
    labels = table(spark, "frame_labels", labels)
    metrics = collect_tuples(
        run_detector_evaluation(frames, labels, stub_detector, str(tmp_path))
    )
    assert [row[0] for row in metrics] == list(range(35, 100, 5))
    expected = (
        [(3, 1, 2, 1 / 3, 0.5)] * 2
        + [(2, 1, 2, 0.5, 0.5)] * 4
        + [(1, 1, 2, 1, 0.5)] * 6
        + [(0, 0, 2, None, 0)]
    )
    assert [row[1:] for row in metrics] == expected
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/reports/labels_without_a_valid_frame")
    ) == [("cam", 2, "no_frame")]


def test_trained_detector_finds_dark_boats_on_held_out_camera(spark, tmp_path):
    positions = [[(20 + 60 * n, 50), (240, 200 + 20 * n)] for n in range(4)]
    held_out_clip = clip(positions, "other", hull=(25, 55, 170), water=(150, 110, 60))
    frames = table(spark, "video_frames", clip(positions, hull=RED) + held_out_clip)
    labels = table(
        spark,
        "frame_labels",
        label_rows(positions) + label_rows(positions[:2], "other", "test"),
    )

    untrained = run_detector_training(
        frames, labels.filter("split = 'test'"), str(tmp_path)
    )
    assert (
        untrained.model is None
        and untrained.boats.isEmpty()
        and not (tmp_path / MODEL_FILE).exists()
    )

    result = run_detector_training(frames, labels, str(tmp_path))
    assert result.model == ColourDetector.load(spark, str(tmp_path / MODEL_FILE))
    assert (
        result.metrics.items()
        >= {"train_size": 4, "test_size": 2, "precision": 1, "recall": 1}.items()
    )
    expected = sorted(
        ("other", n, x, y, x + 40, y + 16)
        for n, corners in enumerate(positions)
        for x, y in corners
    )
    assert (
        collect_tuples(result.boats, "camera_id", "frame_no", "x1", "y1", "x2", "y2")
        == expected
    )
    assert result.boats.dtypes == untrained.boats.dtypes


def test_tracker_errors_match_hand_computed_counts(spark):
    # ID 1 is occluded for two frames, then counts as a new boat after a 2.1 s gap. ID 2 switches to 3 without moving.
    tracks = {1: (0, [0, 1, 4, 5, 26]), 2: (300, [0, 1]), 3: (300, [2, 3])}
    rows = [
        detection(0, tick, (x, 0, x + 40.9, 20), score=0.1) | {"track_id": track_id}
        for track_id, (x, ticks) in tracks.items()
        for tick in ticks
    ]
    frames = sequence_frames(table(spark, "ticks", tick_rows(range(30))))
    comparison = collect_tuples(
        compare_trackers(table(spark, "track_boxes", rows * 2), frames)
    )
    assert comparison == [
        ("cam", "motion", 9, 4, 3, 0, 1),
        ("cam", "overlap", 9, 4, 4, 1, 1),
    ]


def test_boat_lookup_is_limited_to_boxes_with_track_mismatches(spark, monkeypatch):
    # The camera swaps the IDs of two stationary boats in frames 40 to 49. A box without a track ID is not counted.
    lookup_calls = []
    original_lookup = tracker_quality._boats_of
    monkeypatch.setattr(
        tracker_quality,
        "_boats_of",
        lambda ids, boxes: lookup_calls.append(ids) or original_lookup(ids, boxes),
    )
    rows = [
        detection(0, tick, (300 * boat_idx, 0, 300 * boat_idx + 40, 20))
        | {"track_id": boat_idx ^ (40 <= tick < 50)}
        for boat_idx in (0, 1)
        for tick in range(100)
    ]
    boxes = table(spark, "track_boxes", [*rows, detection(0, 0, (500, 0, 540, 20))])
    comparison = collect_tuples(
        compare_trackers(
            boxes, sequence_frames(table(spark, "ticks", tick_rows(range(100))))
        )
    )
    assert comparison == [
        ("cam", tracker, 200, 2, 2, 4, 4) for tracker in ("motion", "overlap")
    ]
    assert [ids.count() for ids in lookup_calls] == [8]


def test_boat_identity_spans_tick_ranges_until_timeout(spark):
    frame_numbers = [0, 1, 2, 3, 30, 31]
    ticks = [row | {"tick": row["tick"] * 10_000} for row in tick_rows(frame_numbers)]
    boxes = [
        detection(0, tick * 10_000, (0, 0, 40, 20)) | {"track_id": 1}
        for tick in frame_numbers
    ]
    comparison = compare_trackers(
        table(spark, "track_boxes", boxes),
        sequence_frames(table(spark, "ticks", ticks)),
    )
    assert collect_tuples(comparison) == [
        ("cam", "motion", 6, 2, 2, 0, 0),
        ("cam", "overlap", 6, 2, 1, 0, 1),
    ]
