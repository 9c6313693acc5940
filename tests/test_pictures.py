"""Tests for downsampling, tiling and object detection on decoded frames."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    MIDNIGHT,
    NO_BROADCAST_CONF,
    at,
    collect_dicts,
    run_duckdb,
    get_physical_plan,
    table,
    collect_tuples,
)
from wakeline.ml.detectors import NoPositiveExamplesError, OnnxDetector, PixelDetector
from wakeline.operators.pictures import (
    Tiling,
    detect_objects,
    downsample_frames,
    tile_frames,
)
from wakeline.plans.scratch import session_settings
from wakeline.queries.catalog import QUERIES
from wakeline.sources.tables import load


def pictures(folder):
    for frame in run_duckdb(folder, "FROM frames ORDER BY ts, frame_no").to_pylist():
        num_bytes = frame["width"] * frame["height"] * 3
        if len(frame["data"] or b"") >= num_bytes:
            yield frame, np.frombuffer(frame["data"][:num_bytes], np.uint8).reshape(
                frame["height"], frame["width"], 3
            )


def reference_tiles(folder):
    for frame, image in pictures(folder):
        ys, xs = (
            {min(start, max(n - 256, 0)) for start in range(0, n, 128)}
            for n in image.shape[:2]
        )
        for x in xs:
            for y in ys:
                yield (frame["camera_id"], frame["frame_no"], x, y), image[
                    y : y + 256, x : x + 256
                ]


def frame_row(frame_no, image):
    size = {"width": image.shape[1], "height": image.shape[0]}
    return {
        "camera_id": "cam",
        "frame_no": frame_no,
        "ts": at(seconds=frame_no),
        **size,
        "data": image.tobytes(),
    }


def test_downsampling_keeps_first_frame_per_time_bucket(spark, folder):
    buckets = defaultdict(list)
    for frame, image in pictures(folder):
        bucket = (frame["ts"] - MIDNIGHT) * 15 // timedelta(seconds=1)
        buckets[frame["camera_id"], bucket].append(
            (frame["camera_id"], frame["frame_no"], image.sum())
        )
    actual = collect_tuples(
        QUERIES["downsample_frames"](spark, folder),
        "camera_id",
        "frame_no",
        "byte_sum",
        "skipped",
    )
    assert actual == sorted(
        (*frames[0], len(frames) - 1) for frames in buckets.values()
    )


def test_downsampling_is_idempotent(spark, odd_dir):
    downsampled = downsample_frames(load(spark, odd_dir, "frames")).drop("skipped")
    assert collect_tuples(downsample_frames(downsampled)) == [
        (*row, 0) for row in collect_tuples(downsampled)
    ]
    assert all(
        len(row["data"]) == row["width"] * row["height"] * 3
        for row in collect_dicts(downsampled)
    )


def test_downsampling_does_not_shuffle_or_sort_images(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        downsampled = downsample_frames(load(spark, data_dir, "frames"))
        assert downsampled.toArrow().num_rows
    assert not any(
        node in get_physical_plan(downsampled) for node in ("- Exchange ", "Sort")
    )


def test_tiles_cover_every_valid_frame(spark, folder):
    expected = sorted(
        (*key, tile.shape[1], tile.shape[0], tile.sum())
        for key, tile in reference_tiles(folder)
    )
    assert collect_tuples(QUERIES["tile_frames"](spark, folder)) == expected
    tiles_with_pixels = tile_frames(load(spark, folder, "frames"))
    actual = collect_tuples(
        tiles_with_pixels, "camera_id", "frame_no", "tile_x", "tile_y", "pixels"
    )
    assert actual == sorted(
        (*key, tile.tobytes()) for key, tile in reference_tiles(folder)
    )


def test_detects_bounding_box_of_bright_pixels_per_tile(spark, folder):
    expected = []
    for key, tile in reference_tiles(folder):
        ys, xs = np.nonzero((tile >= 200).all(axis=2))
        if len(xs):
            area = (np.ptp(xs) + 1) * (np.ptp(ys) + 1)
            expected.append(
                (
                    *key,
                    xs.min(),
                    ys.min(),
                    xs.max() + 1,
                    ys.max() + 1,
                    len(xs) / area,
                    8,
                )
            )
    actual = collect_tuples(QUERIES["detect_objects"](spark, folder))
    assert [row[:-1] for row in actual] == sorted(expected)
    assert all(row[-1] >= 0 for row in actual)


def test_detector_failure_is_isolated_to_its_frame(spark):
    def stub_detector(tile):
        if tile[0, 0, 0] == 9:
            raise RuntimeError("out of memory")
        return [(0, 0, 1, 1, 0.5, 8)] * tile[0, 0, 0]

    first_bytes = [(0, 0), (2, 1), (1, 9)]
    rows = (
        frame_row(n, np.repeat(np.uint8(pair), 3).reshape(1, 2, 3))
        for n, pair in enumerate(first_bytes)
    )
    detections = detect_objects(
        table(spark, "frames", rows), stub_detector, Tiling(size=1)
    )
    outcomes = {
        row["frame_no"]: (len(row["boxes"]), row["error"])
        for row in collect_dicts(detections)
    }
    assert outcomes == {
        0: (0, None),
        1: (3, None),
        2: (0, "RuntimeError: out of memory"),
    }


def test_detector_trained_on_bright_boats_detects_dim_boats_in_held_out_frames(spark):
    rng = np.random.default_rng(1)

    def make_scene(brightness):
        image = (
            np.linspace(0.6 * brightness, 10, 60)[:, None, None]
            + rng.integers(0, 8, (60, 120, 3))
        ).astype(np.uint8)
        corners = [(x + rng.integers(30), rng.integers(50)) for x in (0, 60)]
        for x, y in corners:
            image[y : y + 8, x : x + 20] = brightness
        image[rng.integers(60), 55] = 255
        return image, [(x, y, x + 20, y + 8) for x, y in corners]

    detector = PixelDetector.fit(
        table(spark, "frames", (frame_row(n, make_scene(220)[0]) for n in range(20)))
    )
    for image, expected_boxes in (make_scene(150) for _ in range(20)):
        assert sorted(box[:4] for box in detector(image)) == expected_boxes


def test_fit_learns_hull_brightness_and_requires_positive_examples(spark):
    image = np.full((60, 120, 3), 30, np.uint8)
    with pytest.raises(NoPositiveExamplesError):
        PixelDetector.fit(table(spark, "frames", [frame_row(0, image)]))
    image[20:30, 40:70] = 190
    detector = PixelDetector.fit(table(spark, "frames", [frame_row(0, image)]))
    assert [box[:4] for box in detector(image)] == [(40, 20, 70, 30)]


def make_constant_onnx_model(output):
    """Build a serialized stub ONNX model that returns `output` for any input."""

    def varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + varint(value >> 7)
        )

    def field(number, value):
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    float_tensor = field(2, field(1, field(1, 1)))
    weights = (
        b"".join(field(1, n) for n in output.shape)
        + field(2, 1)
        + field(8, b"w")
        + field(9, output.tobytes())
    )
    identity_node = field(1, b"w") + field(2, b"boxes") + field(4, b"Identity")
    graph_io = field(11, field(1, b"image") + float_tensor) + field(
        12, field(1, b"boxes") + float_tensor
    )
    graph = (
        field(1, identity_node) + field(2, b"constant") + field(5, weights) + graph_io
    )
    return field(1, 8) + field(7, graph) + field(8, field(2, 13))


def test_onnx_detector_runs_in_spark_tasks(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    output = np.zeros((1, 4 + 10, 2), np.float32)
    output[0, :4, 0], output[0, 4 + 8] = (30, 10, 40, 8), (0.75, 0.01)
    (tmp_path / "boats.onnx").write_bytes(make_constant_onnx_model(output))
    frames = table(spark, "frames", [frame_row(0, np.zeros((20, 45, 3), np.uint8))])
    (frame,) = collect_dicts(
        detect_objects(frames, OnnxDetector(str(tmp_path / "boats.onnx")))
    )
    assert frame["error"] is None
    assert [tuple(box.values()) for box in frame["boxes"]] == [
        (0, 0, 10, 6, 45, 14, 0.75, 8)
    ]
