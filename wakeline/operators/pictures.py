"""Validate, downsample and tile decoded images, and run object detection on them.

Pixels dominate the data volume. Tiles are therefore created as views of a frame's buffer within the task that holds
it, and only boxes are passed downstream.
"""

import time
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    inline_outer,
    lit,
    min_by,
    monotonically_increasing_id,
    substring,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.functions.columns import floor_div
from wakeline.functions.geometry import CORNERS
from wakeline.functions.times import SECOND, micros
from wakeline.operators.ticks import FRAME_COLUMNS, FRAME_KEY
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.scratch import materialize

CHANNELS = 3
FRAMES_PER_SECOND = 15

# A detector maps a tile's pixels (height, width, BGR) to boxes (x1, y1, x2, y2, score, class_id).
Box = tuple[float, float, float, float, float, int]
Detector = Callable[[np.ndarray], Iterable[Box]]

_OUTPUT_BATCH_PIXELS = 4_000_000
# The keys for this many frames (terabytes of images) take about 150 MB.
_MAX_BROADCAST_FRAMES = 2_000_000


@dataclass(frozen=True)
class Tiling:
    """Overlapping square tiles that improve detection of small boats (Akyon et al., ICIP 2022)."""

    size: int = 256
    overlap: float = 0.5

    def starts(self, length: int) -> list[int]:
        """Return tile offsets along an axis; the last tile is aligned with the image edge."""
        last_offset = max(length - self.size, 0)
        return [
            *range(0, last_offset, self.size - int(self.size * self.overlap)),
            last_offset,
        ]

    def cut(self, image: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each tile's left edge, top edge and pixels."""
        for y, x in product(self.starts(image.shape[0]), self.starts(image.shape[1])):
            yield x, y, image[y : y + self.size, x : x + self.size]


DEFAULT_TILING = Tiling()


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    """Drop frames whose `data` is null or too short for their dimensions, and trim padding from the rest."""
    size = col("width").cast("double") * col("height") * CHANNELS
    return frames.where(F.length("data") >= size).withColumn(
        "data", substring("data", lit(1), size.cast("int"))
    )


def downsample_frames(frames: DataFrame, fps: int = FRAMES_PER_SECOND) -> DataFrame:
    """Keep each camera's first valid frame per interval of 1 / `fps` seconds; `skipped` counts the others.

    Frames are selected by key, and the selected keys are broadcast to avoid shuffling image data.
    Falls back to a shuffle join only if there are too many keys to broadcast.
    """
    bucket = floor_div(unix_micros("ts") * fps, micros(SECOND))
    # A numeric sort key for (time, frame) allows hash aggregation; a struct would force sort-based aggregation.
    sort_key = expr(
        "cast(pmod(unix_micros(ts), 1000000) AS decimal(7)) * 20000000000000000000 + frame_no"
    )
    first = min_by("frame_no", sort_key).alias("frame_no")
    skipped = (count("*") - 1).alias("skipped")
    keys = (
        filter_valid_frames(frames)
        .groupBy(bucket.alias("slot"), "camera_id")
        .agg(first, skipped)
        .drop("slot")
    )
    sampled = filter_valid_frames(frames).join(
        broadcast_if_small(keys, _MAX_BROADCAST_FRAMES), ["camera_id", "frame_no"]
    )
    return sampled.select(*frames.columns, "skipped")


def _sum_bytes(values: pa.Array) -> pa.Array:
    return pa.array(
        [int(np.frombuffer(value.as_buffer(), np.uint8).sum()) for value in values],
        pa.int64(),
    )


def byte_sum(column: str) -> Column:
    """Compute a pixel checksum by summing a binary column's bytes."""
    return arrow_udf(_sum_bytes, "long")(column)


def _decompress_pixels(
    data: pa.BinaryScalar, expected_size: int
) -> tuple[bytes, str | None]:
    """Decompress zlib data. Return the pixels and a rejection reason if they are missing, corrupt or the wrong size."""
    if not data.is_valid:
        return b"", "no_data"
    decompressor = zlib.decompressobj()
    try:
        pixels = decompressor.decompress(data.as_buffer(), expected_size + 1)
    except zlib.error:
        return b"", "broken_data"
    if len(pixels) <= expected_size and not decompressor.eof:
        return pixels, "broken_data"
    return pixels, None if len(pixels) == expected_size else "wrong_size"


def _map_batches(
    batches: Iterator[pa.RecordBatch],
    compute: Callable,
    added: pa.Schema,
    packed: bool,
    given: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source_indices, results, n_pixels = [], [], 0
        metadata = zip(
            *(batch[name].to_pylist() for name in ("height", "width", *given))
        )
        for row_index, (data, (height, width, *values)) in enumerate(
            zip(batch["data"], metadata)
        ):
            pixels, error = (
                _decompress_pixels(data, height * width * CHANNELS)
                if packed
                else (data.as_buffer(), None)
            )
            if error:
                outputs = [[None] * (len(added) - 1)]
            else:
                outputs = list(
                    compute(
                        np.frombuffer(pixels, np.uint8).reshape(
                            height, width, CHANNELS
                        ),
                        *values,
                    )
                )
            source_indices += [row_index] * len(outputs)
            results += [(*output, error) for output in outputs]
            n_pixels += height * width
            if n_pixels >= _OUTPUT_BATCH_PIXELS or row_index == batch.num_rows - 1:
                passthrough = batch.drop_columns("data").take(
                    pa.array(source_indices, pa.int64())
                )
                columns = (
                    passthrough.columns + pa.array(results, pa.struct(added)).flatten()
                )
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough.schema.names + added.names
                )
                source_indices, results, n_pixels = [], [], 0


def map_images(
    frames: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    output_ddl: str,
    packed: bool = False,
    given: Sequence[str] = (),
) -> DataFrame:
    """Replace each valid frame's `data` with the rows that `compute` yields for its image and its `given` columns.

    `output_ddl` is the schema of those rows. If `packed` is set, `data` is zlib-compressed and is decompressed only
    inside the task; an invalid frame yields one row of nulls with the reason in an extra `refusal` column.
    """
    added = StructType.fromDDL(f"{output_ddl}, refusal string")
    schema = StructType([*frames.drop("data").schema.toNullable(), *added])
    func = partial(
        _map_batches,
        compute=compute,
        added=to_arrow_schema(added),
        packed=packed,
        given=given,
    )
    return (
        frames.mapInArrow(func, schema)
        if packed
        else filter_valid_frames(frames).mapInArrow(func, schema).drop("refusal")
    )


def tile_frames(
    frames: DataFrame, tiling: Tiling = DEFAULT_TILING, with_pixels: bool = True
) -> DataFrame:
    """Return one row per tile of each valid frame, with its position, size, `byte_sum` and optionally `pixels`."""

    def generate_tile_rows(image: np.ndarray) -> Iterator[tuple]:
        for x, y, tile in tiling.cut(image):
            yield x, y, tile.shape[1], tile.shape[0], int(tile.sum()), (
                tile.tobytes() if with_pixels else None
            )

    tile_ddl = "tile_x int, tile_y int, tile_width int, tile_height int, byte_sum long, pixels binary"
    tiles = map_images(frames, generate_tile_rows, tile_ddl)
    return tiles if with_pixels else tiles.drop("pixels")


def detect_objects(
    frames: DataFrame,
    detector: Detector,
    tiling: Tiling = DEFAULT_TILING,
    packed: bool = False,
) -> DataFrame:
    """Run a detector on every tile. Return one row per valid frame with `boxes`, `inference_ms` and `error`.

    If the detector fails on a tile, its frame gets the error and no boxes; other frames are not affected. For
    `packed`, see `map_images`. Supports streaming DataFrames.
    """

    def detect(image: np.ndarray) -> Iterator[tuple]:
        start_time = time.perf_counter()
        boxes = []
        error = None
        try:
            boxes = [
                (
                    x,
                    y,
                    float(x1),
                    float(y1),
                    float(x2),
                    float(y2),
                    float(score),
                    int(class_id),
                )
                for x, y, tile in tiling.cut(image)
                for x1, y1, x2, y2, score, class_id in detector(tile)
            ]
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield boxes, (time.perf_counter() - start_time) * 1000, error

    box_ddl = "tile_x int, tile_y int, x1 double, y1 double, x2 double, y2 double, score double, class_id int"
    return map_images(
        frames,
        detect,
        f"boxes array<struct<{box_ddl}>>, inference_ms double, error string",
        packed,
    )


def as_frame_rows(detection_results: DataFrame) -> DataFrame:
    """Explode `detect_objects` output to one row per box, keeping frames with no boxes. `frame_no` becomes `tick`."""
    columns = [*FRAME_COLUMNS, *({"refusal"} & set(detection_results.columns))]
    return detection_results.withColumnRenamed("frame_no", "tick").select(
        *columns, inline_outer("boxes")
    )


def as_detections(frame_rows: DataFrame) -> DataFrame:
    """Extract boxes from frame rows and assign a `det_id` whose order within a frame depends only on box values."""
    box_columns = ["tile_y", "tile_x", *CORNERS, "score", "class_id"]
    boxes = frame_rows.where("score IS NOT NULL").select(*FRAME_KEY, *box_columns)
    sorted_boxes = boxes.repartition(*FRAME_KEY).sortWithinPartitions(box_columns)
    return materialize(sorted_boxes.withColumn("det_id", monotonically_increasing_id()))
