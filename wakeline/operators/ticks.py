"""Sequence each camera's processed frames and locate bounding boxes within them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    least,
    lit,
    min_by,
    row_number,
)

from wakeline.functions.columns import floor_div
from wakeline.functions.geometry import CORNERS
from wakeline.plans.ordered import SlicedWindow, earlier

# The tick comes first because sorting on a number is much faster than on camera ids with a common prefix.
FRAME_KEY = ["tick", "camera_id"]
FRAME_COLUMNS = [*FRAME_KEY, "ts", "width", "error"]

# Order-dependent processing is partitioned into blocks of this many frames per camera (about 18 minutes at 15 fps).
FRAMES_PER_BLOCK = 16_384

# Zones are defined on frames downscaled to this width.
DISPLAY_WIDTH = 854

CAMERA_WINDOW = SlicedWindow(["camera_id"], "tick_range", ["tick"])


def with_tick_range(
    df: DataFrame, tick_col: str = "tick", length: int = FRAMES_PER_BLOCK
) -> DataFrame:
    """Add the `tick_range` bucket used to split a per-camera window into smaller partitions."""
    return df.withColumn("tick_range", floor_div(col(tick_col), length))


def sequence_frames(
    ticks: DataFrame, frames_per_block: int = FRAMES_PER_BLOCK
) -> DataFrame:
    """Index each camera's frames in tick order, including failed frames and regardless of gaps in the ticks.

    Adds `frame_index` (zero-based and contiguous), its `block`, `at_border` (true for a block's first and last
    frame), and `next_tick` and `next_ts`, which are null for the camera's last frame.
    """
    row_window = CAMERA_WINDOW.rows
    slice_window = CAMERA_WINDOW.slices
    with_slice_stats = CAMERA_WINDOW.carry(
        with_tick_range(ticks.select(*FRAME_COLUMNS), length=frames_per_block),
        frames_before=F.sum(count("*")).over(earlier(slice_window)),
        tick_after=lead(F.min("tick")).over(slice_window),
        ts_after=lead(min_by("ts", "tick")).over(slice_window),
    )
    return with_slice_stats.select(
        *FRAME_COLUMNS,
        (row_number().over(row_window) + expr("coalesce(frames_before, 0) - 1")).alias(
            "frame_index"
        ),
        coalesce(lead("tick").over(row_window), "tick_after").alias("next_tick"),
        coalesce(lead("ts").over(row_window), "ts_after").alias("next_ts"),
    ).selectExpr(
        "*",
        f"frame_index div {frames_per_block} AS block",
        f"frame_index % {frames_per_block} IN (0, {frames_per_block - 1}) AS at_border",
    )


def join_valid_frames(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Join boxes to their frames, dropping boxes whose frame is missing or failed."""
    return boxes.join(frames.filter("error IS NULL").drop("error"), FRAME_KEY)


def with_foot_points(
    boxes: DataFrame, display_width: int | None = DISPLAY_WIDTH
) -> DataFrame:
    """Truncate corners to integer pixels and add the foot point: the box's bottom center, at the boat's waterline.

    Coordinates in frames wider than `display_width` are downscaled to that width; None or 0 disables scaling.
    """
    scale = display_width / col("width") if display_width else lit(1.0)
    columns = {name: expr(f"int(int({name}) * _scale)") for name in CORNERS} | {
        "foot_x": expr("(bigint(x1) + bigint(x2)) / 2 * _scale"),
        "foot_y": expr("bigint(y2) * _scale"),
    }
    return (
        boxes.withColumn("_scale", least(scale, lit(1.0)))
        .withColumns(columns)
        .drop("_scale")
    )
