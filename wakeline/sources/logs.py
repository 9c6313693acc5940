"""Read and write JSON Lines logs.

A log is a text file or a directory of text files. Each append adds a segment, a subdirectory whose path encodes its
starting position. Positions are derived from wall-clock time, so they are stable across appends and rotation and keep
increasing when a log is recreated, but they have large gaps. Externally written files have no starting position, so
their lines are numbered from 1 in path order.

A path ending in `.parquet` is treated as a table of recorded messages, whose rows already include their position and
arrival time.
"""

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    zeroifnull,
)

from wakeline.plans.concurrent import repartition_if_few_splits
from wakeline.plans.joins import broadcast_if_small
from wakeline.schemas import MESSAGE_DDL, Feed
from wakeline.sources import files
from wakeline.sources.tables import table_path

FILES_PER_BATCH = 10_000

# Matches a segment file path, capturing the segment, its starting position and the part number.
SEGMENT_FILE = r"/(segment=[^/]+/first=(\d+))/part-(\d+)[^/]*$"

_POSITIONS_PER_FILE = 1 << 28
# With an epoch of 2020-01-01, positions fit in 63 bits for about 70 years.
_POSITIONS_PER_MICROSECOND = 4096
_CLOCK_START = 1_577_836_800_000_000


def is_recorded_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table of recorded messages."""
    return path.rstrip("/").endswith(".parquet")


def position_at(unix_micros: int | Column) -> int | Column:
    """Convert an append time in Unix microseconds to a log position."""
    return (unix_micros - _CLOCK_START) * _POSITIONS_PER_MICROSECOND


def _file_position(path_column: str) -> Column:
    """Return the position preceding a segment file's first line, or null for any other file."""
    start, part_number = (
        regexp_extract(path_column, SEGMENT_FILE, group).try_cast("long")
        for group in (2, 3)
    )
    return start + part_number * _POSITIONS_PER_FILE


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read the lines of a text log as `value`, for order-independent processing."""
    return spark.read.text(path, recursiveFileLookup=True)


def number_lines(lines: DataFrame, unit: Column) -> DataFrame:
    """Add a `unit` derived from `file_path` and a 1-based line `number` within each unit to a text file scan.

    Lines are counted per input split first, so only the per-split counts need to be sorted.
    """
    keys = ["file_path", "file_block_start"]
    row_id = monotonically_increasing_id().alias("row")
    lines = lines.select("value", *(f"_metadata.{name}" for name in keys), row_id)
    counts = (
        lines.groupBy(*keys)
        .agg(count("*").alias("lines"), F.max("row").alias("last"))
        .withColumn("unit", unit)
    )
    offset = F.sum("lines").over(Window.partitionBy("unit").orderBy(*keys)) - col(
        "last"
    )
    lines_with_offset = lines.join(
        broadcast_if_small(counts.withColumn("shift", offset)), keys
    )
    return lines_with_offset.selectExpr("unit", "row + shift AS number", "value")


def read_log(spark: SparkSession, path: str, after: int | None = None) -> DataFrame:
    """Read the lines of a log as `value`, with their position as `seq`.

    Segment files whose first line is at or before position `after` are treated as already read and are not opened.
    """
    if is_recorded_table(path):
        return repartition_if_few_splits(
            spark.read.schema(MESSAGE_DDL).parquet(path), "seq"
        )
    lines = read_lines(spark, path)
    if after is not None:
        lines = lines.filter(
            coalesce(_file_position("_metadata.file_path") >= after, lit(True))
        )
    return number_lines(lines, zeroifnull(_file_position("file_path"))).selectExpr(
        "unit + number AS seq", "value"
    )


def load_log(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's recorded messages from its input table."""
    return read_log(spark, table_path(data_dir, feed.log_table))


def _assign_line_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the input split's base position in `seq` with each line's position.

    This is needed because streaming DataFrames do not support `monotonically_increasing_id`.
    """
    last_split_base, last_position = None, 0
    for batch in batches:
        positions = []
        for split_base, lines in groupby(batch["seq"].to_pylist()):
            first_position = (
                last_position if split_base == last_split_base else split_base
            ) + 1
            positions += range(first_position, first_position + len(list(lines)))
            last_split_base = split_base
            last_position = positions[-1]
        yield batch.set_column(0, "seq", pa.array(positions, pa.int64()))


def stream_log(
    spark: SparkSession, log_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a log directory as `seq`, `logged_at` and `value`, as a substitute for a broker.

    `seq` increases with each line. Files outside segments derive their positions from their modification time.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    if is_recorded_table(log_dir):
        return reader.schema(MESSAGE_DDL).parquet(log_dir)
    modified_at = col("_metadata.file_modification_time")
    file_base = coalesce(
        _file_position("_metadata.file_path"), position_at(F.unix_micros(modified_at))
    )
    split_base = file_base + col("_metadata.file_block_start")
    lines = reader.text(log_dir).select(
        split_base.alias("seq"), modified_at.alias("logged_at"), "value"
    )
    return lines.mapInArrow(_assign_line_positions, MESSAGE_DDL)


def new_segment() -> str:
    """Generate a unique segment name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _list_numeric_ids(spark: SparkSession, directory: str, pattern: str) -> list[int]:
    return [
        int(match[1])
        for name in files.names(spark, directory)
        if (match := re.match(pattern, name))
    ]


def append_log(lines: DataFrame, log_dir: str, segment: str | None = None) -> None:
    """Append the `value` column to a log. Rewriting a named segment overwrites it, so retries are idempotent."""
    spark = lines.sparkSession
    path = f"{log_dir}/segment={segment or new_segment()}"
    end_file = f"{log_dir}/_end"
    end = int(files.read_text(spark, end_file, default="0"))
    start = min(
        _list_numeric_ids(spark, path, r"first=(\d+)"),
        default=max(end, position_at(time.time_ns() // 1000)),
    )
    lines.select("value").write.mode("overwrite").text(f"{path}/first={start}")
    n_files = (
        max(_list_numeric_ids(spark, f"{path}/first={start}", r"part-(\d+)"), default=0)
        + 1
    )
    files.write_text(
        spark, end_file, str(max(end, start + n_files * _POSITIONS_PER_FILE))
    )
