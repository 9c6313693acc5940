"""Vectorised processing of millions of small groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

CHUNK_ROWS = 200_000


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int, split_groups: bool
) -> Iterator[pa.Table]:
    """Buffer batches sorted by `_group` into chunks aligned to group boundaries.

    With `split_groups`, a group that fills a whole chunk may be split.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        end = 0
        if len(rows) >= chunk_rows:
            group_ids = rows["_group"].to_numpy()
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            end = (
                len(rows)
                if last_group_start == 0 and split_groups
                else last_group_start
            )
        if end:
            yield rows.slice(0, end)
        buffered = rows.slice(end).to_batches() if end < len(rows) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    added: str,
    chunk_rows: int = CHUNK_ROWS,
    split_groups: bool = True,
) -> DataFrame:
    """Apply `compute` to chunks of whole groups, with each group sorted by `order`.

    `compute` must return the input columns followed by the columns in the DDL string `added`.

    Unlike `applyInArrow`, this incurs Python overhead once per chunk of about `chunk_rows` rows, not once per group.
    With `split_groups`, a group larger than a chunk is split across chunks, so no group has to fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows, split_groups):
            yield from compute(
                chunk.drop_columns("_group").combine_chunks()
            ).to_batches()

    sorted_df = (
        rows.repartition(*keys)
        .withColumn("_group", xxhash64(*keys))
        .sortWithinPartitions("_group", *order)
    )
    return sorted_df.mapInArrow(
        process_partition,
        StructType([*rows.schema.toNullable(), *StructType.fromDDL(added)]),
    )


def append_columns(chunk: pa.Table, **arrays: np.ndarray | pa.ChunkedArray) -> pa.Table:
    """Return the chunk with the given arrays appended as columns."""
    return pa.table(dict(zip(chunk.column_names, chunk.columns, strict=True)) | arrays)
