"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces longer than a third of the capacity are *large*. A sequence holds at most two of them, so they are paired by
greedy matching. The remaining pieces are placed using best-fit decreasing.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned on a length histogram whose
size depends only on the capacity. Each piece is then assigned a position by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wakeline.llm.batches import blocks, expand_ranges, lengths_to_offsets
from wakeline.llm.corpus import valid_text
from wakeline.llm.tokens import broadcast_transducer
from wakeline.plans.ordered import earlier
from wakeline.plans.scratch import materialize_as_parquet
from wakeline.sources.tables import create_local_table

CAPACITY = 2048
END_ID = 0

_PIECE_DDL = "piece int, start bigint, length bigint, ids binary"
_ID_BYTES = 4
_RANK_BUCKET_SIZE = 10_000


class SequenceGroup(NamedTuple):
    """Consecutively numbered sequences with the same remaining capacity (`gap`)."""

    gap: int
    first: int
    count: int


class Placement(NamedTuple):
    """Assigns pieces of one length, starting at `first_rank`, to sequences starting at `first`, `per_sequence` each."""

    length: int
    first_rank: int
    per_sequence: int
    first: int
    offset: int


class PackingPlan:
    """The `placements` for a length histogram and the number of sequences they require (`n_sequences`).

    Each length adds at most three sequence groups, and a placement that does not split its group at least halves the
    group's gap. There are therefore O(capacity * log(capacity)) placements, regardless of the number of pieces.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self.n_sequences = 0
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._by_gap: list[SequenceGroup] = []
        lengths_desc = sorted(histogram, reverse=True)
        self._match([length for length in lengths_desc if 3 * length > capacity])
        for length in lengths_desc:
            self._best_fit(length)

    def _open(self, count: int) -> SequenceGroup:
        self.n_sequences += count
        return SequenceGroup(self._capacity, self.n_sequences - count, count)

    def _put(
        self, group: SequenceGroup, length: int, per_sequence: int = 1
    ) -> SequenceGroup:
        rank = self._histogram[length] - self._left[length]
        offset = self._capacity - group.gap
        self.placements.append(
            Placement(length, rank, per_sequence, group.first, offset)
        )
        self._left[length] -= per_sequence * group.count
        return group._replace(gap=group.gap - per_sequence * length)

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair each large piece, longest first, with the longest remaining large piece that fits."""
        for length in large_lengths:
            for paired_length in (
                other
                for other in large_lengths
                if other <= min(length, self._capacity - length)
            ):
                n_pairs = (
                    self._left[length] // 2
                    if paired_length == length
                    else min(self._left[length], self._left[paired_length])
                )
                if n_pairs:
                    insort(
                        self._by_gap,
                        self._put(
                            self._put(self._open(n_pairs), length), paired_length
                        ),
                    )
            if self._left[length]:
                insort(self._by_gap, self._put(self._open(self._left[length]), length))

    def _best_fit(self, length: int) -> None:
        """Place the remaining pieces of `length` in bulk: the best-fit gap stays the best fit until it is too small."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                gap, first_id, count = self._by_gap.pop(best_index)
            else:
                gap, first_id, count = self._open(
                    max(remaining // (self._capacity // length), 1)
                )
            per_sequence = min(gap // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                self._by_gap,
                self._put(SequenceGroup(gap, first_id, n_filled), length, per_sequence),
            )
            if n_filled < count:
                insort(
                    self._by_gap,
                    SequenceGroup(gap, first_id + n_filled, count - n_filled),
                )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into `capacity`-token pieces; only the first can be shorter.

    Returns only `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids` (little-endian uint32).
    A null or empty text yields one piece containing only `end_id`. Input rows are not deduplicated.
    """
    transducer = broadcast_transducer(docs.sparkSession, tokenizer_path)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block] for batch in batches for block in blocks(batch["text"])
        ):
            doc_offsets, ids = transducer.value.encode(rows["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(doc_offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(rows)), n_pieces)
            piece_indices = expand_ranges(0 * n_pieces, n_pieces)
            stops = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(stops - capacity, 0)
            buffers = [
                None,
                pa.py_buffer(np.int32(_ID_BYTES * lengths_to_offsets(stops - starts))),
                pa.py_buffer(ids),
            ]
            columns = {
                "piece": np.int32(piece_indices),
                "start": starts,
                "length": stops - starts,
            }
            packed_ids = pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    **columns,
                    "ids": packed_ids,
                }
            )

    schema = StructType(
        [docs.schema.toNullable()["doc_id"], *StructType.fromDDL(_PIECE_DDL)]
    )
    return docs.select("doc_id", valid_text().alias("text")).mapInArrow(
        split_partition, schema
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's zero-based `sequence_id` and its `offset` in that sequence. Pieces are placed contiguously.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; null or out-of-range lengths raise ValueError.
    Tied and duplicate rows each get their own position. The packing is deterministic for a given set of rows.
    """
    spark = pieces.sparkSession
    unassigned = pieces.drop("sequence_id", "offset")
    rows = materialize_as_parquet(
        unassigned.select("length", struct("*").alias("row")), "token-pieces"
    )
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")

    placements = PackingPlan(histogram, capacity).placements
    plan_schema = ", ".join(
        f"{name} bigint" for name in (*Placement._fields, "n_pieces")
    )
    plan = create_local_table(
        spark,
        [(*placement, histogram[placement.length]) for placement in placements],
        plan_schema,
    )
    placements_desc = sort_array(collect_list(struct(*Placement._fields)), asc=False)
    plan = broadcast(
        plan.groupBy("length", "n_pieces").agg(placements_desc.alias("placements"))
    )

    # Salt frequent lengths to avoid skew: rank within each bucket, then add the row count of the preceding buckets.
    n_buckets = ceil(
        greatest(sqrt("n_pieces") / 2, col("n_pieces") / _RANK_BUCKET_SIZE)
    )
    salted = rows.join(plan.drop("placements"), "length")
    salted = salted.select(
        "length",
        "row",
        pmod(xxhash64("row.doc_id", "row.piece"), n_buckets).alias("slice"),
    )
    preceding_count = F.sum(F.count("*")).over(
        earlier(Window.partitionBy("length").orderBy("slice"))
    )
    bucket_offsets = salted.groupBy("length", "slice").agg(
        coalesce(preceding_count, lit(0)).alias("before")
    )
    bucket_window = Window.partitionBy("length", "slice").orderBy("row")
    rank = col("before") + row_number().over(bucket_window) - 1
    ranked = salted.join(bucket_offsets, ["length", "slice"], "left").select(
        "length", "row", rank.alias("rank")
    )

    matching_placement = F.filter(
        "placements", lambda placement: placement["first_rank"] <= col("rank")
    )[0]
    assigned = ranked.join(plan, "length").select(
        "row", "rank", inline(array(matching_placement))
    )
    return assigned.selectExpr(
        "row.*",
        "first + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` (encoded as in `split_into_pieces`) and piece metadata."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    piece_metadata = transform("parts", lambda part: part.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )
