"""Exact substring deduplication: remove long substrings that occur more than once in a corpus, using suffix arrays.

A *window* is the substring of `min_bytes` bytes starting at a given position in a text. To sort each shard
independently, identical windows must be routed to the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so identical windows share an
   anchor. Consecutive windows with the same anchor form a *piece*. Only piece hashes and positions are shuffled.
2. Pieces with a unique anchor cannot repeat and are dropped. Two samples of identical pieces are enough to detect the
   repeat, so a million copies cost no more to sort than two.
3. The remaining pieces are sharded by anchor. Each shard's suffix array and LCP array identify the repeated windows.
4. A skewed anchor (too many distinct pieces, as in boilerplate) is split by repeating these steps on its pieces with
   longer anchors. In the final round the anchor is the whole window, so every shard has a bounded size.

With `in_words`, the same steps find repeated word passages: each symbol is a word and positions are word offsets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    inline,
    lag,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from wakeline.functions.columns import prevent_inlining
from wakeline.llm.batches import (
    blocks,
    expand_ranges,
    flatten_bytes,
    record,
    lengths_to_offsets,
)
from wakeline.llm.corpus import document_key, text_or_empty, join_results
from wakeline.llm.expressions import merge_ranges
from wakeline.llm.suffix_array import permuted_lcp_array, suffix_array
from wakeline.plans.joins import broadcast_if_small, skew_safe_lookup_join
from wakeline.plans.scratch import materialize_as_parquet

MIN_BYTES = 400
MIN_WORDS = 50
MAX_PIECES_PER_ANCHOR = 256
SHARD_BYTES = 1 << 20

_MAX_PIECE_WINDOWS = 2048
_HASH_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
# Anchors with at most this many pieces are routed by first occurrence, so near duplicates sort as contiguous segments.
_SMALL_ANCHOR_PIECES = 8
_NEIGHBOURHOOD_SYMBOLS = 4096
_RANGES_DDL = "array<struct<start int, stop int>>"


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop offsets in concatenated texts, splitting on ASCII whitespace and text boundaries."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the words of the texts, returning flattened word IDs, per-text offsets and the vocabulary."""
    data, offsets = flatten_bytes(texts)
    starts, stops = _find_word_boundaries(data, offsets)
    bounds = np.append(np.column_stack([starts, stops]), len(data))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), 2 * len(starts), [None, *map(pa.py_buffer, (bounds, data))]
    )
    words = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    return words.indices.to_numpy(), starts.searchsorted(offsets), words.dictionary


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes and per-text offsets. The hashes are consistent across tasks."""
    word_ids, offsets, vocabulary = _dictionary_encode_words(texts)
    hashes = map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64)[word_ids], offsets


def _rank_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's lexicographic rank in the texts' vocabulary as a flat array, with per-text offsets.

    IDs in first-seen order would put adjacent words in adjacent buckets, which induced sorting fills one at a time.
    """
    word_ids, offsets, vocabulary = _dictionary_encode_words(texts)
    return (pc.rank(vocabulary).to_numpy() - 1).astype(np.uint32)[word_ids], offsets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset and anchor of each run of windows that share an anchor in the concatenated texts.

    In periodic text, the anchor can stay the same after the substring that produced it leaves the window. The run is
    split where this first happens, so a run that only repeats within itself still has its anchor counted twice.
    """
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    powers, inverses = (
        np.full(_HASH_CHUNK_SIZE + window, base, np.uint64).cumprod() for base in bases
    )
    chunk_results, prev_anchor = [], None
    for chunk_start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window - 1]
        prefix_sums = np.append(np.uint64(0), (chunk * powers[: len(chunk)]).cumsum())
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * inverses[: len(prefix_sums) - anchor_length]
        minima = _sliding_minimum(hashes, window - anchor_length + 1)
        changes = np.flatnonzero(
            np.append(minima[0] != prev_anchor, minima[1:] != minima[:-1])
        )
        chunk_results.append(
            (
                chunk_start + changes,
                minima[changes],
                chunk_start + 1 + np.flatnonzero(hashes[: len(minima)] == minima),
            )
        )
        prev_anchor = minima[-1]
    changes, anchors, exit_offsets = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    run_starts = np.union1d(changes, offsets[:-1])
    run_starts = np.union1d(
        run_starts,
        exit_offsets[
            np.unique(run_starts.searchsorted(exit_offsets), return_index=True)[1]
        ],
    )
    return (
        run_starts,
        anchors.view(np.int64)[changes.searchsorted(run_starts, "right") - 1],
    )


def _to_document_ranges(
    texts: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert ranges over the concatenated texts to document-relative (key, start, stop) columns."""
    text_indices = offsets.searchsorted(starts, "right") - 1
    shift = texts["start"].to_numpy()[text_indices] - offsets[text_indices]
    return {
        "key": texts["key"].take(text_indices),
        "start": np.int32(starts + shift),
        "stop": np.int32(stops + shift),
    }


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int, in_words: bool
) -> Iterator[pa.RecordBatch]:
    for texts in (batch[block] for batch in batches for block in blocks(batch["data"])):
        data, offsets = (
            _hash_words(texts["data"]) if in_words else flatten_bytes(texts["data"])
        )
        if len(data) < window:
            continue
        run_starts, anchors = _find_anchor_runs(data, offsets, window, anchor_length)
        window_ends = (
            offsets[offsets[:-1].searchsorted(run_starts, "right")] - window + 1
        )
        run_ends = np.minimum(np.append(run_starts[1:], len(data)), window_ends)
        piece_counts = np.maximum(-((run_starts - run_ends) // _MAX_PIECE_WINDOWS), 0)
        starts = np.repeat(
            run_starts, piece_counts
        ) + _MAX_PIECE_WINDOWS * expand_ranges(0 * piece_counts, piece_counts)
        stops = (
            np.minimum(starts + _MAX_PIECE_WINDOWS, np.repeat(run_ends, piece_counts))
            + window
            - 1
        )
        raw_bytes, bounds = (
            data.tobytes(),
            np.column_stack([starts, stops]) * data.itemsize,
        )
        digests = [
            xxh3_64_intdigest(raw_bytes[start:stop]) for start, stop in bounds.tolist()
        ]
        hashes = {
            "anchor": np.repeat(anchors, piece_counts),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
        yield pa.record_batch(
            _to_document_ranges(texts, offsets, starts, stops) | hashes
        )


def _find_repeats_in_shard(
    texts: pa.RecordBatch, window: int, in_words: bool
) -> pa.RecordBatch:
    """Return the ranges covered by windows that occur more than once in the shard."""
    data, offsets = (
        _rank_words(texts["data"]) if in_words else flatten_bytes(texts["data"])
    )
    suffixes = suffix_array(data)
    window_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < window)
    within_text = (
        np.repeat(offsets[1:] - window, np.diff(offsets))[suffixes] >= suffixes
    )
    suffixes = suffixes[within_text]
    window_ids = window_ids[within_text]
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[suffixes] = np.bincount(window_ids)[window_ids] > 1
    continues_run = np.append(False, is_repeated[:-1] & is_repeated[1:])
    continues_run[offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_run)
    last_windows = np.flatnonzero(is_repeated[:-1] & ~continues_run[1:])
    return pa.record_batch(
        _to_document_ranges(texts, offsets, first_windows, last_windows + window)
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, in_words: bool
) -> Iterator[pa.RecordBatch]:
    """Search segments sorted by `home` in shards of about `shard_bytes`, keeping each `home` group in one shard."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        texts = pa.concat_batches([*pending, batch])
        shard_keys, (_, offsets) = texts["home"].to_numpy(), flatten_bytes(
            texts["data"]
        )
        group_starts = np.flatnonzero(
            np.append(True, shard_keys[1:] != shard_keys[:-1])
        )
        shard_starts = group_starts[
            np.unique(offsets[group_starts] // shard_bytes, return_index=True)[1]
        ].tolist()
        yield from (
            _find_repeats_in_shard(texts[start:stop], window, in_words)
            for start, stop in pairwise(shard_starts)
        )
        pending = [texts[shard_starts[-1] :]]
    yield from (_find_repeats_in_shard(texts, window, in_words) for texts in pending)


def _to_byte_ranges(
    word_ranges: np.ndarray,
    text_indices: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Convert (start, stop) word ranges to byte ranges, each relative to the text given by `text_indices`."""
    starts, stops = _find_word_boundaries(data, offsets)
    first_word = starts.searchsorted(offsets[text_indices])
    return (
        np.column_stack(
            [
                starts[first_word + word_ranges[:, 0]],
                stops[first_word + word_ranges[:, 1] - 1],
            ]
        )
        - offsets[text_indices, None]
    )


def _slice_ranges(
    batches: Iterator[pa.RecordBatch], in_words: bool
) -> Iterator[pa.RecordBatch]:
    for texts in (batch[block] for batch in batches for block in blocks(batch["data"])):
        data, offsets = flatten_bytes(texts["data"])
        text_indices = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
        shard_keys, starts, stops = texts["wanted"].flatten().flatten()
        bounds = (
            np.column_stack([starts, stops])
            - texts["start"].to_numpy()[text_indices, None]
        )
        bounds = (
            _to_byte_ranges(bounds, text_indices, data, offsets) if in_words else bounds
        )
        slices = [
            data[start:stop].tobytes()
            for start, stop in bounds + offsets[text_indices, None]
        ]
        keys = texts["key"].take(text_indices)
        yield pa.record_batch(
            {
                "key": keys,
                "start": starts,
                "stop": stops,
                "data": slices,
                "home": shard_keys,
            }
        )


def _keyed_schema(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _with_range_bytes(ranges: DataFrame, texts: DataFrame, in_words: bool) -> DataFrame:
    """Add the bytes of each (key, start, stop, home) range as `data`. Each text is shuffled once, not once per range."""
    ranges_by_key = ranges.groupBy("key").agg(
        collect_list(struct("home", "start", "stop")).alias("wanted")
    )
    contained_ranges = F.filter(
        "wanted",
        lambda span: (span["start"] >= col("start")) & (span["stop"] <= col("stop")),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "start").orderBy("start")
    )
    joined = (
        ranges_by_key.join(texts, "key")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    texts_with_ranges = joined.select(
        "key", "start", "data", contained_ranges.alias("wanted")
    )
    schema = _keyed_schema(texts, "start int, stop int, data binary, home bigint")
    return texts_with_ranges.mapInArrow(
        partial(_slice_ranges, in_words=in_words), schema
    )


def _find_shared_pieces(pieces: DataFrame, max_pieces: float) -> DataFrame:
    """Return the distinct pieces of each repeated anchor, with up to two `samples` and the anchor's shard key (`home`).

    `home` is null if the anchor has too many pieces. `spare` is true if a piece has more occurrences than samples.
    """
    repeated_anchors = (
        pieces.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    location = struct("key", "start", "stop")
    candidates = skew_safe_lookup_join(
        pieces, repeated_anchors, ["anchor"], "semi"
    ).groupBy("anchor", "digest")
    distinct_pieces = candidates.agg(
        array_distinct(array(F.min(location), F.max(location))).alias("samples"),
        count("*"),
    )
    distinct_pieces = materialize_as_parquet(
        distinct_pieces.toDF("anchor", "digest", "samples", "copies"), "distinct-pieces"
    )

    first_location = F.min(col("samples")[0])
    n_pieces = count("*")
    locality_key = xxhash64(
        first_location["key"], floor(first_location["start"] / _NEIGHBOURHOOD_SYMBOLS)
    )
    shard_key = when(
        n_pieces <= max_pieces,
        when(n_pieces <= _SMALL_ANCHOR_PIECES, locality_key).otherwise(col("anchor")),
    )
    shard_keys = materialize_as_parquet(
        distinct_pieces.groupBy("anchor").agg(shard_key.alias("home")), "anchor-homes"
    )
    return distinct_pieces.join(shard_keys, "anchor", "left").withColumn(
        "spare", col("copies") > size("samples")
    )


def _merge_consecutive_pieces(samples: DataFrame, window: int) -> DataFrame:
    """Merge a document's consecutive pieces with the same shard key (`home`) into contiguous segments."""
    window_spec = Window.partitionBy("key").orderBy("start")
    same_shard_key = lag("home").over(window_spec).eqNullSafe(col("home"))
    continues_segment = same_shard_key & (
        lag("stop").over(window_spec) - window + 1
    ).eqNullSafe(col("start"))
    segmented = samples.withColumn("opens", ~continues_segment).withColumn(
        "stretch", count_if("opens").over(window_spec)
    )
    return segmented.groupBy("key", "stretch", "home").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )


def _find_repeated_ranges(
    texts: DataFrame,
    anchor_lengths: list[int],
    max_pieces: int,
    shard_bytes: int,
    in_words: bool,
) -> DataFrame:
    """Return overlapping (key, start, stop) ranges covering the repeated windows in `texts` (key, start, stop, data)."""
    window, (anchor_length, *remaining_lengths) = anchor_lengths[-1], anchor_lengths
    range_schema = _keyed_schema(texts, "start int, stop int")
    split_texts = partial(
        _split_by_anchor, window=window, anchor_length=anchor_length, in_words=in_words
    )
    pieces = materialize_as_parquet(
        texts.mapInArrow(split_texts, f"{range_schema}, anchor bigint, digest bigint"),
        "pieces",
    )
    shared_pieces = _find_shared_pieces(
        pieces, max_pieces if remaining_lengths else float("inf")
    )
    segments = _merge_consecutive_pieces(
        shared_pieces.select("home", inline("samples")), window
    )
    segments = materialize_as_parquet(
        _with_range_bytes(segments, texts, in_words), "stretches"
    )

    partitioned = (
        segments.filter("home IS NOT NULL")
        .repartition("home")
        .sortWithinPartitions("home")
    )
    search = partial(
        _search_shards, window=window, shard_bytes=shard_bytes, in_words=in_words
    )
    repeated_ranges = partitioned.mapInArrow(search, range_schema)
    duplicate_keys = broadcast_if_small(
        shared_pieces.filter("spare").select("anchor", "digest")
    )
    duplicate_pieces = pieces.join(duplicate_keys, duplicate_keys.columns, "semi")
    repeated_ranges = repeated_ranges.union(
        duplicate_pieces.select(repeated_ranges.columns)
    )
    skewed_segments = segments.filter("home IS NULL").drop("home")
    if skewed_segments.isEmpty():
        return repeated_ranges
    return repeated_ranges.union(
        _find_repeated_ranges(
            skewed_segments, remaining_lengths, max_pieces, shard_bytes, in_words
        )
    )


def _find_covered_runs(
    docs: DataFrame, window: int, max_pieces: int, shard_bytes: int, in_words: bool
) -> DataFrame:
    """Return the maximal (start, stop) `runs` covered by repeated windows, for each document `key` that has any."""
    data = col("text").cast("binary")
    # Byte length is an upper bound on word count, so this `stop` and the length filter are valid in both modes.
    texts = docs.select(
        document_key(),
        lit(0).alias("start"),
        length(data).alias("stop"),
        data.alias("data"),
    )
    anchor_lengths = sorted({max(window // 3, 1), max(window * 15 // 16, 1), window})
    ranges = _find_repeated_ranges(
        texts.filter(col("stop") >= window),
        anchor_lengths,
        max_pieces,
        shard_bytes,
        in_words,
    )
    ranges_by_key = ranges.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )
    runs = materialize_as_parquet(
        ranges_by_key.select("key", merge_ranges(col("ranges")).alias("runs")), "spans"
    )
    return broadcast_if_small(runs, array="runs")


def _with_runs(docs: DataFrame, runs: DataFrame, output_col: str) -> DataFrame:
    return join_results(docs, runs.withColumnRenamed("runs", output_col)).withColumn(
        output_col, coalesce(output_col, array())
    )


def _with_repeats(
    docs: DataFrame,
    min_bytes: int,
    min_words: int | None,
    max_pieces: int,
    shard_bytes: int,
) -> DataFrame:
    """Add `repeated_spans` and, if `min_words` is set, `repeated_passages` (still in word offsets)."""
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be positive")
    search = partial(
        _find_covered_runs, docs, max_pieces=max_pieces, shard_bytes=shard_bytes
    )
    annotated = _with_runs(docs, search(min_bytes, in_words=False), "repeated_spans")
    return (
        annotated
        if min_words is None
        else _with_runs(
            annotated, search(min_words, in_words=True), "repeated_passages"
        )
    )


def _passages_to_byte_ranges(texts: pa.Array, passages: pa.Array) -> pa.Array:
    counts = passages.value_lengths().to_numpy()
    byte_ranges = [np.zeros((0, 2), int)]
    for block in blocks(texts):
        text_indices = np.repeat(np.arange(len(counts[block])), counts[block])
        byte_ranges.append(
            _to_byte_ranges(
                np.column_stack(passages[block].flatten().flatten()),
                text_indices,
                *flatten_bytes(texts[block]),
            )
        )
    starts, stops = np.concatenate(byte_ranges).astype(np.int32).T
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), record(start=starts, stop=stops)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add `repeated_spans`: the maximal (start, stop) UTF-8 byte ranges covered by repeated substrings.

    Each substring is `min_bytes` long and lies within one text. Its occurrences may be in the same text and may
    overlap. Every occurrence is marked, including the first, so duplicate rows are fully covered. Null, empty and
    shorter texts have no spans, and long texts are never truncated. `max_pieces_per_anchor` and `shard_bytes`
    only affect shard sizes, not the result.

    If `min_words` is set, also add `repeated_passages`: the maximal byte ranges covered by repeated sequences of that
    many words, regardless of byte length. Words are split on any ASCII whitespace and matching is case-sensitive.
    """
    annotated = _with_repeats(
        docs, min_bytes, min_words, max_pieces_per_anchor, shard_bytes
    )
    if min_words is None:
        return annotated
    passages_col = "repeated_passages"
    byte_ranges_udf = arrow_udf(_passages_to_byte_ranges, _RANGES_DDL)
    text = when(size(passages_col) > 0, col("text")).otherwise("").cast("binary")
    return annotated.withColumn(
        passages_col, prevent_inlining(byte_ranges_udf(text, passages_col))
    )


def _outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts, spans, strict=True):
        data = text.as_py()
        bounds = [
            0,
            *(
                bound
                for span in text_spans.as_py()
                for bound in (span["start"], span["stop"])
            ),
            len(data),
        ]
        yield [
            data[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def bytes_outside_spans() -> Column:
    """Return the bytes of a text outside its `repeated_spans`. A span boundary may split a multi-byte character."""

    def concat_remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _outside_spans(texts, spans)), pa.binary())

    return arrow_udf(concat_remaining_bytes, "binary")(
        text_or_empty().cast("binary"), "repeated_spans"
    )


def _remove_byte_ranges(data: bytes, ranges: list[dict]) -> str:
    """Remove byte ranges (possibly overlapping or unsorted) and decode the rest, dropping partial characters."""
    parts, cursor = [], 0
    for start, stop in sorted((span["start"], span["stop"]) for span in ranges):
        parts.append(data[cursor:start])
        cursor = max(cursor, stop)
    return "".join(part.decode(errors="ignore") for part in (*parts, data[cursor:]))


def _remove_repeats(texts: pa.Array, spans: pa.Array, passages: pa.Array) -> pa.Array:
    """Return the texts with their byte spans and word passages removed, along with the passages as byte ranges.

    Both are computed in one UDF call because each Python step in a task needs its own worker process. Executors reuse
    those workers, and each one later loads its own copy of the models shared by subsequent jobs.
    """
    passages = _passages_to_byte_ranges(texts, passages)
    rows = zip(texts, spans, passages, strict=True)
    cleaned_texts = (
        _remove_byte_ranges(text.as_py(), text_spans.as_py() + text_passages.as_py())
        for text, text_spans, text_passages in rows
    )
    return record(text=pa.array(cleaned_texts, pa.string()), passages=passages)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Like `find_repeated_spans`, but also remove the spans from `text`. Split characters are dropped; null stays null.

    With `min_words`, `repeated_passages` are also removed and merged into `repeated_spans`. Both use the original text.
    """
    annotated = _with_repeats(
        docs, min_bytes, min_words, MAX_PIECES_PER_ANCHOR, SHARD_BYTES
    )
    rows = annotated.select(struct("*").alias("row"))
    text = col("row.text")
    spans = col("row.repeated_spans")
    passages = (
        array().cast(_RANGES_DDL) if min_words is None else col("row.repeated_passages")
    )
    has_repeats = size(spans) + size(passages) > 0
    remove_repeats_udf = arrow_udf(
        _remove_repeats, f"text string, passages {_RANGES_DDL}"
    )
    data = when(has_repeats, text).otherwise("").cast("binary")
    rows = rows.withColumn(
        "cut", prevent_inlining(remove_repeats_udf(data, spans, passages))
    )

    row = col("row").withField(
        "text", when(has_repeats, col("cut.text")).otherwise(text)
    )
    if min_words is not None:
        row = row.withField(
            "repeated_spans", merge_ranges(concat(spans, "cut.passages"))
        )
        row = row.withField("repeated_passages", col("cut.passages"))
    return rows.select(row.alias("row")).select("row.*")
