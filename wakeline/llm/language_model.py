"""Score texts with a word-level language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each of the most frequent words
has a dedicated *unit* (output symbol) in the maximum-entropy model. All other words are hashed by prefix into the
remaining units, whose probability is split in proportion to add-one smoothed word counts. Unseen words have a count
of zero. The vocabulary table can therefore grow to any size while per-task memory stays fixed.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from wakeline.llm.batches import (
    blocks,
    map_text_blocks,
    record,
    share,
    lengths_to_offsets,
)
from wakeline.llm.corpus import document_key, valid_text, join_results
from wakeline.llm.maxent import MaxEnt
from wakeline.plans.scratch import materialize_as_parquet

WIDTH = 32
HASH_BITS = 17
ROUNDS = 2
HEAD_WORDS = 200_000

_MAX_HEAD_WORD_BYTES = 64
_SPELLING_BYTES = 3
_WEIGHT_SHARDS = 1024
_PARTIAL_SCORES_DDL = "n_tokens bigint, n_head bigint, log_head_counts double, log_unit_shares double, tail array<string>"


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens. The end token is the empty string, so it cannot collide with a word."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent `words` and their `counts`. The top `n_own` each have a dedicated unit out of `n_units`."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_units: int

    def ranks(self, words: pa.Array, top_n: int | None = None) -> np.ndarray:
        """Return each word's index in the `top_n` head words (all by default), or -1 if it is absent."""
        return pc.index_in(words, self.words[:top_n]).fill_null(-1).to_numpy()

    def units(self, tokens: pa.DictionaryArray) -> np.ndarray:
        """Map each token to its unit ID."""
        prefixes = pc.binary_slice(
            tokens.dictionary.cast(pa.binary()), 0, _SPELLING_BYTES
        ).dictionary_encode()
        prefix_hashes = np.array(
            list(map(zlib.crc32, prefixes.dictionary.to_pylist()))
        )[prefixes.indices.to_numpy()]
        ranks = self.ranks(tokens.dictionary, self.n_own)
        units = np.where(
            ranks >= 0, ranks, self.n_own + prefix_hashes % (self.n_units - self.n_own)
        )
        return units.take(tokens.indices.to_numpy())


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds the `count` of each training `word`; `masses` holds smoothed unit counts."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    head: HeadVocabulary
    masses: np.ndarray
    maxent: MaxEnt


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.chunked_array(
            [
                _tokenize(batch["text"][block]).flatten()
                for block in blocks(batch["text"])
            ]
        )
        yield pa.record_batch(pc.value_counts(tokens).flatten(), ["word", "count"])


def _frequent_words(
    vocabulary: DataFrame, count_histogram: dict[int, int], max_words: int
) -> pa.Table:
    """Return up to `max_words` most frequent words, minus long ones. Ties that span the cutoff are all excluded."""
    counts = sorted(count_histogram, reverse=True)
    cutoff_index = np.searchsorted(
        np.cumsum([count_histogram[count] for count in counts]), max_words, "right"
    )
    is_short = octet_length("word") <= _MAX_HEAD_WORD_BYTES
    top_words = vocabulary.filter(
        (col("count") > [*counts, 0][cutoff_index]) & is_short
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _unit_masses(vocabulary: DataFrame, head: HeadVocabulary) -> np.ndarray:
    masses = (
        np.append(head.counts[: head.n_own], np.zeros(head.n_units - head.n_own)) + 1
    )
    prefix_hash = crc32(substring(col("word").cast("binary"), 1, _SPELLING_BYTES))
    hashed_words = vocabulary.filter(
        ~col("word").isin(head.words[: head.n_own].to_pylist())
    )
    by_unit = hashed_words.groupBy(
        head.n_own + prefix_hash % (head.n_units - head.n_own)
    )
    for unit, mass in by_unit.agg(F.sum(col("count") + 1)).collect():
        masses[unit] += mass
    return masses


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average the per-task deltas for each weight shard, weighted by token count."""
    weighted_sums, token_counts = {}, {}
    for batch in batches:
        for shard_id, n_tokens, delta in zip(*batch.to_pydict().values(), strict=True):
            weighted_sums[shard_id] = weighted_sums.get(
                shard_id, 0
            ) + n_tokens * np.frombuffer(delta, np.float16).astype(float)
            token_counts[shard_id] = token_counts.get(shard_id, 0) + n_tokens
    for shard_id, total in weighted_sums.items():
        yield pa.record_batch(
            {
                "part": [shard_id],
                "change": [np.float32(total / token_counts[shard_id]).tobytes()],
            }
        )


def _train_round(texts: DataFrame, head: HeadVocabulary, maxent: MaxEnt) -> MaxEnt:
    """Run SGD on each partition from the same initial weights, then average the weight deltas in a shuffle."""
    broadcast_model = share(texts.sparkSession, (head, maxent))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_vocab, initial = broadcast_model.value
        local_model = replace(initial, weights=initial.weights.copy())
        update_counts = np.zeros(len(initial.weights), int)
        n_tokens = 0
        for tokens in (
            _tokenize(batch["text"][block])
            for batch in batches
            for block in blocks(batch["text"])
        ):
            units = head_vocab.units(tokens.flatten().dictionary_encode())
            local_model.descend(units, tokens.value_lengths().to_numpy(), update_counts)
            n_tokens += len(units)
        if n_tokens:
            shard_deltas = np.array_split(
                np.float16(local_model.weights - initial.weights), _WEIGHT_SHARDS
            )
            columns = {
                "part": np.arange(_WEIGHT_SHARDS),
                "tokens": np.full(_WEIGHT_SHARDS, n_tokens),
            }
            yield pa.record_batch(
                columns | {"change": [delta.tobytes() for delta in shard_deltas]}
            )

    deltas = texts.mapInArrow(
        train_partition, "part bigint, tokens bigint, change binary"
    ).repartition("part")
    weights = maxent.weights.copy()
    shards = np.array_split(weights, _WEIGHT_SHARDS)
    for shard_id, delta in deltas.mapInArrow(
        _average_weight_deltas, "part bigint, change binary"
    ).collect():
        shards[shard_id] += np.frombuffer(delta, np.float32).reshape(
            shards[shard_id].shape
        )
    broadcast_model.unpersist()
    return replace(maxent, weights=weights)


def train_language_model(
    docs: DataFrame,
    width: int = WIDTH,
    hash_bits: int = HASH_BITS,
    rounds: int = ROUNDS,
    head_words: int = HEAD_WORDS,
) -> LanguageModel:
    """Build the vocabulary and train on every token, using each document in exactly one of the `rounds`.

    Null texts are treated as empty, and rows are not deduplicated. An empty corpus gives a uniform distribution over
    units. The model has `width` ** 2 units, and `width` must be even. At most `head_words` counts are broadcast; the
    rest are looked up with a join. Counts are exact, but the weights vary slightly with the input partitioning.
    """
    texts = docs.select(valid_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    # Safe to collect: N tokens produce fewer than sqrt(2 * N) distinct counts.
    count_histogram = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
    top_words = _frequent_words(vocabulary, count_histogram, head_words)
    n_dedicated = min(len(top_words), width * width // 2)
    head = HeadVocabulary(
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
        n_dedicated,
        width * width,
    )

    masses = _unit_masses(vocabulary, head)
    maxent = MaxEnt.untrained(masses.reshape(width, width), hash_bits)
    for round_index in range(rounds):
        maxent = _train_round(
            texts.filter(pmod(xxhash64("text"), lit(rounds)) == round_index),
            head,
            maxent,
        )
    n_tokens = sum(count * n_words for count, n_words in count_histogram.items())
    return LanguageModel(
        vocabulary, n_tokens, sum(count_histogram.values()), head, masses, maxent
    )


def _compute_partial_scores(
    texts: pa.Array, head: HeadVocabulary, masses: np.ndarray, maxent: MaxEnt
) -> pa.StructArray:
    """Return the per-text sums that need no vocabulary join, plus the `tail` words that still need a lookup."""
    token_lists = _tokenize(texts)
    tokens = token_lists.flatten().dictionary_encode()
    lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)[:-1]
    units = head.units(tokens)
    counts = np.append(head.counts, 0)[head.ranks(tokens.dictionary)].take(
        tokens.indices.to_numpy()
    )
    n_head = np.add.reduceat(counts > 0, offsets, dtype=np.int64)
    tail_words = tokens.filter(pa.array(counts == 0)).dictionary_decode()
    return record(
        n_tokens=lengths,
        n_head=n_head,
        log_head_counts=np.add.reduceat(np.log10(counts + 1), offsets),
        log_unit_shares=np.add.reduceat(
            maxent.log10_probabilities(units, lengths) - np.log10(masses)[units],
            offsets,
        ),
        tail=pa.ListArray.from_arrays(lengths_to_offsets(lengths - n_head), tail_words),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each text.

    `score` comes from the model and `base_score` from an add-one smoothed unigram baseline. A null or empty text
    contains only the end token. Identical texts get identical results.
    """
    broadcast_model = share(docs.sparkSession, (model.head, model.masses, model.maxent))
    partial_scores_col = map_text_blocks(
        valid_text(),
        lambda texts: _compute_partial_scores(texts, *broadcast_model.value),
        _PARTIAL_SCORES_DDL,
    )
    partial_scores = (
        docs.select(document_key(), partial_scores_col.alias("sums"))
        .select("key", "sums.*")
        .dropDuplicates(["key"])
    )
    partial_scores = materialize_as_parquet(
        partial_scores.withColumn("row", monotonically_increasing_id()), "text-sums"
    )

    known_tail_words = partial_scores.select("row", explode("tail").alias("word")).join(
        model.vocabulary, "word"
    )
    tail_scores = known_tail_words.groupBy("row").agg(
        F.count("*").alias("n_tail"), expr("sum(log10(count + 1)) AS log_tail_counts")
    )
    log_counts = expr("log_head_counts + coalesce(log_tail_counts, 0)")
    scores = partial_scores.join(tail_scores, "row", "left").select(
        "key",
        "n_tokens",
        expr("n_head + coalesce(n_tail, 0) AS n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)
        ).alias("base_score"),
        (log_counts + col("log_unit_shares")).alias("score"),
    )
    return join_results(docs, scores)
