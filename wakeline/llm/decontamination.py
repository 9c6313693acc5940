"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A word span's fingerprint is the minimum hash of its k-grams. Adjacent spans usually share a fingerprint, so a
document has far fewer fingerprints than words, but a span that also occurs in a benchmark item always matches. Each
match is expanded to the spans with that fingerprint and verified word by word, so results are exact.

Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.corpus import document_key, text_or_empty, join_results
from wakeline.llm.expressions import (
    ascii_lower,
    indices,
    let,
    merge_ranges,
    total_length,
)
from wakeline.plans.joins import broadcast_if_small
from wakeline.plans.scratch import materialize_as_parquet

WINDOW_WORDS = 10
GRAM_WORDS = 5

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")


def winnow(words: Column, gram_words: int, span_words: int) -> Column:
    """Return an array of (fingerprint, first, last). Spans starting at words `first` to `last` share the fingerprint."""
    grams_per_span = span_words - gram_words + 1

    def hash_gram(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(gram_words)))

    def compute_min_hashes(hashes: Column) -> Column:
        if grams_per_span == 1:
            return hashes
        starts = indices(size(hashes) - grams_per_span + 1)
        return transform(
            starts,
            lambda start: least(
                *(hashes[start + offset] for offset in range(grams_per_span))
            ),
        )

    def run_length_encode(minima: Column) -> Column:
        def build_run(ends: Column, last: Column, i: Column) -> Column:
            first = coalesce(get(ends, i - 1) + 1, lit(0))
            return struct(
                minima[last].alias("fingerprint"),
                first.alias("first"),
                last.alias("last"),
            )

        run_ends = F.filter(
            indices(size(minima)),
            lambda start: ~minima[start].eqNullSafe(get(minima, start + 1)),
        )
        return let(
            run_ends,
            lambda ends: transform(ends, lambda last, i: build_run(ends, last, i)),
        )

    return let(
        let(
            transform(indices(size(words) - gram_words + 1), hash_gram),
            compute_min_hashes,
        ),
        run_length_encode,
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (item_id, window) pairs. A non-empty item shorter than `window_words` is a single window."""
    items = benchmark.select("item_id", _extract_words()).filter("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", col("start"), window_words).alias("window")
    windows = (
        items.withColumn("start", explode(starts)).select("item_id", window).distinct()
    )
    return materialize_as_parquet(windows, "benchmark-windows")


def _find_candidate_spans(
    docs: DataFrame, windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the document spans (key, start, window) that match a benchmark window's fingerprint and length."""
    # Short items need shorter k-grams. Documents are winnowed once per k, for the shortest window that uses it.
    lengths = sorted(
        length for (length,) in windows.select(size("window")).distinct().collect()
    ) or [window_words]
    span_by_k = {min(length, gram_words): length for length in reversed(lengths)}
    length = size("window")
    first_fingerprints = [
        when(
            least(length, lit(gram_words)) == k,
            winnow(col("window"), k, span)[0]["fingerprint"],
        )
        for k, span in span_by_k.items()
    ]
    lookup = windows.select(
        coalesce(*first_fingerprints).alias("fingerprint"), length.alias("length")
    ).distinct()

    fingerprints = concat(
        *(winnow(col("words"), k, span) for k, span in span_by_k.items())
    )
    winnowed = docs.select(document_key(), _extract_words()).withColumn(
        "fingerprints", fingerprints
    )
    # Use `inline_outer` so the optimizer does not infer a filter that computes the fingerprints a second time.
    exploded = winnowed.select("key", "words", inline_outer("fingerprints"))
    passage = F.slice(
        "words", col("first") + 1, col("last") - col("first") + window_words
    )
    hits = (
        exploded.withColumn("passage", passage)
        .drop("words")
        .join(broadcast_if_small(lookup), "fingerprint")
    )
    candidates = hits.withColumn("start", explode(sequence("first", "last")))
    window = F.slice("passage", col("start") - col("first") + 1, col("length")).alias(
        "window"
    )
    return candidates.select("key", "start", window)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    windows = _benchmark_windows(benchmark, window_words)
    hit_span = struct("start", (col("start") + size("window")).alias("stop"))
    by_document = (
        _find_candidate_spans(docs, windows, window_words, gram_words)
        .join(windows, "window")
        .groupBy("key")
    )
    hits = by_document.agg(
        collect_set(hit_span).alias("hit_spans"),
        collect_set("item_id").alias("item_ids"),
    )
    normalized_cols = {
        "hit_spans": merge_ranges(col("hit_spans")),
        "item_ids": sort_array("item_ids"),
    }
    return materialize_as_parquet(hits.withColumns(normalized_cols), "contamination")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Annotate each full text with its overlap with `benchmark` (item_id, text), in windows of `window_words` words.

    Adds `n_words`, `hit_spans` (merged [start, stop) word ranges covered by matching windows), `n_hit` (the number of
    words in those ranges), sorted `item_ids` and `contaminated`. Matching ignores ASCII case and punctuation. Null
    texts have no words. Duplicate items count once, and items with a null id match but are omitted from `item_ids`.
    `gram_words` trades off fingerprint count against false-positive candidates and never changes the result.
    """
    counted = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    )
    joined = join_results(
        counted, _compute_contamination(docs, benchmark, window_words, gram_words)
    )
    filled = joined.withColumns(
        {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
    )
    return filled.withColumns(
        {"n_hit": total_length(col("hit_spans")), "contaminated": size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the rest unchanged.

    A semi join avoids fan-out per item, so a preamble shared by thousands of items costs no more than one item.
    """
    windows = _benchmark_windows(benchmark, window_words)
    hits = _find_candidate_spans(docs, windows, window_words, gram_words).join(
        windows, "window", "semi"
    )
    hit_keys = broadcast_if_small(hits.select("key").distinct())
    return (
        docs.select(document_key(), struct("*").alias("row"))
        .join(hit_keys, "key", "anti")
        .select("row.*")
    )
