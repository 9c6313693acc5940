import random
import re

import pytest
from pyspark.sql.functions import col, lit, repeat, split, when

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table
from wakeline.llm.decontamination import drop_contaminated, find_contamination, winnow


def benchmark(spark, items):
    return table(
        spark,
        "item_id bigint, text string",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def assert_matches_brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for row in rows:
        words, hit_positions, matched_ids = split_words(row["text"]), set(), set()
        for length in set(map(len, ngram_index)):
            for start in (
                i
                for i in range(len(words) - length + 1)
                if words[i : i + length] in ngram_index
            ):
                hit_positions.update(range(start, start + length))
                matched_ids |= ngram_index[words[start : start + length]]
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row["item_ids"] == sorted(matched_ids - {None})
        assert [
            i for span in row["hit_spans"] for i in range(span["start"], span["stop"])
        ] == sorted(hit_positions)


def test_winnowing_covers_every_span_with_few_fingerprints(spark):
    (runs,) = (
        documents(spark, [(1, generate_text(1, 3000))])
        .select(winnow(split("text", " "), 5, 10))
        .first()
    )
    assert [start for run in runs for start in range(run.first, run.last + 1)] == list(
        range(2991)
    )
    assert len(runs) / 2991 == pytest.approx(2 / 7, abs=0.03)


def test_flags_overlap_of_ten_words_but_not_nine(spark):
    item_words = generate_text(50, 30).split()
    long_text = edge_case_rows()[-1][1]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words)),
        (9, " ".join(item_words)),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, generate_text(8, 100)),
        (7, long_text[-200:]),
        (8, generate_text(5, 20)),
    ]
    corpus = [
        *edge_case_rows(),
        (20, f"so {', '.join(item_words[20:]).upper()}"),
        (21, f"{' '.join(item_words[3:12])} so"),
    ]
    docs = with_conflicting_columns(documents(spark, corpus), "n_hit", "item_ids")
    rows = collect_checked_rows(
        find_contamination(docs, with_conflicting_columns(benchmark(spark, items)))
    )
    assert len(rows) == len(corpus)
    assert_matches_brute_force(rows, items)
    assert {
        row["doc_id"]: row["n_hit"] for row in rows if row["doc_id"] in (20, 21)
    } == {20: 10, 21: 0}

    clean_rows = collect_checked_rows(drop_contaminated(docs, benchmark(spark, items)))
    assert sorted(str(row["text"]) for row in clean_rows) == sorted(
        str(row["text"]) for row in rows if not row["n_hit"]
    )


@pytest.mark.parametrize("lengths", [(12, 30), (1, 2, 3, 4, 7, 9, 10, 14)])
def test_hash_ties_and_short_items_match_brute_force(spark, lengths):
    rng = random.Random(9)

    def make_text(n_words):
        return " ".join(
            rng.choices(["a", "B", "É", "é", "😀"], [20, 8, 1, 1, 1], k=n_words)
        )

    items = list(
        enumerate(
            make_text(length) if length > 4 else "É é 😀 a"[: 2 * length]
            for length in lengths * 2
        )
    )
    corpus = list(enumerate(make_text(length) for length in range(70)))
    assert_matches_brute_force(
        collect_dicts(
            find_contamination(documents(spark, corpus), benchmark(spark, items))
        ),
        items,
    )


def test_shared_preamble_does_not_cause_join_explosion(spark):
    preamble = generate_text(60, 10)
    benchmark_df = spark.range(20_000).select(
        col("id").alias("item_id"), lit(preamble).alias("text")
    )
    text = when(col("id") > 0, repeat(lit(f"{preamble} "), 20)).otherwise(
        generate_text(61, 50)
    )
    docs = spark.range(5000).select(col("id").alias("doc_id"), text.alias("text"))
    assert [row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()] == [
        0
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, edge_case_rows()[:6]), benchmark(spark, [])
        ).count()
        == 6
    )
