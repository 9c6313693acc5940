import random

import pytest
from pyspark.sql.functions import array, col, lit, sort_array, xxhash64

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    brute_force_component_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table
from wakeline.llm.spot_signatures import (
    ChainParams,
    find_similar_documents,
    cluster_by_similarity,
    jaccard_similarity,
    spot_signatures,
)


def assert_groups_match_brute_force(rows, threshold):
    sets = [set(row["signatures"]) for row in rows]
    ids = [row["doc_id"] for row in rows]
    expected = brute_force_component_ids(
        ids, lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    )
    assert [row["component_id"] for row in rows] == expected


@pytest.mark.parametrize(
    ("chains", "expected"),
    [
        (ChainParams(length=2), ["the boat left", "a quiet harbor", "is gone"]),
        (ChainParams(length=2, distance=2), ["the left harbor", "a harbor gone", "is"]),
    ],
)
def test_chains_start_at_anchors_and_skip_stopwords(spark, chains, expected):
    text = lit("Menu | The boat left for a quiet harbor, and now it is gone.")
    expected_col = sort_array(
        array(*(xxhash64(*map(lit, chain.split())) for chain in expected))
    )
    actual_hashes, expected_hashes = (
        spark.range(1).select(spot_signatures(text, chains), expected_col).first()
    )
    assert actual_hashes == expected_hashes


def test_similarity_ignores_boilerplate_and_decreases_with_edits(spark):
    text = generate_text(1, 600)
    cases = [
        (text, f"Home | Login | Contact\n{text.upper()}", 1, 1),
        (text, text[: len(text) * 3 // 4] + generate_text(2, 150), 0.5, 0.7),
        (text, generate_text(2, 600), 0, 0),
        ("red green blue", "Red, green, blue!", 1, 1),
        ("red green blue", "pink grey black", 0, 0),
        ("???", "!!!", 0, 0),
        (None, "", 1, 1),
    ]
    pairs_df = table(
        spark, "a string, b string", [{"a": a, "b": b} for a, b, *_ in cases]
    )
    similarities = pairs_df.select(
        jaccard_similarity(spot_signatures(col("a")), spot_signatures(col("b")))
    ).collect()
    assert all(
        low <= value <= high
        for (value,), (*_, low, high) in zip(similarities, cases, strict=True)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_connected_components(spark, threshold):
    rng = random.Random(3)
    sets = [set(rng.sample(range(60), rng.randint(1, 25))) for _ in range(40)]
    while len(sets) < 400:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(70), rng.randint(0, 4))) or {0}
        )
    rng.shuffle(sets)
    records = [
        {"doc_id": doc_id, "signatures": sorted(signatures)}
        for doc_id, signatures in enumerate(sets)
    ]
    rows = collect_dicts(
        cluster_by_similarity(
            table(spark, "doc_id bigint, signatures array<bigint>", records), threshold
        )
    )
    assert len(rows) == 400 and 3 < len({row["component_id"] for row in rows}) < 300
    assert_groups_match_brute_force(rows, threshold)


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark):
    corpus = edge_case_rows() + [
        (100 + seed, f"{generate_text(40, 400)} {generate_text(seed, 12)}")
        for seed in range(60)
    ]
    rows = collect_checked_rows(
        find_similar_documents(
            with_conflicting_columns(
                documents(spark, corpus), "signatures", "component_id"
            )
        )
    )
    assert (
        len(rows) == len(corpus)
        and sum(row["component_id"] == 100 for row in rows) == 60
    )
    assert_groups_match_brute_force(rows, 0.8)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []
