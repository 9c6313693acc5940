import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    brute_force_component_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, get_physical_plan, table, collect_tuples
from wakeline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from wakeline.llm.vantage_tree import Tree, split_into_subspaces, find_near_pairs
from wakeline.plans.scratch import session_settings


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def clustered_points(n_walks, n_dense_samples):
    """Generate fingerprints from random walks (1-5 bit flips per step) and a dense cluster varying in only 12 bits."""
    rng, points = random.Random(4), set()
    for _ in range(n_walks):
        point = rng.getrandbits(64)
        for _ in range(5):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    points |= {
        sum(rng.getrandbits(1) << 5 * bit for bit in range(12))
        for _ in range(n_dense_samples)
    }
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_near_pairs_match_brute_force(max_distance):
    points, actual = clustered_points(300, 400), set()
    for subspace in split_into_subspaces(max_distance):
        for left, right in find_near_pairs(points, subspace, max_distance):
            actual |= set(zip(left.tolist(), right.tolist()))
    assert actual == {
        (a, b)
        for a, b in combinations(points.tolist(), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    leaves = Tree.grow(points, split_into_subspaces(3)[:1], 200).leaves(points)
    assert sum(len(members) ** 2 for _, members in leaves) < 0.01 * len(points) ** 2


def test_small_overlapping_shards_preserve_connected_components(spark):
    points = clustered_points(120, 200).view(np.int64).tolist()
    fingerprints = table(
        spark, "fingerprint bigint", [{"fingerprint": point} for point in points * 2]
    )
    edges = set(
        map(
            frozenset,
            collect_tuples(
                link_fingerprints(fingerprints, shard_size=30, sample_size=300)
            ),
        )
    )
    expected = brute_force_component_ids(
        points, lambda a, b: ((points[a] ^ points[b]) % 2**64).bit_count() <= 3
    )
    assert (
        brute_force_component_ids(points, lambda a, b: {points[a], points[b]} in edges)
        == expected
    )


@pytest.fixture(scope="module")
def corpus():
    original = generate_text(30, 1500)
    near_duplicates = [(40 + i, f"{original} {generate_text(i, i)}") for i in range(12)]
    return [
        *edge_case_rows(),
        *near_duplicates,
        (70, "One TWO"),
        (71, "one\x0btwo\r\n"),
        (72, "ÉTÉ"),
        (73, "été"),
        (None, original),
    ]


def test_components_match_brute_force(spark, corpus):
    rows = collect_checked_rows(
        find_near_duplicates(
            with_conflicting_columns(
                documents(spark, corpus), "fingerprint", "component_id"
            )
        )
    )
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    assert (
        len(rows) == len(corpus)
        and [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    )
    expected = brute_force_component_ids(
        [row["doc_id"] for row in rows],
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert [row["component_id"] for row in rows] == expected
    assert len({row["fingerprint"] for row in rows if row["component_id"] == 40}) > 1

    deduplicated_rows = collect_checked_rows(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, corpus), "fingerprint")
        )
    )
    # Two unrelated documents share doc_id 6, and both are retained.
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=str) == sorted(
        [*set(expected), 6], key=str
    )
    assert {row["fingerprint"] for row in deduplicated_rows} == {"fingerprint"}


def test_deduplication_shuffles_documents_once(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(
            documents(spark, [(n, generate_text(n % 5, 30)) for n in range(20)])
        )
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(5))
    assert get_physical_plan(deduplicated_df).count("- Exchange ") == 2
