"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact pair search in vantage-point trees.

The top levels of each tree are built from a sample and assign all distinct fingerprints to overlapping shards. Each
shard builds its subtree locally and emits a spanning forest of the pairs it finds, so the shuffled edges never
outnumber the fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wakeline.llm.batches import map_text_blocks, share
from wakeline.llm.corpus import document_key, text_or_empty, join_results
from wakeline.llm.vantage_tree import Tree, split_into_subspaces, find_near_pairs
from wakeline.plans.graphs import find_component_roots
from wakeline.plans.joins import skew_safe_lookup_join
from wakeline.plans.scratch import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 50_000
TREE_SAMPLE_SIZE = 200_000

_SHINGLES_PER_CHUNK = 65_535
_MAX_SAMPLE_FRACTION = 0.1
_MIN_SAMPLES_PER_SHARD = 8


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash `fingerprint`: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return docs.withColumn(
        "fingerprint",
        map_text_blocks(text_or_empty().cast("binary"), compute_fingerprints, "bigint"),
    )


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node in a union-find forest, applying path halving in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes


def _spanning_links(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return edges linking each fingerprint in a shard to the smallest one in its near-duplicate component."""
    points = np.sort(_fingerprints_to_numpy(shard))
    parents = np.arange(len(shard))
    for pairs in find_near_pairs(
        points,
        split_into_subspaces(max_distance)[shard["view"][0].as_py()],
        max_distance,
    ):
        endpoints = points.searchsorted(np.stack(pairs))
        while endpoints.size:
            endpoints = _find_roots(parents, endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
    non_roots = np.flatnonzero(parents != np.arange(len(shard)))
    return pa.table(
        {
            "a": points[non_roots].view(np.int64),
            "b": points[_find_roots(parents, non_roots)].view(np.int64),
        }
    )


def _assign_shards(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    sample_size: int,
) -> DataFrame:
    """Replicate each fingerprint to every leaf (`shard`) it reaches in the tree of each subspace (`view`)."""
    spark = distinct_fingerprints.sparkSession
    count = distinct_fingerprints.count()
    is_sampled = pmod(xxhash64("fingerprint"), lit(count + 1)) < min(
        sample_size, _MAX_SAMPLE_FRACTION * count
    )
    sample = np.sort(
        _fingerprints_to_numpy(distinct_fingerprints.filter(is_sampled).toArrow())
    )
    n_shards = max(
        count / shard_size, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    leaf_size = max(len(sample) / n_shards, _MIN_SAMPLES_PER_SHARD)
    trees = share(
        spark,
        [
            Tree.grow(sample, [subspace], leaf_size)
            for subspace in split_into_subspaces(max_distance)
        ],
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition holding only fingerprints is small, and one tree traversal for it is cheaper than one per batch.
        points = np.concatenate(
            [np.zeros(0, np.uint64), *map(_fingerprints_to_numpy, batches)]
        )
        for subspace_id, tree in enumerate(trees.value):
            for leaf, members in tree.leaves(points):
                yield pa.record_batch(
                    {
                        "view": [subspace_id],
                        "shard": [leaf],
                        "members": [members.view(np.int64)],
                    }
                )

    assignments = distinct_fingerprints.mapInArrow(
        route_to_shards, "view bigint, shard bigint, members array<bigint>"
    )
    return materialize_as_parquet(
        assignments.select("view", "shard", explode("members").alias("fingerprint")),
        "fingerprint-shards",
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    sample_size: int = TREE_SAMPLE_SIZE,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all `fingerprint` pairs within `max_distance` bits.

    The top tree levels are built from a 10% sample, capped at about `sample_size`. Neither `sample_size` nor
    `shard_size` affects the result. An oversized shard, such as a dense cluster, is split into blocks, and each pair
    of blocks is compared within a task.
    """
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    assignments = _assign_shards(
        distinct_fingerprints, max_distance, shard_size, sample_size
    )
    block_counts = assignments.groupBy("view", "shard").agg(
        ceil(F.count("*") / (2 * shard_size)).alias("blocks")
    )
    block_id = pmod(xxhash64("fingerprint", "shard"), col("blocks"))
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    tiles = transform(
        all_block_ids,
        lambda other_id: least(block_id, other_id) * col("blocks")
        + greatest(block_id, other_id),
    )
    tiled = (
        skew_safe_lookup_join(assignments, block_counts, ["view", "shard"])
        .withColumn("tile", explode(tiles))
        .drop("blocks")
    )
    shards = tiled.groupBy("view", "shard", "tile")
    return shards.applyInArrow(
        lambda shard: _spanning_links(shard, max_distance), "a bigint, b bigint"
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and `leader`, the key with the smallest ID in its component."""
    fingerprints = with_fingerprints(docs, shingle_words).select(
        document_key(), "fingerprint"
    )
    fingerprints = materialize_as_parquet(fingerprints.distinct(), "fingerprints")
    roots = find_component_roots(
        link_fingerprints(fingerprints, max_distance)
    ).selectExpr("node AS fingerprint", "root")
    components = skew_safe_lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(
        min_by("key", struct(isnull("key.doc_id"), "key")).alias("leader")
    )
    return skew_safe_lookup_join(components, representatives, ["root"])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest ID reachable via fingerprints within `max_distance` bits.

    Null texts and texts without words all have fingerprint 0, so they share a component. Duplicate rows are treated
    like any other duplicates. Null IDs sort last, so `component_id` is null only if all IDs in the component are null.
    """
    components = _find_components(docs, shingle_words, max_distance)
    return join_results(
        docs,
        components.selectExpr("key", "fingerprint", "leader.doc_id AS component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per `find_near_duplicates` component. Columns are unchanged."""
    representatives = materialize_as_parquet(
        _find_components(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key"),
        "leaders",
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Cast to the exact type of the materialized keys so the join can reuse the window's shuffle.
    key = document_key().cast(representatives.schema["key"].dataType).alias("key")
    deduplicated = (
        docs.select(key, struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.join(representatives, "key", "semi").select("row.*")
