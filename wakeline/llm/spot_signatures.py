"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Articles and forms of "to be" are common in prose but rare in menus and banners. A *signature* is one of these anchor
words plus the chain of content words that follows it, so a document's signature set captures its main content and
ignores boilerplate. Documents are compared by the Jaccard similarity of their signature sets.

Only Spark's built-in functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.corpus import document_key, join_results
from wakeline.llm.expressions import indices, let
from wakeline.plans.graphs import find_component_roots
from wakeline.plans.joins import skew_safe_lookup_join
from wakeline.plans.scratch import materialize_as_parquet

THRESHOLD = 0.8

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = (
    *"a an the is are was were be".split(),
    *"der die das den dem des ein eine ist sind".split(),
    *"le la les un une du est sont".split(),
    *"el los las una del es".split(),
)
# Common prepositions, conjunctions and pronouns in the same languages, skipped when building chains.
STOP_WORDS = (
    *"of to in on at by for from with as and or that this it".split(),
    *"zu von mit auf im für als und oder sich nicht".split(),
    *"de à au en dans par pour sur et ou que qui".split(),
    *"con por para y o se su no".split(),
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9


@dataclass(frozen=True)
class ChainParams:
    """Signature chain settings: after an anchor, take every `distance`-th content word, up to `length` words."""

    anchors: tuple[str, ...] = ANCHOR_WORDS
    skipped: tuple[str, ...] = STOP_WORDS
    length: int = 4
    distance: int = 1


def spot_signatures(text: Column, chain_params: ChainParams = ChainParams()) -> Column:
    """Return the sorted, distinct signature hashes of the full text. Chains are truncated at the end of the text.

    The result is never empty. If no content word follows an anchor, every content word starts a chain. A text without
    content words, including null (treated as empty), has its own hash as its only signature.
    """
    text = coalesce(text, lit(""))

    def build_signatures(words: Column, content_positions: Column) -> Column:
        def follows_anchor(index: Column) -> Column:
            return content_positions[index] > coalesce(
                get(content_positions, index - 1) + 1, lit(0)
            )

        def hash_chain(index: Column) -> Column:
            offsets = range(
                chain_params.distance - 1,
                chain_params.distance * chain_params.length,
                chain_params.distance,
            )
            chain = (
                get(words, get(content_positions, index + offset)) for offset in offsets
            )
            return xxhash64(get(words, content_positions[index] - 1), *chain)

        all_indices = indices(size(content_positions))
        anchored_indices = F.filter(all_indices, follows_anchor)
        chain_starts = let(
            anchored_indices,
            lambda matches: when(size(matches) > 0, matches).otherwise(all_indices),
        )
        return when(
            size(content_positions) > 0, transform(chain_starts, hash_chain)
        ).otherwise(array(xxhash64(text)))

    def words_to_signatures(words: Column) -> Column:
        positions = F.filter(
            indices(size(words)),
            lambda position: ~words[position].isin(*chain_params.anchors),
        )
        return let(
            positions,
            lambda content_positions: build_signatures(words, content_positions),
        )

    filtered_words = F.filter(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0),
        lambda word: ~word.isin(*chain_params.skipped),
    )
    return sort_array(array_distinct(let(filtered_words, words_to_signatures)))


def digest(signatures: Column) -> Column:
    """Return the SHA-256 digest of a signature set as 64 hexadecimal digits."""
    return sha2(array_join(signatures.cast("array<string>"), ","), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1."""
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def _prefix_length(overlap_ratio: float) -> Column:
    """Return the length of the rarest-first prefix that must intersect any overlap covering `overlap_ratio` of a set."""
    return col("size") - ceil(col("size") * overlap_ratio - _EPSILON).cast("int") + 1


def _rank_signatures(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's `size` and the signatures `shared` with others, rarest first. Drop sets with too few to match."""
    postings = signature_sets.select(
        "node",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    counts = materialize_as_parquet(
        postings.groupBy("signature").count().filter("count > 1"), "signature-counts"
    )
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    ranked_sets = (
        postings.join(counts, "signature")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
    )
    return materialize_as_parquet(
        ranked_sets.filter(size("shared") >= col("size") * threshold - _EPSILON),
        "ranked-signatures",
    )


def _build_prefix_postings(
    ranked_sets: DataFrame, overlap_ratio: float, threshold: float
) -> DataFrame:
    """Return one posting per prefix signature, with the count remaining from it (`left`) and the set's size `band`.

    Bands are wide enough that similar sets always fall in the same or adjacent bands.
    """
    band = floor(log("size") / (_EPSILON - math.log(threshold))).alias("band")
    prefix = F.slice(
        "shared",
        1,
        greatest(_prefix_length(overlap_ratio) - col("size") + size("shared"), lit(0)),
    )
    postings = ranked_sets.select(
        "node", "size", band, size("shared").alias("left"), posexplode(prefix)
    )
    return postings.selectExpr(
        "col AS signature", "band", "node", "size", "left - pos AS left"
    )


def _passes_positional_filter(threshold: float) -> Column:
    """Check whether sets `a` and `b` can still reach the threshold, assuming this is their first shared signature."""
    min_overlap = threshold / (1 + threshold) * (col("a.size") + col("b.size"))
    return least("a.left", "b.left") >= min_overlap - _EPSILON


def _verify(pairs: DataFrame, ranked_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs (a, b) whose Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in ("a", "b"):
        side_sets = ranked_sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
        )
        pairs = pairs.join(side_sets, side)
    overlap = size(array_intersect("a_shared", "b_shared"))
    min_overlap = threshold / (1 + threshold) * (col("a_size") + col("b_size"))
    return materialize_as_parquet(
        pairs.filter(overlap >= min_overlap - _EPSILON).select("a", "b"), "similar-sets"
    )


def _with_roots(df: DataFrame, roots: DataFrame, node_col: str = "node") -> DataFrame:
    """Set `root` to the component root of the node in `node_col`, defaulting to the node itself."""
    joined = skew_safe_lookup_join(
        df, roots.selectExpr(f"node AS {node_col}", "root AS found"), [node_col]
    )
    return joined.withColumn("root", coalesce("found", node_col)).drop("found")


def _find_similarity_components(
    signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Label each distinct set (node, signatures) with the `root` of its connected component in the similarity graph.

    Each set probes an inverted index for sets of equal or smaller size. The first pass compares it with one set per
    index key, connecting near-duplicate clusters in linear time. The second only pairs sets from different components.
    """
    join_keys = ["signature", "band"]
    ranked_sets = _rank_signatures(signature_sets, threshold)
    index = _build_prefix_postings(
        ranked_sets, 2 * threshold / (1 + threshold), threshold
    )
    probes = _build_prefix_postings(ranked_sets, threshold, threshold).withColumn(
        "band", explode(array("band", col("band") - 1))
    )

    representative = F.min(
        struct(col("size") - col("left"), "node", "size", "left")
    ).alias("b")
    initial_pairs = skew_safe_lookup_join(
        probes.select(*join_keys, struct("*").alias("a")),
        index.groupBy(*join_keys).agg(representative),
        join_keys,
    )
    initial_pairs = (
        initial_pairs.filter(_passes_positional_filter(threshold))
        .selectExpr("a.node AS a", "b.node AS b")
        .filter("a != b")
    )
    initial_roots = find_component_roots(_verify(initial_pairs, ranked_sets, threshold))

    # Postings with the same (root, size, left) have the same pruning bound, so they are pruned as a group.
    members = materialize_as_parquet(
        _with_roots(index, initial_roots), "signature-index"
    )
    members = members.select(
        *join_keys, struct("root", "size", "left").alias("b"), "node"
    )
    probes = _with_roots(probes, initial_roots).select(
        *join_keys, struct("*").alias("a")
    )
    is_candidate = expr(
        "a.root != b.root AND a.size >= b.size"
    ) & _passes_positional_filter(threshold)
    candidate_groups = probes.join(members.drop("node").distinct(), join_keys).filter(
        is_candidate
    )
    remaining_pairs = candidate_groups.join(members, [*join_keys, "b"]).selectExpr(
        "a.node AS a", "node AS b"
    )
    edges = _verify(remaining_pairs, ranked_sets, threshold)
    for side in ("a", "b"):
        edges = _with_roots(edges, initial_roots, side).withColumn(side, col("root"))
    return _with_roots(
        _with_roots(signature_sets, initial_roots), find_component_roots(edges), "root"
    )


def cluster_by_similarity(
    doc_signatures: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `component_id`: the smallest `doc_id` reachable via `signatures` with `jaccard_similarity` >= `threshold`.

    The result is exact. Identical sets, such as those of duplicate rows, are compared only once. Null IDs are ignored
    when taking the minimum, and rows with null signatures get a null `component_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    key = digest(col("signatures"))
    distinct_sets = (
        doc_signatures.filter("signatures IS NOT NULL")
        .groupBy("signatures")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    signature_sets = materialize_as_parquet(
        distinct_sets.withColumns({"key": key, "node": monotonically_increasing_id()}),
        "signature-sets",
    )
    components = _find_similarity_components(signature_sets, threshold)
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_results(
        doc_signatures,
        skew_safe_lookup_join(components, component_ids, ["root"]).select(
            "key", "component_id"
        ),
        key,
    )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    chain_params: ChainParams = ChainParams(),
) -> DataFrame:
    """Add `signatures` from `spot_signatures` and `component_id` from `cluster_by_similarity` to each document."""
    doc_signatures = docs.select(
        document_key(),
        "doc_id",
        spot_signatures(col("text"), chain_params).alias("signatures"),
    )
    return join_results(
        docs,
        cluster_by_similarity(
            materialize_as_parquet(doc_signatures.distinct(), "signatures"), threshold
        ).drop("doc_id"),
    )
