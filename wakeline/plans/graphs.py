"""Chain resolution and connected components for graphs of any size.

Nearly all edges connect rows that are close together in a camera's timeline. Both algorithms therefore co-locate
related rows and resolve them locally in chunks of bounded size. Only the few cross-chunk edges need iterative joins,
so no chain, frame or camera has to fit in a task's memory.

Rows are identified by the bigint column `node`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from wakeline.plans.chunks import CHUNK_ROWS, map_chunks, append_columns
from wakeline.plans.joins import broadcast_if_small, skew_safe_lookup_join
from wakeline.plans.scratch import materialize

POINTERS_DDL = "root bigint, depth bigint, unsettled boolean"


def _follow_pointers(pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index's root (an index that points to itself) and its depth below that root."""
    depths = (pointers != np.arange(len(pointers))).astype(np.int64)
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        depths = depths + depths[pointers]
        pointers = next_pointers
    return pointers, depths


def chain_pointers(
    nodes: pa.ChunkedArray, parents: pa.ChunkedArray, parent_indices: np.ndarray
) -> dict:
    """Point each row to its chain's root or, if the root is in another chunk, to its nearest external ancestor.

    `parent_indices` is negative where a row's parent is not in this chunk. Returns the columns of `POINTERS_DDL`.
    """
    heads, depths = _follow_pointers(
        np.where(parent_indices < 0, np.arange(len(nodes)), parent_indices)
    )
    ancestors = parents.take(heads)
    unresolved = ancestors.is_valid().to_numpy()
    return {
        "root": pc.coalesce(ancestors, nodes.take(heads)),
        "depth": depths + unresolved,
        "unsettled": unresolved,
    }


def _contract_chains(chunk: pa.Table) -> pa.Table:
    parent_indices = (
        pc.index_in(chunk["parent"], chunk["node"]).fill_null(-1).to_numpy()
    )
    return append_columns(
        chunk, **chain_pointers(chunk["node"], chunk["parent"], parent_indices)
    )


def _as_jump_targets(pointers: DataFrame) -> DataFrame:
    return pointers.select(
        col("node").alias("root"), struct("root", "depth", "unsettled").alias("onward")
    )


def _jump_pointers(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each row's pointer with its target's pointer. A chain's root points to itself."""
    updates = {
        "root": coalesce("onward.root", "root"),
        "depth": expr("depth + coalesce(onward.depth, 0)"),
        "unsettled": expr("onward.unsettled IS TRUE"),
    }
    return pointers.join(targets, "root", "left").withColumns(updates).drop("onward")


def _jump_until_converged(pointers: DataFrame) -> DataFrame:
    """Apply pointer doubling until convergence. Each iteration halves the longest remaining path to a root."""
    pointers = materialize(pointers)
    while not pointers.filter("unsettled").isEmpty():
        pointers = materialize(_jump_pointers(pointers, _as_jump_targets(pointers)))
    return pointers


def resolve_chain_pointers(chains: DataFrame) -> DataFrame:
    """Resolve every pointer from `chain_pointers` to its chain's root. The input is read several times."""
    external_nodes = chains.filter("unsettled").select(col("root").alias("node"))
    if not external_nodes.isEmpty():
        pointers = chains.select("node", "root", "depth", "unsettled")
        resolved = _jump_until_converged(
            pointers.join(broadcast_if_small(external_nodes.distinct()), "node", "semi")
        )
        chains = _jump_pointers(chains, broadcast_if_small(_as_jump_targets(resolved)))
    return chains.drop("unsettled")


def resolve_chains(
    nodes: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Replace `parent`, which is null at a chain's root, with the `root` node ID and the row's `depth` below it.

    `partition_keys` and `order` only control data locality; they never change the result.
    """
    chains = map_chunks(
        nodes, partition_keys, order, _contract_chains, POINTERS_DDL, chunk_rows
    )
    return resolve_chain_pointers(materialize(chains.drop("parent")))


def merge_component_labels(
    labels: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the given edges. Each label is the smallest index in its component."""
    while not np.array_equal(
        source_labels := labels[source], target_labels := labels[target]
    ):
        np.minimum.at(
            labels,
            np.maximum(source_labels, target_labels),
            np.minimum(source_labels, target_labels),
        )
        labels, _ = _follow_pointers(labels)
    return labels


def _label_local_components(chunk: pa.Table) -> pa.Table:
    """Label each node with the smallest node ID it is connected to within the chunk.

    Keeps only self-loops and edges with an endpoint whose self-loop is in another chunk.
    """
    nodes, endpoints = np.unique(
        np.concatenate([chunk["node"], chunk["neighbour"]]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    labels = merge_component_labels(np.arange(len(nodes)), src, dst)
    is_self_loop = src == dst
    is_local = np.zeros(len(nodes), bool)
    is_local[src[is_self_loop]] = True
    return append_columns(chunk, component=nodes[labels[src]]).filter(
        is_self_loop | ~(is_local[src] & is_local[dst])
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node ID in `column` with its `root`, if it has one."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        skew_safe_lookup_join(df, lookup, [column])
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges `(a, b)` to its `root`, the smallest node ID in its component.

    Hooks each node to its smallest neighbour, contracts the resulting trees and recurses on the remaining edges.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
    if edges.isEmpty():
        return parents
    roots = _jump_until_converged(
        parents.selectExpr("*", "1L AS depth", "true AS unsettled")
    ).select("node", "root")
    contracted_roots = find_component_roots(
        _relabel(_relabel(edges, "a", roots), "b", roots)
    )
    return materialize(
        _relabel(roots, "root", contracted_roots).unionByName(contracted_roots)
    )


def connected_components(
    edges: DataFrame, partition_keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Label each node with its `component`, the smallest node ID reachable over undirected `(node, neighbour)` edges.

    Every node must have exactly one self-loop. Those rows are returned with their other columns preserved.
    `partition_keys` only controls data locality; it never changes the result.
    """
    labelled = materialize(
        map_chunks(
            edges,
            partition_keys,
            [],
            _label_local_components,
            "component bigint",
            chunk_rows,
        )
    )
    nodes = labelled.filter("node = neighbour").drop("neighbour")
    cut_edges = labelled.filter("node != neighbour")
    if cut_edges.isEmpty():
        return nodes
    endpoints = cut_edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "component AS a"
    ).distinct()
    component_edges = endpoints.join(nodes.selectExpr("node", "component AS b"), "node")
    return _relabel(nodes, "component", find_component_roots(component_edges))
