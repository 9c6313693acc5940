"""Per-location suitability trees, trained in a single pass.

A location has at most one example per hour (under 9,000 a year) regardless of polling frequency, so each tree is
fitted within a single task and Spark parallelizes across locations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.ml.features import (
    CALM_WEATHER_DEFAULTS,
    FEATURES,
    LABEL,
    TEST_FRACTION,
    draw,
)
from wakeline.ml.tree import MAX_DEPTH, Node, SuitabilityTree

MIN_TRAINING_ROWS = 20

_RESULT_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "train_size": pa.int64(),
        "test_size": pa.int64(),
        "trained": pa.bool_(),
        "depth": pa.int32(),
        "root_feature": pa.string(),
        "accuracy": pa.float64(),
        "model": pa.string(),
    }
)


def fit_gini_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Node:
    """Fit a Gini decision tree to a `FEATURES` matrix, evaluating every split between distinct values."""
    leaf = Node(len(labels), int(labels.sum()))
    if max_depth == 0 or leaf.impurity == 0:
        return leaf
    order = np.argsort(features.T, axis=1)
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    left_rows = np.arange(1, leaf.rows)
    left_suitable = labels[order].cumsum(axis=1)[:, :-1]
    child_counts = (
        (left_rows, left_suitable),
        (leaf.rows - left_rows, leaf.suitable - left_suitable),
    )
    split_impurity = sum(
        2 * suitable * (1 - suitable / rows) for rows, suitable in child_counts
    )
    split_impurity[sorted_values[:, :-1] == sorted_values[:, 1:]] = np.inf
    feature_idx, split_idx = np.unravel_index(
        split_impurity.argmin(), split_impurity.shape
    )
    if split_impurity[feature_idx, split_idx] >= leaf.impurity:
        return leaf

    lower, upper = sorted_values[feature_idx, split_idx : split_idx + 2]
    threshold = float(min(lower / 2 + upper / 2, np.nextafter(upper, lower)))
    left_mask = features[:, feature_idx] <= threshold
    left, right = (
        fit_gini_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return Node(leaf.rows, leaf.suitable, FEATURES[feature_idx], threshold, left, right)


def _predict(node: Node, features: np.ndarray) -> np.ndarray:
    if not node.feature:
        return np.full(len(features), node.prediction)
    left_mask = features[:, FEATURES.index(node.feature)] <= node.threshold
    return np.where(
        left_mask, _predict(node.left, features), _predict(node.right, features)
    )


def _stratified_test_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first `TEST_FRACTION` of each label's rows, rounded up."""
    is_test = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        indices = np.flatnonzero(labels == label)
        is_test[indices[: math.ceil(len(indices) * TEST_FRACTION)]] = True
    return is_test


def _fit_location(
    table: pa.Table, max_depth: int, min_rows: int, limits: SmallCraftLimits
) -> pa.Table:
    table = table.sort_by("draw")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    labels = table[LABEL].to_numpy()
    test = _stratified_test_mask(labels)
    result = {
        "location": table["location"][0].as_py(),
        "train_size": int((~test).sum()),
        "test_size": int(test.sum()),
    }
    result["trained"] = result["train_size"] >= min_rows
    if result["trained"]:
        root = fit_gini_tree(features[~test], labels[~test], max_depth)
        result |= {
            "depth": root.depth,
            "root_feature": root.feature,
            "accuracy": np.mean(_predict(root, features[test]) == labels[test]),
            "model": SuitabilityTree(root, limits).to_json(),
        }
    return pa.Table.from_pylist([result], _RESULT_SCHEMA)


def fit_local_trees(
    examples: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_rows: int = MIN_TRAINING_ROWS,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Split the data, then fit and evaluate a tree per location. `model` holds the `SuitabilityTree` as JSON.

    A location with fewer than `min_rows` training rows is reported as not trained.
    """

    def fit_group(table: pa.Table) -> pa.Table:
        return _fit_location(table, max_depth, min_rows, limits)

    return (
        examples.where("hour IS NOT NULL AND location IS NOT NULL")
        .fillna(CALM_WEATHER_DEFAULTS)
        .select("location", *FEATURES, LABEL, draw().alias("draw"))
        .groupBy("location")
        .applyInArrow(fit_group, from_arrow_schema(_RESULT_SCHEMA))
    )
