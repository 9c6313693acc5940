"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016). Trees grow level-wise:
one aggregation sums gradients by node, feature and quantile bin, and only each node's best split is collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    percentile_approx,
    posexplode,
    row_number,
)

from wakeline.plans.scratch import materialize

_QUANTILES = 32


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `smoothing` is the L2 penalty on leaf values; a split's gain must exceed `min_gain`."""

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.6
    smoothing: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """A binary tree rooted at node 1. Node `n` routes values <= its threshold to `2n` and all others to `2n + 1`."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_values: dict[int, float], node: int = 1) -> str:
        """Build a SQL expression that returns the `leaf_values` entry for each row's leaf."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees whose leaf values are added to the `prior` log odds."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability. Null features are treated as greater than any threshold."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def _bin_examples(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Round each feature up to a quantile boundary, then count total and positive rows per combination of bins."""
    probs = [(i + 1) / _QUANTILES for i in range(_QUANTILES)]
    quantiles = examples.select(
        *(percentile_approx(col(name).cast("double"), probs) for name in features)
    ).first()
    binned_cols = []
    for name, edges in zip(features, quantiles, strict=True):
        when_clauses = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        binned_cols.append(
            expr(f"CASE {when_clauses} ELSE double('Infinity') END").alias(name)
        )
    return examples.groupBy(*binned_cols).agg(
        F.count("*").alias("_rows"), count_if(label).alias("_true")
    )


def _find_best_splits(
    binned: DataFrame, features: Sequence[str], tree: Tree, settings: BoostingParams
) -> list[Row]:
    """Return the best split and its two child values for each leaf where the gain exceeds `min_gain`."""
    node = (
        expr(tree.sql({node_id: node_id for node_id in tree.values}))
        .cast("int")
        .alias("node")
    )
    values = binned.select(
        node,
        "_gradient",
        "_curvature",
        posexplode(array(*features)).alias("feature", "limit"),
    )
    bins = values.groupBy("node", "feature", "limit").agg(
        F.sum("_gradient").alias("g"), F.sum("_curvature").alias("h")
    )
    feature_window = Window.partitionBy("node", "feature")
    sums = {
        f"{name}_low": F.sum(name).over(feature_window.orderBy("limit"))
        for name in "gh"
    }
    sums |= {f"{name}_all": F.sum(name).over(feature_window) for name in "gh"}
    smoothing = f"{settings.smoothing!r}D"
    splits = bins.withColumns(sums).selectExpr(
        "node",
        "feature",
        "limit",
        f"g_low / (h_low + {smoothing}) AS low",
        f"(g_all - g_low) / (h_all - h_low + {smoothing}) AS high",
        f"round(g_low * low + (g_all - g_low) * high - g_all * g_all / (h_all + {smoothing}), 6) AS gain",
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("gain"), "feature", "limit")
    )
    return (
        splits.filter(col("gain") > settings.min_gain)
        .withColumn("place", rank)
        .filter("place = 1")
        .collect()
    )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit gradient-boosted trees that predict a boolean `label` from numeric features.

    `examples` must be a sample small enough for one partition. Empty input gives a model that always predicts 0.5.
    """
    binned = materialize(_bin_examples(examples.coalesce(1), features, label)).coalesce(
        1
    )
    n_rows, n_positive = (
        count or 0 for count in binned.agg(F.sum("_rows"), F.sum("_true")).first()
    )
    forest = Forest(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    for _ in range(settings.trees):
        gradients = binned.withColumn("_p", forest.probability())
        gradients = gradients.selectExpr(
            "*",
            "_true - _rows * _p AS _gradient",
            "_rows * _p * (1 - _p) AS _curvature",
        )
        tree = Tree()
        for _ in range(settings.depth):
            if not (splits := _find_best_splits(gradients, features, tree, settings)):
                break
            for split in splits:
                tree.splits[split.node] = (features[split.feature], split.limit)
                for child, step in enumerate((split.low, split.high), 2 * split.node):
                    tree.values[child] = settings.learning_rate * step
        if not tree.splits:
            break
        forest = Forest(forest.prior, (*forest.trees, tree))
    return forest
