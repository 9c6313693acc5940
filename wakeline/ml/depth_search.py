"""Cross-validation for tuning the depth of the suitability tree."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    rank,
    when,
)

from wakeline.functions.times import DAY, period_number
from wakeline.ml.features import LABEL
from wakeline.ml.tree import SuitabilityTree, fit_tree
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.sources.tables import create_local_table

_PREDICTIONS_DDL = (
    "max_depth int, fold int, train_size bigint, leaf int, prediction bigint"
)


def _predict_at_depths(
    trees: Sequence[SuitabilityTree], depths: Sequence[int]
) -> Iterator[tuple]:
    """Yield the prediction for each fold, leaf and depth, with the fold's tree truncated to that depth."""
    for fold, tree in enumerate(trees):
        nodes = dict(tree.root.walk())
        for leaf_id in (node_id for node_id, node in nodes.items() if not node.feature):
            for depth in depths:
                ancestor_id = leaf_id >> max(leaf_id.bit_length() - 1 - depth, 0)
                yield depth, fold, tree.root.rows, leaf_id, nodes[
                    ancestor_id
                ].prediction


def cross_validate_depths(
    df: DataFrame, depths: Sequence[int] = (2, 4, 6, 8), n_folds: int = 3
) -> DataFrame:
    """Return held-out accuracy per depth and fold. `best` marks the shallowest depth with the highest mean accuracy.

    Folds are grouped by day because adjacent hours are highly correlated and would inflate accuracy. Each fold needs
    only one fit, since a shallower greedy tree is a truncation of the deepest one.
    """
    spark = df.sparkSession
    fold_expr = pmod(period_number(DAY, "hour"), lit(n_folds)).cast("int")
    df = materialize(df.filter("hour IS NOT NULL").withColumn("fold", fold_expr))
    fit_tasks = (
        partial(fit_tree, df.filter(col("fold") != fold), max(depths))
        for fold in range(n_folds)
    )
    trees = run_concurrently(spark, *fit_tasks)

    leaf_count_dfs = (
        df.filter(col("fold") == fold)
        .withColumn("leaf", tree.leaf_id())
        .groupBy("fold", "leaf", LABEL)
        .count()
        for fold, tree in enumerate(trees)
    )
    n_correct = F.sum(when(col(LABEL) == col("prediction"), col("count")).otherwise(0))
    accuracy = when(col("train_size") > 0, n_correct / F.sum("count"))
    rank_window = Window.orderBy(desc_nulls_last("mean_accuracy"), "max_depth")
    depth_window = (
        Window.partitionBy("max_depth").orderBy("fold").rowsBetween(-n_folds, n_folds)
    )
    return (
        reduce(DataFrame.union, leaf_count_dfs)
        .join(
            create_local_table(
                spark, _predict_at_depths(trees, depths), _PREDICTIONS_DDL
            ),
            ["fold", "leaf"],
        )
        .groupBy("max_depth", "fold", "train_size")
        .agg(F.sum("count").alias("test_size"), accuracy.alias("accuracy"))
        .withColumn("mean_accuracy", avg("accuracy").over(depth_window))
        .withColumn(
            "best", (rank().over(rank_window) == 1) & isnotnull("mean_accuracy")
        )
    )
