"""The suitability decision tree: fitted with MLlib, stored as JSON and applied as a single column expression.

Using an expression keeps scoring within Spark's generated code and works unchanged on streaming DataFrames.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, shiftright, when

from wakeline.functions.columns import nan_to_null, sums
from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.ml.features import (
    CALM_WEATHER_DEFAULTS,
    FEATURES,
    LABEL,
    SEED,
    TEST_FRACTION,
    labelled_examples,
    require_features,
    stratified_split,
)
from wakeline.plans.scratch import materialize
from wakeline.sources import files
from wakeline.sources.tables import create_local_table

MAX_DEPTH = 4

_BINS = 256
_ROWS_PER_TASK = 100_000
_MAX_TASKS = 4096


@dataclass(frozen=True)
class Node:
    """A tree node with its training row counts. Rows with `feature` <= `threshold` go left; leaves have no feature."""

    rows: int
    suitable: int
    feature: str | None = None
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def probability(self) -> float:
        """The fraction of suitable rows, rounded to four decimals."""
        return round(self.suitable / max(self.rows, 1), 4)

    @property
    def prediction(self) -> int:
        return int(self.probability > 0.5)

    @property
    def impurity(self) -> float:
        """Gini impurity, weighted by the node's row count."""
        return 2 * self.suitable * (1 - self.suitable / max(self.rows, 1))

    @property
    def depth(self) -> int:
        return 1 + max(self.left.depth, self.right.depth) if self.feature else 0

    def walk(self, node_id: int = 1) -> Iterator[tuple[int, "Node"]]:
        """Yield `(node_id, node)` pairs in pre-order. The children of node n are 2n and 2n + 1."""
        yield node_id, self
        if self.feature:
            yield from self.left.walk(2 * node_id)
            yield from self.right.walk(2 * node_id + 1)

    @classmethod
    def from_dict(cls, data: dict) -> "Node":
        return cls(
            **data
            | {
                side: cls.from_dict(data[side])
                for side in ("left", "right")
                if data[side]
            }
        )


@dataclass(frozen=True)
class SuitabilityTree:
    """A fitted tree, the limits used to label its training data, and the imputation value for each feature."""

    root: Node
    limits: SmallCraftLimits = DEFAULT_LIMITS
    features: dict[str, float] = field(default_factory=CALM_WEATHER_DEFAULTS.copy)

    def _at_leaf(self, get_leaf_value: Callable[[int, Node], int | float]) -> Column:
        """Build an expression that evaluates to `get_leaf_value(node_id, node)` for the leaf each row reaches."""
        split_features = {node.feature for _, node in self.root.walk() if node.feature}
        imputed = {
            name: coalesce(nan_to_null(name), lit(self.features[name]))
            for name in split_features
        }

        def build_expr(node_id: int, node: Node) -> Column:
            if not node.feature:
                return lit(get_leaf_value(node_id, node))
            left = build_expr(2 * node_id, node.left)
            right = build_expr(2 * node_id + 1, node.right)
            return when(imputed[node.feature] <= node.threshold, left).otherwise(right)

        return build_expr(1, self.root)

    def leaf_id(self) -> Column:
        """Return the id of the leaf that each row reaches."""
        return self._at_leaf(lambda node_id, _: node_id)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the non-null columns `predicted_suitable` and `suitability_prob` (rounded to four decimals)."""
        require_features(df, list(self.features))
        probability = self._at_leaf(lambda _, node: node.probability)
        prediction = (probability > 0.5).cast("long")
        return df.withColumns(
            {"predicted_suitable": prediction, "suitability_prob": probability}
        )

    def nodes(self, examples: DataFrame) -> DataFrame:
        """Return one row per node, with total and suitable counts of the labelled `examples` that reach it."""
        node_rows = [
            (
                (
                    node_id,
                    node.feature,
                    node.threshold,
                    self.features[node.feature] <= node.threshold,
                    None,
                )
                if node.feature
                else (node_id, None, None, None, node.prediction)
            )
            for node_id, node in self.root.walk()
        ]
        schema = "node_id int, feature string, threshold double, missing_left boolean, prediction bigint"
        node_counts = (
            examples.withColumn("leaf", self.leaf_id())
            .groupBy("leaf")
            .agg(F.count("*").alias("hours"), F.sum(LABEL).alias("suitable_hours"))
            .withColumn(
                "node_id",
                explode(
                    array(*(shiftright("leaf", i) for i in range(self.root.depth + 1)))
                ),
            )
            .groupBy("node_id")
            .agg(*sums("hours", "suitable_hours"))
        )
        nodes_df = create_local_table(examples.sparkSession, node_rows, schema).join(
            node_counts, "node_id", "left"
        )
        return nodes_df.fillna(0, ["hours", "suitable_hours"])

    def importances(self) -> list[tuple[str, int, float]]:
        """Return each feature's name, split count and normalized impurity decrease, rounded to four decimals."""
        feature_gains: dict[str, list[float]] = {name: [] for name in self.features}
        for _, node in self.root.walk():
            if node.feature:
                feature_gains[node.feature].append(
                    max(node.impurity - node.left.impurity - node.right.impurity, 0.0)
                )
        total_gain = sum(map(sum, feature_gains.values())) or 1.0
        return [
            (name, len(gains), round(sum(gains) / total_gain, 4))
            for name, gains in feature_gains.items()
        ]

    def rules(self) -> list[str]:
        """Return one human-readable decision rule per leaf."""

        def describe(node: Node, conditions: list[str]) -> Iterator[str]:
            if node.feature:
                yield from describe(
                    node.left, [*conditions, f"{node.feature} <= {node.threshold:g}"]
                )
                yield from describe(
                    node.right, [*conditions, f"{node.feature} > {node.threshold:g}"]
                )
            else:
                label = "suitable" if node.prediction else "unsuitable"
                clause = f"if {' and '.join(conditions)}" if conditions else "always"
                yield f"{label} {clause} ({node.suitable} of {node.rows} training hours suitable)"

        return list(describe(self.root, []))

    def to_json(self) -> str:
        return json.dumps(self, default=vars)

    @classmethod
    def from_json(cls, text: str) -> "SuitabilityTree":
        data = json.loads(text)
        limits = SmallCraftLimits(
            **data["limits"] | {"severe_codes": tuple(data["limits"]["severe_codes"])}
        )
        return cls(Node.from_dict(data["root"]), limits, data["features"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single file, overwriting it if it exists."""
        files.write_text(spark, path, self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuitabilityTree":
        return cls.from_json(files.read_text(spark, path))


def _from_mllib(java_node) -> Node:
    """Convert a fitted JVM tree node to a `Node`, since PySpark does not expose the tree structure."""
    class_counts = [int(count) for count in java_node.impurityStats().stats()]
    leaf = Node(rows=sum(class_counts), suitable=sum(class_counts[1:]))
    if java_node.numDescendants() == 0:
        return leaf
    split = java_node.split()
    left = _from_mllib(java_node.leftChild())
    right = _from_mllib(java_node.rightChild())
    return replace(
        leaf,
        feature=FEATURES[split.featureIndex()],
        threshold=split.threshold(),
        left=left,
        right=right,
    )


def fit_tree(
    examples: DataFrame,
    max_depth: int = MAX_DEPTH,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
    seed: int = SEED,
) -> SuitabilityTree:
    """Fit a Gini decision tree to the output of `labelled_examples`, which should be materialized.

    MLlib samples each partition to choose split thresholds, so rows are repartitioned and sorted by key to make the
    tree independent of input order and partitioning. Empty input yields a tree that always predicts unsuitable.
    """
    row_count = examples.count()
    if row_count == 0:
        return SuitabilityTree(Node(0, 0), limits)
    train_df = (
        examples.repartition(
            min(math.ceil(row_count / _ROWS_PER_TASK), _MAX_TASKS), "hour", "location"
        )
        .sortWithinPartitions("hour", "location")
        .fillna(CALM_WEATHER_DEFAULTS)
        .select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col(LABEL).cast("double").alias("label"),
        )
        .withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    model = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=_BINS, impurity="gini", seed=seed
    ).fit(train_df)
    return SuitabilityTree(_from_mllib(model._java_obj.rootNode()), limits)


def train_on_hours(
    hours: DataFrame,
    max_depth: int = MAX_DEPTH,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
    test_fraction: Decimal = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[SuitabilityTree, DataFrame]:
    """Split labelled hours and fit a tree on the training set. Return the tree and all examples with `split`."""
    examples = materialize(
        stratified_split(labelled_examples(hours), test_fraction, seed)
    )
    return (
        fit_tree(examples.filter("split = 'train'"), max_depth, limits, seed),
        examples,
    )
