"""Evaluation metrics for any binary suitability classifier, derived from counts aggregated in a single pass."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.ml.features import LABEL, split_sizes

CLASSES = (0, 1)


def confusion_matrix(
    scored: DataFrame, label_col: str = LABEL, pred_col: str = "predicted_suitable"
) -> DataFrame:
    """Compute the 2x2 confusion matrix and accuracy on the `test` split, along with both split sizes."""
    actual = when(col("split") == "test", col(label_col))
    predicted = col(pred_col)
    cells = (
        struct(
            lit(actual_class).cast("long").alias("actual"),
            lit(predicted_class).cast("long").alias("predicted"),
            count_if((actual == actual_class) & (predicted == predicted_class)).alias(
                "hours"
            ),
            count_if(actual == actual_class).alias("support"),
        )
        for actual_class, predicted_class in product(CLASSES, CLASSES)
    )
    counts = scored.agg(
        array(*cells).alias("cells"),
        *split_sizes(),
        count_if(actual == predicted).alias("hits")
    )
    return counts.selectExpr(
        "inline(cells)",
        "train_size",
        "test_size",
        "try_divide(hits, test_size) AS accuracy",
    )


def classification_report(
    scored: DataFrame, label_col: str = LABEL, pred_col: str = "predicted_suitable"
) -> DataFrame:
    """Compute precision, recall, F1 and support per observed class, plus macro and weighted averages and accuracy.

    Rows with a null label are excluded. Division by zero yields 0.
    """
    actual = col(label_col)
    predicted = col(pred_col)
    class_counts = (
        struct(
            lit(str(label)).alias("class"),
            count_if((actual == label) & (predicted == label)).alias("hits"),
            count_if(actual == label).alias("support"),
            count_if(predicted == label).alias("guesses"),
        )
        for label in CLASSES
    )

    def weighted_mean_ratio(numerator: str, denominator: str) -> Column:
        ratio = zeroifnull(try_divide(expr(numerator), expr(denominator)))
        return F.sum(ratio * col("weight")) / F.sum("weight")

    return (
        scored.filter(actual.isNotNull())
        .agg(
            array(*class_counts).alias("classes"),
            avg(actual.eqNullSafe(predicted).cast("int")).alias("accuracy"),
        )
        .select(inline("classes"), "accuracy")
        .filter("support + guesses > 0")
        .selectExpr(
            "*",
            "explode(map(class, 1L, 'macro avg', 1L, 'weighted avg', support)) AS (entry, weight)",
        )
        .groupBy("entry")
        .agg(
            weighted_mean_ratio("hits", "guesses").alias("precision"),
            weighted_mean_ratio("hits", "support").alias("recall"),
            weighted_mean_ratio("2 * hits", "support + guesses").alias("f1"),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )
