"""Train the suitability decision tree on stored tables and join its predictions to departures."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.ml.features import SEED, TEST_FRACTION, require_features
from wakeline.ml.metrics import classification_report, confusion_matrix
from wakeline.ml.tree import MAX_DEPTH, SuitabilityTree, train_on_hours
from wakeline.operators.events import ensure_ts
from wakeline.operators.suitability import (
    HOUR_WEATHER,
    label_hours,
    suitable_departures,
    with_traffic,
)
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.sources.tables import read_if_present, replace_table

log = logging.getLogger(__name__)

# Candidate input tables in priority order: analytics job outputs first, then the archives.
WEATHER_TABLES = ("weather", "weather_readings.parquet")
SHIP_TABLES = ("ship_weather", "ships", "ship_events.parquet")

MODEL_FILE = "suitability_tree.json"


@dataclass(frozen=True)
class SuitabilityResult:
    """The trained model, its test metrics, all scored hours, and the departures in hours predicted suitable."""

    model: SuitabilityTree
    metrics: dict
    hourly: DataFrame
    departures: DataFrame


def _read_first_non_empty_table(
    spark: SparkSession,
    table_dir: str,
    table_names: Sequence[str],
    description: str,
    harbor_id: str | None,
) -> DataFrame:
    for name in table_names:
        df = read_if_present(spark, f"{table_dir}/{name}")
        if df is not None and harbor_id is not None:
            df = (
                df.filter(col("harbor_id") == harbor_id)
                if "harbor_id" in df.columns
                else None
            )
        if df is not None and not df.isEmpty():
            return ensure_ts(df)
    harbor_suffix = "" if harbor_id is None else f" of harbor {harbor_id!r}"
    raise FileNotFoundError(
        f"No {description}{harbor_suffix} in {table_dir}; looked for {', '.join(table_names)}"
    )


def describe_model(model: SuitabilityTree, examples: DataFrame) -> dict:
    """Return a dict of split sizes, test accuracy, confusion matrix, classification report, importances and rules."""
    scored = model.score(examples)
    matrix_cells, report = run_concurrently(
        examples.sparkSession,
        confusion_matrix(scored).collect,
        classification_report(scored.filter("split = 'test'")).collect,
    )
    return {
        **{
            name: matrix_cells[0][name]
            for name in ("train_size", "test_size", "accuracy")
        },
        "confusion_matrix": [
            [cell.hours for cell in matrix_cells if cell.actual == actual]
            for actual in (0, 1)
        ],
        "classification_report": [row.asDict() for row in sorted(report)],
        "feature_importances": {
            name: importance for name, _, importance in model.importances()
        },
        "rules": model.rules(),
    }


def run_suitability(
    spark: SparkSession,
    table_dir: str,
    max_depth: int = MAX_DEPTH,
    save: bool = True,
    output_dir: str | None = None,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
    test_share: Decimal = TEST_FRACTION,
    seed: int = SEED,
    harbor_id: str | None = None,
) -> SuitabilityResult:
    """Label the hourly weather, train and evaluate the tree, score every hour and join the ship traffic.

    If `save` is true, overwrite the model and the `hourly_suitability` and `departures_suitable_weather` tables in
    `output_dir`, which defaults to `table_dir`. Labels are rule-based, so accuracy measures agreement with the rule,
    not safety at sea. Pass `harbor_id` to filter the tables written by `run_harbor_topics` to one harbor.
    """
    readings = _read_first_non_empty_table(
        spark, table_dir, WEATHER_TABLES, "weather", harbor_id
    )
    events = _read_first_non_empty_table(
        spark, table_dir, SHIP_TABLES, "ship events", harbor_id
    )
    require_features(readings, HOUR_WEATHER)

    labeled_hours = materialize(label_hours(readings, limits))
    model, examples = train_on_hours(labeled_hours, max_depth, limits, test_share, seed)
    scored = model.score(labeled_hours).drop("is_day")
    hourly = with_traffic(scored, events)
    departures = suitable_departures(events, scored, "predicted_suitable").sort(
        asc_nulls_last("ts")
    )

    if save:
        output_dir = output_dir or table_dir
        model.save(spark, f"{output_dir}/{MODEL_FILE}")
        metrics, hourly, departures = run_concurrently(
            spark,
            lambda: describe_model(model, examples),
            lambda: replace_table(hourly, f"{output_dir}/hourly_suitability"),
            lambda: replace_table(
                departures, f"{output_dir}/departures_suitable_weather"
            ),
        )
    else:
        metrics = describe_model(model, examples)
    log.info("Suitability tree: %s", metrics)
    return SuitabilityResult(model, metrics, hourly, departures)
