"""Queries that train, inspect and apply the models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from wakeline.functions.rule import DEFAULT_LIMITS
from wakeline.jobs.suitability import MODEL_FILE, run_suitability
from wakeline.ml import features, forecast, metrics
from wakeline.ml.depth_search import cross_validate_depths
from wakeline.ml.local_trees import fit_local_trees
from wakeline.ml.tree import SuitabilityTree, train_on_hours
from wakeline.operators.events import parse_messages, filter_with_time_and_location
from wakeline.operators.suitability import (
    label_hours,
    label_readings,
    observed_hours,
    suitable_departures,
)
from wakeline.operators.weather import weather_by_hour
from wakeline.plans.scratch import materialize, new_scratch_path
from wakeline.schemas import WEATHER
from wakeline.sources.logs import load_log
from wakeline.sources.tables import load, load_tables, replace_table, create_local_table

log = logging.getLogger(__name__)


def _load_labelled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_hours(load(spark, data_dir, "weather_readings"))


def train_and_save(spark: SparkSession, data_dir: str) -> str:
    """Train the suitability decision tree on the weather archive, save it and return the model path."""
    model_path = f"{new_scratch_path(spark, 'model')}/{MODEL_FILE}"
    model, _ = train_on_hours(_load_labelled_hours(spark, data_dir))
    model.save(spark, model_path)
    return model_path


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled hours with their eight features and a stratified train/test split."""
    examples = materialize(
        features.stratified_split(
            features.labelled_examples(_load_labelled_hours(spark, data_dir))
        )
    )
    log.info("Split sizes: %s", examples.agg(*features.split_sizes()).first().asDict())
    return examples


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the decision tree and return one row per node, summarizing the labelled hours that reach it."""
    model, examples = train_on_hours(_load_labelled_hours(spark, data_dir))
    log.info("Rules of the tree:\n%s", "\n".join(model.rules()))
    return model.nodes(examples)


def evaluate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision tree's confusion matrix and accuracy on held-out hours."""
    model, examples = train_on_hours(_load_labelled_hours(spark, data_dir))
    return metrics.confusion_matrix(model.score(examples))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's feature importances."""
    model, _ = train_on_hours(_load_labelled_hours(spark, data_dir))
    return create_local_table(
        spark, model.importances(), "feature string, splits int, importance double"
    )


def predict_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour of the new weather log with a saved and reloaded decision tree."""
    model = SuitabilityTree.load(spark, train_and_save(spark, data_dir))
    hours = weather_by_hour(
        filter_with_time_and_location(
            parse_messages(load_log(spark, data_dir, WEATHER), WEATHER)
        )
    )
    scored = model.score(label_readings(hours, model.limits))
    return scored.select(
        "hour",
        "location",
        "seq",
        "rule_suitable",
        "predicted_suitable",
        "suitability_prob",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for a baseline that uses only wave height."""
    baseline = when(DEFAULT_LIMITS.violations()["wave_height"], 0).otherwise(1)
    return metrics.classification_report(
        _load_labelled_hours(spark, data_dir).withColumn("predicted_suitable", baseline)
    )


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated accuracy for several tree depths."""
    return cross_validate_depths(
        features.labelled_examples(_load_labelled_hours(spark, data_dir))
    )


def per_location_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one decision tree per location, and return the evaluation metrics for each."""
    trees = fit_local_trees(
        features.labelled_examples(_load_labelled_hours(spark, data_dir))
    )
    return replace_table(trees, new_scratch_path(spark, "local-trees")).drop("model")


def forecast_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual departures for the last three days."""
    return forecast.forecast_departures(
        observed_hours(*load_tables(spark, data_dir, "weather_readings", "ship_events"))
    )


def suitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the decision tree, and return the label, prediction and traffic for each hour."""
    return run_suitability(
        spark, data_dir, output_dir=new_scratch_path(spark, "suitability")
    ).hourly


def predicted_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures in hours that the trained tree predicts as suitable, enriched with that hour's weather."""
    labelled_hours = materialize(_load_labelled_hours(spark, data_dir))
    model, _ = train_on_hours(labelled_hours)
    events = load(spark, data_dir, "ship_events")
    return suitable_departures(
        events, model.score(labelled_hours), "predicted_suitable", add_weather=True
    )
