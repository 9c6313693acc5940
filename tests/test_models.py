"""Tests for the train/test split, suitability decision trees, evaluation metrics and departure forecast."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.support import (
    NAN,
    at,
    collect_dicts,
    reading,
    run_named_statement,
    table,
    collect_tuples,
)
from wakeline.functions.rule import DEFAULT_LIMITS
from wakeline.ml.depth_search import cross_validate_depths
from wakeline.ml.features import FEATURES, labelled_examples, stratified_split
from wakeline.ml.forecast import forecast_departures
from wakeline.ml.local_trees import fit_local_trees
from wakeline.ml.metrics import classification_report, confusion_matrix
from wakeline.ml.tree import Node, SuitabilityTree, fit_tree, train_on_hours
from wakeline.operators.suitability import label_hours, observed_hours
from wakeline.queries.catalog import QUERIES
from wakeline.sources.tables import load, load_tables


@pytest.fixture(scope="module")
def hours(spark, data_dir):
    return label_hours(load(spark, data_dir, "weather_readings"))


@pytest.fixture(scope="module")
def trained(hours):
    return train_on_hours(hours)


def make_labelled_hours(spark, waves_by_location):
    rows = [
        (location, hour, wave)
        for location, waves in waves_by_location.items()
        for hour, wave in enumerate(waves)
    ]
    readings = (
        reading(seq, location, at(hour), wave_height=wave)
        for seq, (location, hour, wave) in enumerate(rows)
    )
    return label_hours(table(spark, "weather_readings", readings))


def test_stratified_split_holds_out_a_quarter_per_label_regardless_of_row_order(
    spark, odd_dir
):
    split_df = QUERIES["stratified_split"](spark, odd_dir)
    sizes = Counter(collect_tuples(split_df, "rule_suitable", "split"))
    label_counts = Counter(
        run_named_statement(odd_dir, "weather_hourly_labeled")["rule_suitable"]
        .drop_null()
        .to_pylist()
    )
    for label, count in label_counts.items():
        assert (sizes[label, "test"], sizes[label, "train"]) == (
            math.ceil(count / 4),
            count - math.ceil(count / 4),
        )
    assert not any(
        value != value for row in collect_tuples(split_df, *FEATURES) for value in row
    )
    assert collect_tuples(
        stratified_split(split_df.drop("split").repartition(3))
    ) == collect_tuples(split_df)


def test_missing_features_are_listed_in_error(hours):
    with pytest.raises(ValueError, match="visibility, is_day"):
        labelled_examples(hours.drop("is_day", "visibility"))


def test_tree_meets_holdout_accuracy_threshold(spark, data_dir):
    cells = collect_dicts(QUERIES["evaluate_tree"](spark, data_dir))
    correct_count = sum(
        cell["hours"] for cell in cells if cell["actual"] == cell["predicted"]
    )
    assert (
        len(cells) == 4
        and sum(cell["hours"] for cell in cells) == cells[0]["test_size"]
    )
    assert cells[0]["accuracy"] == correct_count / cells[0]["test_size"] >= 0.93


def test_tree_training_is_deterministic(trained):
    model, examples = trained
    assert model.root.depth <= 4
    assert fit_tree(examples.filter("split = 'train'").repartition(5)) == model


def test_node_table_traversal_reproduces_counts_and_predictions(trained):
    model, examples = trained
    nodes = {node["node_id"]: node for node in collect_dicts(model.nodes(examples))}
    sample_counts = Counter()
    suitable_counts = Counter()
    for row in collect_dicts(model.score(examples)):
        path = [1]
        while feature := (node := nodes[path[-1]])["feature"]:
            goes_left = (
                node["missing_left"]
                if row[feature] is None
                else row[feature] <= node["threshold"]
            )
            path.append(2 * path[-1] + (not goes_left))
        assert node["prediction"] == row["predicted_suitable"]
        sample_counts.update(path)
        suitable_counts.update(path * row["rule_suitable"])
    assert all(
        (node["hours"], node["suitable_hours"])
        == (sample_counts[n], suitable_counts[n])
        for n, node in nodes.items()
    )


def test_feature_importances_concentrate_on_rule_features(spark, data_dir):
    importances = dict(
        collect_tuples(
            QUERIES["feature_importances"](spark, data_dir), "feature", "importance"
        )
    )
    assert importances.keys() == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1, abs=0.001)
    assert importances["temperature_2m"] + importances["is_day"] <= 0.1


def test_decision_rules_are_human_readable():
    stump = SuitabilityTree(Node(9, 5, "wave_height", 0.65, Node(6, 5), Node(3, 0)))
    assert stump.rules() == [
        "suitable if wave_height <= 0.65 (5 of 6 training hours suitable)",
        "unsuitable if wave_height > 0.65 (0 of 3 training hours suitable)",
    ]


def test_save_overwrites_existing_model_and_round_trips(spark, trained, tmp_path):
    model = replace(trained[0], limits=replace(DEFAULT_LIMITS, max_wave=0.9))
    path = str(tmp_path / "tree.json")
    SuitabilityTree(Node(0, 0)).save(spark, path)
    model.save(spark, path)
    assert SuitabilityTree.load(spark, path) == model


@pytest.mark.parametrize(("wave", "label"), [(0.1, 1), (2.0, 0)])
def test_model_trained_on_single_class_predicts_that_class(spark, wave, label):
    model, _ = train_on_hours(make_labelled_hours(spark, {"A": [wave] * 6}))
    scored = model.score(make_labelled_hours(spark, {"B": [None, NAN]}))
    assert (
        collect_tuples(scored, "predicted_suitable", "suitability_prob")
        == [(label, float(label))] * 2
    )
    assert not any(importance for _, _, importance in model.importances())


@pytest.mark.parametrize(
    "name", ["predict_suitability", "stream_predict_suitability", "suitability_job"]
)
def test_predictions_agree_with_rule_labels(spark, data_dir, name):
    rows = collect_tuples(
        QUERIES[name](spark, data_dir),
        "rule_suitable",
        "predicted_suitable",
        "suitability_prob",
    )
    assert all(
        predicted == (prob > 0.5) and prob == round(prob, 4)
        for _, predicted, prob in rows
    )
    assert len({prob for _, _, prob in rows}) <= 16
    is_correct = [
        label == predicted for label, predicted, _ in rows if label is not None
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93


def test_metrics_for_always_positive_classifier(spark):
    rows = [{"truth": label, "guess": 1, "split": "test"} for label in (0, 1, 1, 1)]
    scored = table(
        spark,
        "truth int, guess int, split string",
        [*rows, {"guess": 0, "split": "train"}],
    )
    cells = [(0, 0, 0, 1), (0, 1, 1, 1), (1, 0, 0, 3), (1, 1, 3, 3)]
    assert collect_tuples(confusion_matrix(scored, "truth", "guess")) == [
        (*cell, 1, 4, 0.75) for cell in cells
    ]
    assert collect_tuples(classification_report(scored, "truth", "guess")) == [
        ("0", 0, 0, 0, 1, 0.75),
        ("1", 0.75, 1, pytest.approx(6 / 7), 3, 0.75),
        ("macro avg", 0.375, 0.5, pytest.approx(3 / 7), 4, 0.75),
        ("weighted avg", 0.5625, 0.75, pytest.approx(9 / 14), 4, 0.75),
    ]


def test_depth_search_accuracy_matches_tree_fitted_at_same_depth(hours):
    examples = labelled_examples(hours).filter("hour IS NOT NULL")
    rows = collect_dicts(cross_validate_depths(examples))
    accuracy_by_depth = {row["max_depth"]: row["mean_accuracy"] for row in rows}
    assert (
        len(rows) == 12
        and min(accuracy_by_depth[4], accuracy_by_depth[6], accuracy_by_depth[8])
        >= 0.93
    )
    assert {row["max_depth"] for row in rows if row["best"]} == {
        max(sorted(accuracy_by_depth), key=accuracy_by_depth.get)
    }

    in_first_fold = expr("unix_seconds(hour) div 86400 % 3 = 0")
    scored = fit_tree(examples.filter(~in_first_fold), max_depth=2).score(
        examples.filter(in_first_fold)
    )
    is_correct = [
        label == predicted
        for label, predicted in collect_tuples(
            scored, "rule_suitable", "predicted_suitable"
        )
    ]
    (row,) = (row for row in rows if (row["max_depth"], row["fold"]) == (2, 0))
    assert (row["test_size"], row["train_size"]) == (
        len(is_correct),
        examples.count() - len(is_correct),
    )
    assert row["accuracy"] == sum(is_correct) / len(is_correct)


def test_depth_search_on_single_day_has_empty_training_set(spark):
    cv_results = cross_validate_depths(
        labelled_examples(make_labelled_hours(spark, {"A": [0.1, 2.0]})), depths=[2]
    )
    assert collect_tuples(
        cv_results, "train_size", "test_size", "accuracy", "best"
    ) == [(0, 2, None, False)]


def test_fits_one_tree_per_location(spark):
    hours = make_labelled_hours(
        spark,
        {"calm": [0.1] * 40, "few": [0.1, 2.0] * 5, "mixed": [0.1, None, 2.0] * 14},
    )
    trees = fit_local_trees(labelled_examples(hours))
    assert collect_tuples(trees.drop("model")) == [
        ("calm", 30, 10, True, 0, None, 1.0),
        ("few", 6, 4, False, None, None, None),
        ("mixed", 31, 11, True, 1, "wave_height", 1.0),
    ]
    loaded_model = SuitabilityTree.from_json(
        dict(collect_tuples(trees, "location", "model"))["mixed"]
    )
    assert loaded_model.limits == DEFAULT_LIMITS
    assert (
        loaded_model.score(hours)
        .filter("predicted_suitable != rule_suitable")
        .isEmpty()
    )


def test_local_trees_meet_holdout_accuracy_threshold(spark, data_dir):
    trees = [
        tree
        for tree in collect_dicts(QUERIES["per_location_trees"](spark, data_dir))
        if tree["trained"]
    ]
    assert sum(tree["accuracy"] * tree["test_size"] for tree in trees) >= 0.9 * sum(
        tree["test_size"] for tree in trees
    )


def test_forecast_beats_mean_baseline_without_target_leakage(spark, data_dir):
    hours = observed_hours(
        *load_tables(spark, data_dir, "weather_readings", "ship_events")
    )
    rows = collect_tuples(forecast_departures(hours))
    assert len({hour for hour, *_ in rows}) == 72 and all(
        0 <= row[-1] < math.inf for row in rows
    )
    squared_errors = [
        ((predicted - actual) ** 2, (baseline - actual) ** 2)
        for _, _, actual, baseline, predicted in rows
    ]
    assert sum(error for error, _ in squared_errors) < sum(
        error for _, error in squared_errors
    )

    masked_departures = when(col("hour") >= rows[0][0], 0).otherwise(col("departures"))
    masked_rows = collect_tuples(
        forecast_departures(
            hours.withColumn("departures", masked_departures).repartition(3)
        )
    )
    assert [row[3:] for row in masked_rows] == [row[3:] for row in rows]
    train_df = hours.filter(col("hour") < rows[0][0])
    mean_by_location = dict(
        collect_tuples(
            train_df.groupBy("location").agg(avg("departures").alias("mean"))
        )
    )
    assert all(
        baseline == pytest.approx(mean_by_location.get(location, 0))
        for _, location, _, baseline, _ in rows
    )
