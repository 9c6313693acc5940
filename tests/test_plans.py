"""Tests for the parallelism and skew-handling utilities and the physical plans of queries that use them."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, sequence, spark_partition_id

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    table,
    collect_tuples,
)
from wakeline.operators.history import round_trips, running_occupancy
from wakeline.operators.ticks import sequence_frames
from wakeline.plans.concurrent import run_concurrently, repartition_if_few_splits
from wakeline.plans.graphs import connected_components, resolve_chains
from wakeline.plans.joins import broadcast_if_small, skew_safe_lookup_join
from wakeline.plans.ordered import SlicedWindow, earlier
from wakeline.plans.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    session_settings,
    get_checkpoint_dir,
)
from wakeline.queries.catalog import QUERIES


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_sliced_window_matches_native_window(spark, slice_length):
    df = spark.range(300).selectExpr(
        "id", "id % 3 = 0 AS key", "id div 4 AS time", "hash(id) % 100 AS value"
    )
    df = df.withColumn("slice", floor(col("time") / slice_length))
    native_window = Window.partitionBy("key")
    value = col("value")
    assert_same_rows(
        SlicedWindow(["key"], "slice", ["time"]).running_sums(df, result=value),
        df.withColumn("result", F.sum(value).over(native_window.orderBy("time"))),
    )
    assert_same_rows(
        SlicedWindow(["key"], "slice", ["id"]).greatest_before(df, result=value),
        df.withColumn(
            "result", F.max(value).over(earlier(native_window.orderBy("id")))
        ),
    )


@pytest.mark.parametrize(
    ("block_length", "chunk_rows"), [(1000, 1000), (3, 1000), (1000, 10)]
)
def test_chains_are_resolved_across_blocks_and_chunks(spark, block_length, chunk_rows):
    ids = iter(random.Random(1).sample(range(2**60, 2**60 + 999), 140))
    chains = [[next(ids) for _ in range(length)] for length in (1, 2, 37, 100)]
    rows = [
        {
            "node": node,
            "parent": chain[depth - 1] if depth else None,
            "block": depth // block_length,
            "time": depth,
        }
        for chain in chains
        for depth, node in enumerate(chain)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        nodes = table(spark, "node long, parent long, block int, time int", rows)
        actual = collect_tuples(
            resolve_chains(nodes, ["block"], ["time"], chunk_rows),
            "node",
            "root",
            "depth",
        )
    assert actual == sorted(
        (node, chain[0], depth) for chain in chains for depth, node in enumerate(chain)
    )


@pytest.mark.parametrize("chunk_rows", [10, 1000])
def test_connected_components_are_independent_of_chunk_size(spark, chunk_rows):
    rng = random.Random(2)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    components = {node: {node} for node in range(120)}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    edge_rows = (
        {"node": a, "neighbour": b, "frame": 0}
        for a, b in {*edges, *((node, node) for node in components)}
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = connected_components(
            table(spark, "node long, neighbour long, frame int", edge_rows),
            ["frame"],
            chunk_rows,
        )
    assert collect_tuples(actual, "node", "component") == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("operator", [sequence_frames, running_occupancy, round_trips])
def test_single_key_history_is_distributed_across_partitions(spark, operator):
    history = spark.range(400_000).selectExpr(
        "'only' AS camera_id",
        "'only' AS location",
        "1 AS track_id",
        "id * 10 AS tick",
        "timestamp_seconds(id * 10) AS ts",
        "if(id % 2 = 0, 'enter', 'exit') AS event",
        "640 AS width",
        "string(NULL) AS error",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            operator(history).withColumn("task", spark_partition_id()).toArrow()["task"]
        )
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < len(partition_ids) / 5
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup = spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined = skew_safe_lookup_join(facts, lookup, ["key"])
        assert joined.toArrow().num_rows == 90_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, is_broadcast):
    with session_settings(spark, NO_BROADCAST_CONF):
        joined = spark.range(99).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


def test_array_elements_count_towards_broadcast_limit(spark):
    array_df = spark.range(1).withColumn("items", sequence(lit(1), lit(10)))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            spark.range(99).join(broadcast_if_small(array_df, 10, "items"), "id")
        )


def test_repartitions_only_when_scan_has_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 99, numPartitions=parallelism)
    assert repartition_if_few_splits(df, "id") is df
    assert (
        2 * repartition_if_few_splits(df.coalesce(1), "id").rdd.getNumPartitions()
        >= parallelism
    )


def test_run_concurrently_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_scratch_path_uses_checkpoint_setting_required_on_cluster(spark):
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({CHECKPOINT_SETTING: "/shared/"}), "test"
    ).startswith("/shared/test-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_cluster_session({}))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("filter_detections", 0),
        ("hourly_traffic", 1),
        ("weather_by_hour", 1),
        ("hourly_suitability", 2),
        ("round_trips", 2),
        ("merge_tile_detections", 2),
        ("ship_weather", 3),
        ("ship_weather_asof", 3),
        ("running_occupancy", 5),
    ],
)
def test_plans_have_expected_shuffle_count_and_no_expensive_operators(
    spark, data_dir, name, shuffles
):
    with session_settings(spark, NO_BROADCAST_CONF):
        result = QUERIES[name](spark, data_dir)
        result.toArrow()
        plan = get_physical_plan(result)
    assert plan.count("- Exchange ") == shuffles
    assert not any(
        node in plan
        for node in (
            "Python",
            "MapInArrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        detections_plan = get_physical_plan(
            QUERIES["filter_detections"](spark, data_dir)
        )
        departures_plan = get_physical_plan(
            QUERIES["hourly_departures"](spark, data_dir)
        )
    assert "EqualTo(class_id,8), GreaterThanOrEqual(score,0.35)" in detections_plan
    assert (
        "In(event, [enter,exit])" in departures_plan
        and "struct<location:string,ts:timestamp,event:string>" in departures_plan
    )


def test_downstream_filters_do_not_duplicate_json_parsing(spark, data_dir):
    filtered = QUERIES["parse_ship_log"](spark, data_dir).filter(
        "ts IS NOT NULL AND location != '' AND track_id > 0"
    )
    assert get_physical_plan(filtered).count("from_json(") == 1
