"""Hand-computed test cases for traffic, weather and the small-craft rule, plus error bounds for approximate queries."""

from bisect import bisect_left, bisect_right
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    collect_dicts,
    run_duckdb,
    reading,
    ship,
    table,
    collect_tuples,
)
from wakeline.functions.rule import DEFAULT_LIMITS
from wakeline.operators import history, suitability, traffic, weather
from wakeline.operators.alerts import build_alerts, find_state_starts, get_verdicts
from wakeline.queries.catalog import QUERIES


@pytest.fixture
def events(spark):
    rows = [
        ship(1, "A", at(10, 5), enter_total=1, exit_total=0),
        ship(2, "A", at(10, 59, 59), enter_total=2, exit_total=0),
        ship(3, "A", at(11), "exit", enter_total=2, exit_total=1),
        ship(4, "B", at(10, 30), "exit", enter_total=0, exit_total=1),
    ]
    return table(spark, "ship_events", rows)


@pytest.fixture
def readings(spark):
    waves = [
        ("A", at(10), 0.3),
        ("A", at(10, 45), 0.8),
        ("B", at(10, 15), 0.2),
        ("B", at(12), 0.1),
    ]
    rows = (
        reading(seq, location, ts, wave_height=wave)
        for seq, (location, ts, wave) in enumerate(waves)
    )
    return table(spark, "weather_readings", rows)


def test_event_joins_latest_reading_in_same_hour(events, readings):
    enriched = weather.ship_weather(events, readings)
    assert collect_tuples(enriched, "track_id", "wave_height") == [
        (1, 0.8),
        (2, 0.8),
        (3, None),
        (4, 0.2),
    ]


def test_asof_join_ignores_future_readings(events, readings):
    enriched = weather.ship_weather_asof(events, readings)
    assert collect_tuples(enriched, "seq", "wave_height") == [
        (1, 0.3),
        (2, 0.8),
        (3, 0.8),
        (4, 0.2),
    ]


def test_asof_join_tolerance_is_exactly_one_hour_across_slice_boundary(spark):
    events = table(
        spark, "ship_events", [ship(1, "A", at(3)), ship(2, "A", at(3, microseconds=1))]
    )
    readings = table(
        spark, "weather_readings", [reading(7, "A", at(2)), reading(8, "A", at(2))]
    )
    assert collect_tuples(
        weather.ship_weather_asof(events, readings), "seq", "weather_seq"
    ) == [(1, 8), (2, None)]


def test_hourly_weather_breaks_ties_by_value_without_seq_column(spark):
    df = table(
        spark,
        "weather_readings",
        (reading(0, "A", at(1), wave_height=wave) for wave in (0.3, 0.9, 0.1)),
    )
    assert collect_tuples(weather.weather_by_hour(df.drop("seq")), "wave_height") == [
        (0.9,)
    ]


def test_traffic_and_occupancy(events):
    expected_traffic = [
        (at(10), "A", 2, 0, 2),
        (at(10), "B", 0, 1, 1),
        (at(11), "A", 0, 1, 1),
    ]
    assert collect_tuples(traffic.hourly_traffic(events)) == expected_traffic
    assert collect_tuples(traffic.occupancy(events), "location", "occupancy") == [
        ("A", 1),
        ("B", -1),
    ]


def test_observed_hours_exclude_traffic_without_weather(events, readings):
    hours = suitability.observed_hours(readings, events)
    expected = [(at(10), "A", 0, 2), (at(10), "B", 1, 0), (at(12), "B", 0, 0)]
    assert (
        collect_tuples(hours, "hour", "location", "departures", "arrivals") == expected
    )


def test_suitable_departures_accept_any_label_column_and_keep_available_columns(
    events, readings
):
    hours = suitability.label_hours(readings).withColumn(
        "contrary", 1 - col("rule_suitable")
    )
    assert collect_tuples(suitability.suitable_departures(events, hours)) == [
        (at(10, 30), "B", 4, None, None)
    ]
    assert (
        collect_tuples(suitability.suitable_departures(events, hours, "contrary")) == []
    )


def test_small_craft_rule_handles_thresholds_and_missing_values(spark):
    limits = {
        "wave_height": 0.6,
        "wind_speed_10m": 10,
        "wind_gusts_10m": 15,
        "visibility": 5000,
        "precipitation": 0.1,
    }
    cases = [
        ({}, 1),
        (limits, 1),
        *(
            ({name: limit + (-1 if name == "visibility" else 0.01)}, 0)
            for name, limit in limits.items()
        ),
        (dict.fromkeys(limits, NAN), 1),
        (dict.fromkeys(limits), 1),
        ({"weather_code": 45}, 0),
        ({"weather_code": 65}, 1),
        ({"weather_code": None}, None),
        ({"weather_code": None, "wave_height": 0.9}, 0),
    ]
    df = table(
        spark,
        "weather_readings",
        (reading(n, "A", at(), **case[0]) for n, case in enumerate(cases)),
    )
    assert collect_tuples(suitability.label_readings(df), "seq", "rule_suitable") == [
        (n, c[1]) for n, c in enumerate(cases)
    ]
    lenient_labels = suitability.label_readings(
        df.filter("weather_code = 45"), replace(DEFAULT_LIMITS, severe_codes=())
    )
    assert collect_tuples(lenient_labels, "rule_suitable") == [(1,)]


def test_counter_reset_across_hours_starts_new_run(spark):
    counters = [
        (at(0, 1), 1),
        (at(0, 2), 2),
        (at(1), 4),
        (at(5), 1),
        (at(5, 1), 0),
        (at(6), 3),
    ]
    rows = (
        ship(n, "A", ts, enter_total=total, exit_total=0)
        for n, (ts, total) in enumerate(counters)
    )
    runs = history.counter_runs(table(spark, "ship_events", rows))
    assert collect_tuples(runs, "run_no", "records", "unseen") == [
        (1, 3, 1),
        (2, 1, 0),
        (3, 2, 1),
    ]


@pytest.mark.parametrize("slice_length", [None, 3, 100])
def test_late_and_revised_readings_raise_no_alert(spark, slice_length):
    waves = [
        (1, 0.2),
        (2, 0.2),
        (2, 2.0),
        (1.5, 2.0),
        (3, 2.0),
        (4, 2.0),
        (3.5, 0.2),
        (5, 0.2),
    ]
    rows = (
        reading(seq, "A", at(hour), wave_height=wave)
        for seq, (hour, wave) in enumerate(waves)
    )
    alerts = build_alerts(
        find_state_starts(
            get_verdicts(table(spark, "weather_readings", rows)), slice_length
        )
    )
    assert collect_tuples(alerts) == [
        (4, "A", at(3), 0, at(1)),
        (7, "A", at(5), 1, at(3)),
    ]


def _assert_quantiles(estimates, groups, keys, tolerance):
    values_by_key = {
        tuple(group[key] for key in keys): group["sorted"]
        for group in groups.to_pylist()
    }
    assert len(estimates) == len(values_by_key)
    for row in estimates:
        values = values_by_key[tuple(row[key] for key in keys)]
        assert row["n"] == len(values)
        for name in (name for name in row if name.startswith("p")):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            target_rank = int(name[1:]) / 100 * len(values)
            max_error = tolerance * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - max_error <= target_rank <= max_rank + max_error
            )


def test_weather_quantiles_are_within_rank_error_bound(spark, folder):
    reference_sql = """
        SELECT location, measure, list(value ORDER BY value) AS sorted
        FROM weather_readings UNPIVOT (value FOR measure IN (wave_height, wind_speed_10m, wind_gusts_10m, visibility))
        WHERE location IS NOT NULL AND NOT isnan(value) GROUP BY ALL"""
    estimates = collect_dicts(QUERIES["weather_quantiles"](spark, folder))
    _assert_quantiles(
        estimates, run_duckdb(folder, reference_sql), ["location", "measure"], 0.005
    )


def test_latency_quantiles_are_within_rank_error_bound(spark, folder):
    reference_sql = """
        SELECT width, height, make_timestamp(epoch_us(ts))::DATE AS day, list_sort(list(inference_ms)) AS sorted
        FROM ticks WHERE inference_ms IS NOT NULL GROUP BY width, height, ROLLUP (day)"""
    estimates = collect_dicts(QUERIES["inference_latency_quantiles"](spark, folder))
    _assert_quantiles(
        estimates, run_duckdb(folder, reference_sql), ["width", "height", "day"], 0.001
    )


def test_distinct_track_count_is_exact_at_low_cardinality(spark, odd_dir):
    reference_sql = """
        SELECT ['location_day', 'location', 'day', 'all'][grouping(location, day) + 1] AS level, location, day,
               count(*) AS crossings, count(DISTINCT (location, track_id)) AS tracks
        FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS day FROM ship_events)
        WHERE location IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL AND event IN ('enter', 'exit')
        GROUP BY CUBE (location, day)"""
    assert_same_rows(
        QUERIES["distinct_tracks_estimate"](spark, odd_dir),
        run_duckdb(odd_dir, reference_sql),
    )


def test_daily_sketches_estimate_distinct_tracks_at_high_cardinality(spark):
    events = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS location",
        "timestamp_seconds(id div 100000 * 86400) AS ts",
        "'exit' AS event",
        "int(id div 2 % 75000) AS track_id",
    )
    exact_counts = {
        "location_day": 50_000,
        "location": 75_000,
        "day": 100_000,
        "all": 150_000,
    }
    estimates = collect_tuples(
        traffic.estimate_distinct_tracks(traffic.daily_track_sketches(events)),
        "level",
        "tracks",
    )
    assert len(estimates) == 9 and all(
        tracks == pytest.approx(exact_counts[level], rel=0.05)
        for level, tracks in estimates
    )
    estimates_with_duplicates = traffic.estimate_distinct_tracks(
        traffic.daily_track_sketches(events.union(events).repartition(3))
    )
    assert collect_tuples(estimates_with_duplicates, "level", "tracks") == estimates
