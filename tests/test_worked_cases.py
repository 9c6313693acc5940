"""Boundary tests for the report queries, using small inputs and hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from tests.cameras import box_rows, detection, site_rows, tick_rows
from tests.support import NAN, at, harbor, reading, ship, collect_tuples, write_tables
from wakeline.queries.catalog import QUERIES

DAY_1, DAY_2 = date(2026, 1, 1), date(2026, 1, 2)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: collect_tuples(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def ships(*crossings):
    """Build events at location A, one track each, from (timestamp, event) pairs or bare timestamps for enters."""
    pairs = (
        crossing if isinstance(crossing, tuple) else (crossing, "enter")
        for crossing in crossings
    )
    return [ship(seq, "A", *pair) for seq, pair in enumerate(pairs)]


def test_rollup_splits_days_at_midnight(query):
    events = [
        *ships(at(23), at(24, microseconds=-1), (at(24), "exit")),
        ship(9, "B", at(23)),
    ]
    assert query("traffic_rollup", ship_events=events) == [
        ("all", None, None, 3, 1, 2, 3, 2),
        ("day", None, DAY_1, 3, 0, 3, 2, 2),
        ("day", None, DAY_2, 0, 1, -1, 1, 1),
        ("location", "A", None, 2, 1, 1, 2, 2),
        ("location", "B", None, 1, 0, 1, 1, 1),
        ("location_day", "A", DAY_1, 2, 0, 2, 1, 2),
        ("location_day", "A", DAY_2, 0, 1, -1, 1, 1),
        ("location_day", "B", DAY_1, 1, 0, 1, 1, 1),
    ]


def test_local_profile_merges_repeated_dst_hour(query):
    # DST ends in Madrid on this Sunday: 00:30 and 01:30 UTC are both 02:30 local time, and 23:30 UTC is Monday.
    events = ships(
        *(datetime(2026, 10, 25, hour, 30, tzinfo=UTC) for hour in (0, 1, 2, 23))
    )
    profile = query(
        "local_traffic_profile",
        ship_events=events,
        harbors=[harbor("hb", "A", timezone="Europe/Madrid")],
    )
    assert profile == [
        ("A", 1, 0, 1, 0, 0.25),
        ("A", 7, 2, 2, 0, 0.5),
        ("A", 7, 3, 1, 0, 0.25),
    ]


def test_busiest_hours_breaks_ties_by_earliest_hour(query):
    events = ships(*map(at, range(7)), (at(6), "exit"))
    busiest = query(
        "busiest_hours",
        ship_events=events,
        weather_readings=[reading(1, "A", at(6, 59))],
    )
    tied_hours = [
        ("A", hour + 2, at(hour), 1, 0, 1, None, None, None) for hour in range(4)
    ]
    assert busiest == [("A", 1, at(6), 1, 1, 2, 0.2, 3.0, 0), *tied_hours]


def test_rolling_window_drops_crossings_after_24_hours(query):
    series = query("rolling_traffic", ship_events=ships(at(0, 59), (at(24), "exit")))
    empty_hours = [("A", at(hour), 0, 0, 1, 0, 1) for hour in range(1, 24)]
    assert series == [
        ("A", at(), 1, 0, 1, 0, 1),
        *empty_hours,
        ("A", at(24), 0, 1, 0, 1, -1),
    ]


def test_surge_requires_five_crossings_and_more_than_twice_the_median(query):
    daily_counts_by_hour = {0: (2, 2, 5), 1: (3, 3, 6), 2: (1, 0, 4)}
    timestamps = [
        at(24 * day + hour)
        for hour, counts in daily_counts_by_hour.items()
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    assert query("traffic_surges", ship_events=ships(*timestamps)) == [
        ("A", at(48), 5, 2.0, 3)
    ]


def test_round_trip_one_hour_limit_is_inclusive(query):
    exits = {1: at(1), 2: at(1, microseconds=1), 3: at()}
    events = [ship(n, "A", at()) for n in exits] + [
        ship(9 + n, "A", ts, "exit", track_id=n) for n, ts in exits.items()
    ]
    assert query("round_trips", ship_events=events) == [
        ("A", 1, at(), at(1), 3600),
        ("A", 3, at(), at(), 0),
    ]


def test_gap_of_exactly_ten_minutes_continues_burst(query):
    after_gap = at(24, 15, microseconds=1)
    bursts = query(
        "traffic_bursts", ship_events=ships(at(23, 55), (at(24, 5), "exit"), after_gap)
    )
    assert bursts == [
        ("A", at(23, 55), at(24, 5), 1, 1),
        ("A", after_gap, after_gap, 1, 0),
    ]


def test_running_occupancy_groups_by_timestamp_and_deduplicates_events(query):
    events = [
        *ships(at(2), at(2), (at(2), "exit"), (at(1), "exit")),
        ship(9, "A", at(2), track_id=0),
    ]
    assert query("running_occupancy", ship_events=events) == [
        ("A", at(1), 0, 1, 0, 1, -1),
        ("A", at(2), 2, 1, 2, 2, 0),
    ]


def test_daily_report_uses_latest_revision_and_ignores_missing_values(query):
    readings = [
        reading(1, "A", at(1), wave_height=9.0),
        reading(2, "A", at(1), wave_height=0.5, temperature_2m=-2.0, weather_code=61),
        reading(3, "A", at(2), wave_height=1.0, wind_gusts_10m=NAN, weather_code=3),
        reading(4, "A", at(3), wave_height=NAN, weather_code=None),
    ]
    report = query(
        "daily_harbor_report", weather_readings=readings, ship_events=ships(at(24))
    )
    assert report == [
        ("A", DAY_1, 0, 0, 3, -2, 18, 0.75, 1, 5, 61),
        ("A", DAY_2, 1, 0, 0, *[None] * 6),
    ]


def test_outage_requires_gap_over_thirty_minutes(query):
    end = at(1, microseconds=1)
    readings = [reading(n, "A", ts) for n, ts in enumerate([at(), at(0, 30), end])]
    events = ships(at(0, 30), (at(0, 45), "anchor"), at(1), end)
    assert query("weather_outages", weather_readings=readings, ship_events=events) == [
        ("A", at(0, 30), end, 30, 2)
    ]


# Hours 0, 1 and 3 are suitable, the first two exactly at the thresholds; 2 and 5 are unsuitable, and 4 has no label.
HOURLY_TABLES = {
    "weather_readings": [
        reading(0, "A", at(0), wave_height=0.6),
        reading(
            1,
            "A",
            at(1),
            wind_speed_10m=10.0,
            wind_gusts_10m=15.0,
            visibility=5000.0,
            day_or_night="night",
        ),
        reading(2, "A", at(2), wave_height=0.8),
        reading(3, "A", at(3), wave_height=NAN),
        reading(4, "A", at(4), weather_code=None),
        reading(5, "A", at(5), wave_height=1.0, weather_code=45),
    ],
    "ship_events": ships(
        *((at(hour, 59), "exit") for hour in (0, 0, 0, 0, 1, 1, 2, 4)), at(3)
    ),
}


def test_suitability_summary_computes_departure_rate_ratio(query):
    assert query("suitability_summary", **HOURLY_TABLES) == [
        ("A", 6, 3, 2, 2, 2.0, 0.5, 4.0)
    ]


def test_unsuitable_hour_counts_toward_every_failed_check(query):
    assert query("unsuitable_causes", **HOURLY_TABLES) == [
        ("A", "wave_height", 2, 1, 1),
        ("A", "weather_code", 1, 0, 0),
    ]


def test_suitable_spells_end_on_bad_weather_or_missing_label(query):
    expected = [
        ("A", at(0), at(1), 2, 1, 6, "weather"),
        ("A", at(3), at(3), 1, 1, 0, "no_data"),
    ]
    assert query("suitable_spells", **HOURLY_TABLES) == expected


def test_sweep_thresholds_are_inclusive(query):
    sweep = {
        row[:2]: row[2:] for row in query("suitability_limit_sweep", **HOURLY_TABLES)
    }
    expected = {
        (40, 8): (1, 0, 0),
        (40, 10): (2, 2, 0.25),
        (60, 8): (2, 4, 0.5),
        (60, 10): (3, 6, 0.75),
    }
    assert (
        len(sweep) == 20
        and sweep.items() >= expected.items()
        and sweep[80, 10] == sweep[120, 14] == (4, 7, 0.875)
    )


def test_departures_correlate_negatively_with_wave_height(query):
    readings = [
        reading(n, "A", at(n), wave_height=height)
        for n, height in enumerate([0.0, 1.0, 2.0, NAN])
    ]
    events = ships(*((at(hour), "exit") for hour in (0, 0, 2, 3)))
    rows = query(
        "weather_traffic_correlation", weather_readings=readings, ship_events=events
    )
    actual = {row[1]: row[2:] for row in rows}
    assert actual["wave_height"] == pytest.approx((3, -0.5, -0.5)) and actual[
        "visibility"
    ] == (4, None, None)


# Four boats across six frames, with every box duplicated.
CROSSING_TABLES = {
    "track_boxes": box_rows(["MUIM-I", "IMI---", "UU-MM-", "----MI"]) * 2,
    "ticks": tick_rows(range(6)),
    **site_rows(),
}


def test_zone_transitions_span_unknown_zones_but_not_missed_frames(query):
    transitions = [
        (0, 2, 0, 0, "mouth"),
        (0, 3, 0, 2, "inner"),
        (1, 1, 0, 0, "inner"),
        (1, 2, 0, 1, "mouth"),
    ]
    actual = [
        (*row[1:3], *row[4:7]) for row in query("zone_transitions", **CROSSING_TABLES)
    ]
    assert actual == [*transitions, (3, 5, 4, 4, "mouth")]


def test_phase_is_leaving_in_mouth_after_inner_zone(query):
    phases = "".join(row[-1][0] for row in query("track_phases", **CROSSING_TABLES))
    assert phases == "aili" + "ili" + "aa" + "ai"


def test_classifies_each_passage_outcome(query):
    assert [row[1:] for row in query("passage_outcomes", **CROSSING_TABLES)] == [
        ("arrived", 1, 1, 2, 1),
        ("passed_by", 1, 0, 2, 0),
        ("round_trip", 1, 0, 4, 2),
        ("stayed_inside", 1, 1, 1, 0),
        ("turned_back", 1, 0, 3, 2),
        ("unzoned", 1, 0, 2, 0),
    ]


def test_headcounts_include_empty_frames_and_exclude_failed_frames(query):
    counts = query(
        "zone_headcounts",
        **CROSSING_TABLES
        | {"ticks": tick_rows([*range(6), 599, 600, 601], failed=[601])}
    )
    assert counts == [
        ("cam", at(), 7, 6 / 7, 2, 5 / 7, 2),
        ("cam", at(0, 1), 1, 0, 0, 0, 0),
    ]


def test_heatmap_counts_distinct_episodes_per_cell(query):
    cells = [("cam", 2, 2, 5, 0, 4), ("cam", 3, 2, 6, 0, 4), ("cam", 3, 3, 3, 3, 2)]
    assert query("track_heatmap", **CROSSING_TABLES) == cells


def test_crossings_join_weather_by_frame_timestamp(query):
    # The exit in frame 4 is the first event of the next hour.
    ticks = [
        row | {"ts": at(1, seconds=row["tick"] - 4)} for row in CROSSING_TABLES["ticks"]
    ]
    readings = [reading(1, "Cove", at(0, 5), wave_height=0.61)]
    actual = query(
        "camera_crossings_by_weather",
        **CROSSING_TABLES | {"ticks": ticks, "weather_readings": readings}
    )
    assert actual == [
        ("cam", "unknown", "Cove", 1, 1, 1),
        ("cam", "unsuitable", "Cove", 1, 0, 1),
    ]


def test_occupancy_sums_across_cameras_with_colliding_track_ids(query):
    site_tables = site_rows(("cam", "twin")) | {
        "cameras": [{"camera_id": "cam"}, {"camera_id": "twin"}]
    }
    boxes = box_rows(["MIM-"]) + box_rows(["MIII"], "twin")
    ticks = tick_rows(range(4)) + tick_rows(range(4), "twin")
    actual = query("camera_occupancy", track_boxes=boxes, ticks=ticks, **site_tables)
    assert actual == [
        ("Cove", at(seconds=0.1), 2, 0, 2, 0, 2),
        ("Cove", at(seconds=0.3), 0, 1, 2, 1, 1),
    ]


def test_frame_at_latency_limit_is_not_slow_and_low_confidence_frame_is_empty(query):
    latencies_ms = [1000 / 15, 100.0, None, 100 / 3]
    ticks = [
        row | {"inference_ms": ms}
        for row, ms in zip(tick_rows(range(4), failed=[1]), latencies_ms)
    ]
    boxes = [
        detection(1, 0, (0, 0, 9, 9), 0.35),
        detection(2, 2, (0, 0, 9, 9), 0.34),
        detection(3, 7, (0, 0, 9, 9)),
    ]
    health = query(
        "detector_health", ticks=ticks, detections=boxes, track_boxes=box_rows(["---M"])
    )
    assert health == [("cam", DAY_1, 4, 1, 1, 1, pytest.approx(200 / 3), 100)]
