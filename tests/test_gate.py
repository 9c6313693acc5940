"""Tests for foot points, zone classification, track episodes and gate crossings."""

from itertools import product

import pytest

from tests.cameras import box_rows, expected_events, make_site, tick_rows
from tests.support import (
    NAN,
    assert_same_rows,
    run_named_statement,
    table,
    collect_tuples,
)
from wakeline.functions.times import SECOND
from wakeline.operators import gate
from wakeline.operators.camera_reports import track_heatmap
from wakeline.operators.episodes import episodes, track_points
from wakeline.operators.stitching import stitch_tracks
from wakeline.operators.ticks import sequence_frames, with_foot_points
from wakeline.operators.zones import classify_zones
from wakeline.sources.tables import load_tables


def compute_crossings(
    spark, zone_sequences, frames_per_block=100, tick_step=1, failed=()
):
    ticks = table(
        spark,
        "ticks",
        tick_rows(
            range(0, len(zone_sequences[0]) * tick_step, tick_step), failed=failed
        ),
    )
    boxes = table(spark, "track_boxes", box_rows(zone_sequences, tick_step=tick_step))
    return gate.gate_crossings(
        gate.zoned_points(
            boxes, sequence_frames(ticks, frames_per_block), make_site(spark).zones
        )
    )


def test_box_coordinates_are_truncated_before_and_after_downscaling(spark):
    box = {"x1": 10.9, "y1": 20.9, "x2": 31.9, "y2": 41.9}
    rows = (box | {"width": width} for width in (640, 854, 1708))
    boxes = table(spark, "width int, x1 double, y1 double, x2 double, y2 double", rows)
    unscaled = (10, 20, 31, 41, 20.5, 41.0)
    assert collect_tuples(with_foot_points(boxes)) == [
        (640, *unscaled),
        (854, *unscaled),
        (1708, 5, 10, 15, 20, 10.25, 20.5),
    ]
    assert collect_tuples(with_foot_points(boxes, display_width=0))[2] == (
        1708,
        *unscaled,
    )


def test_zones_include_boundary_and_mouth_takes_precedence(spark):
    vertices_by_zone = {
        "inner": [(0, 0), (10, 0), (10, 10), (5, 4), (0, 10)],
        "mouth": [(9, 0), (9, 2), (20, 2), (20, 0), (9, 0)],
        "sea": [(-99, -99), (99, -99), (0, 99)],
    }
    expected = {
        "inner": [(1, 1), (0, 10), (5, 4), (2, 4), (2.5, 7), (10, 5)],
        "mouth": [(9, 1), (9.5, 1), (20, 2), (15, 0)],
        "unknown": [(5, 4.01), (5, 10), (-0.01, 5), (21, 2), (NAN, 1), (None, 1)],
    }
    polygons = (
        {"camera_id": "cam", "zone": zone, "vertices": vertices}
        for zone, vertices in vertices_by_zone.items()
    )
    rows = [
        {"camera_id": "cam", "wanted": zone, "x": x, "y": y}
        for zone in expected
        for x, y in expected[zone]
    ]
    points = table(spark, "camera_id string, wanted string, x double, y double", rows)
    classified = collect_tuples(
        classify_zones(points, table(spark, "zones", polygons), "x", "y"),
        "wanted",
        "zone",
    )
    assert classified == [(row["wanted"], row["wanted"]) for row in rows]


def test_crossings_match_hand_computed_examples(spark):
    passages = {
        "MI---": [(1, "enter")],
        "IM---": [(2, "exit")],
        "---IM": [],
        "IMI--": [],
        "MIMI-": [(1, "enter")],
        "MIM--": [(1, "enter"), (3, "exit")],
        "MUI--": [(2, "enter")],
        "IMUU-": [(4, "exit")],
        "M-I--": [],
        "MM---": [],
        "IU---": [],
        "IM-MI": [(2, "exit"), (4, "enter")],
        "UMI--": [(2, "enter")],
        "IMIM-": [(4, "exit")],
        "UU---": [],
    }
    expected = sorted(
        (tick, n, event)
        for n, events in enumerate(passages.values())
        for tick, event in events
    )
    assert expected_events(passages) == expected
    assert (
        collect_tuples(
            compute_crossings(spark, list(passages)), "tick", "track_id", "event"
        )
        == expected
    )


@pytest.mark.parametrize("frames_per_block", [1, 4])
def test_crossings_match_reference_for_all_six_frame_sequences(spark, frames_per_block):
    zone_sequences = ["".join(zone_codes) for zone_codes in product("MIU-", repeat=6)]
    actual = collect_tuples(
        compute_crossings(spark, zone_sequences, frames_per_block, tick_step=3),
        "tick",
        "track_id",
        "event",
    )
    assert actual == [
        (frame * 3, track_id, event)
        for frame, track_id, event in expected_events(zone_sequences)
    ]


def test_same_tick_events_share_totals_and_failed_frames_have_no_detections(spark):
    actual = collect_tuples(
        compute_crossings(spark, ["MIII", "MIMM"], failed=[3]),
        "tick",
        "event",
        "enter_total",
        "exit_total",
    )
    assert actual == [(1, "enter", 2, 0), (1, "enter", 2, 0), (3, "exit", 2, 1)]


@pytest.mark.parametrize(
    ("name", "compute"),
    [
        ("track_episodes", lambda points: episodes(points).drop("closing_ts")),
        ("zone_transitions", gate.zone_transitions),
        ("track_phases", gate.track_phases),
        ("passage_outcomes", gate.passage_outcomes),
        ("track_heatmap", track_heatmap),
    ],
)
def test_episodes_continue_across_blocks(spark, odd_dir, name, compute):
    boxes, ticks, zones = load_tables(spark, odd_dir, "track_boxes", "ticks", "zones")
    points = gate.zoned_points(boxes, sequence_frames(ticks, frames_per_block=4), zones)
    assert_same_rows(compute(points), run_named_statement(odd_dir, name))


def test_long_episode_chain_is_stitched_across_midnight(spark):
    boxes = [row | {"tick": row["tick"] - 100} for row in box_rows(["I-" * 100])]
    frames = sequence_frames(table(spark, "ticks", tick_rows(range(-100, 100))))
    stitched = stitch_tracks(
        track_points(table(spark, "track_boxes", boxes), frames), max_gap=SECOND / 5
    )
    expected = [(n + 1, 2 * n - 100, -100) for n in range(100)]
    assert (
        collect_tuples(stitched, "piece_no", "first_tick", "root_first_tick")
        == expected
    )
