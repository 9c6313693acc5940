"""Tests for consuming the topics configured in the harbor registry."""

from functools import partial

import pytest

from tests.support import at, harbor, line_of, reading, ship, table, collect_tuples
from wakeline.jobs.harbor_topics import (
    HARBOR_ANALYTICS,
    UNROUTED_MESSAGES,
    harbor_states,
    run_harbor_topics,
)
from wakeline.jobs.suitability import run_suitability
from wakeline.sources.broker import MESSAGE_SCHEMA, TableBroker
from wakeline.streaming.runs import StreamRun

REGISTRY = [
    harbor("hb_1", "Cove", ship_topic="cove-ships"),
    harbor("hb_2", "Bay"),
    harbor("hb_3", "Idle"),
]
SENT_MESSAGES = [
    ("weather-events", reading(1, "Cove", at(), wave_height=0.1)),
    ("weather-events", reading(2, "Bay", at(), wave_height=2.0)),
    ("cove-ships", ship(3, "Cove", at(), enter_total=5, exit_total=1)),
    ("cove-ships", ship(4, "Bay", at(), "exit")),
    ("ship-events", ship(5, "Bay", at(), "exit")),
    ("ship-events", ship(6, "Cove", at())),
    ("radar", ship(7, "Cove", at())),
]
EXPECTED_STATES = [
    ("hb_1", "cove-ships", "weather-events", 2, 1, 1, 1, 1),
    ("hb_2", "ship-events", "weather-events", 1, 1, 0, 0, 1),
    ("hb_3", "ship-events", "weather-events", 0, 0, 0, 0, 0),
]


@pytest.fixture
def serve(spark, tmp_path):
    broker = TableBroker(str(tmp_path / "messages"))
    messages = (
        {"topic": topic, "key": row["location"], "value": line_of(row)}
        for topic, row in SENT_MESSAGES
    )
    broker.send(table(spark, MESSAGE_SCHEMA, messages), "first")
    return partial(
        run_harbor_topics,
        partial(broker.subscribe, spark),
        table(spark, "harbors", REGISTRY),
    )


@pytest.fixture
def run(tmp_path):
    return StreamRun(
        str(tmp_path / "tables"), str(tmp_path / "checkpoints"), drain=True
    )


def test_messages_are_routed_to_per_harbor_tables(spark, serve, run):
    serve(run)
    serve(run)
    assert (
        collect_tuples(harbor_states(table(spark, "harbors", REGISTRY), run))
        == EXPECTED_STATES
    )
    assert collect_tuples(
        UNROUTED_MESSAGES.read(spark, run), "topic", "message_key"
    ) == [("ship-events", "Cove")]
    enriched = collect_tuples(
        HARBOR_ANALYTICS.enriched.read(spark, run),
        "harbor_id",
        "location",
        "wave_height",
    )
    assert enriched == [
        ("hb_1", "Bay", None),
        ("hb_1", "Cove", 0.1),
        ("hb_2", "Bay", 2.0),
    ]
    assert ("hb_1", 4) in collect_tuples(
        HARBOR_ANALYTICS.occupancy.read(spark, run), "harbor_id", "occupancy"
    )
    hourly = run_suitability(spark, run.output_dir, save=False, harbor_id="hb_2").hourly
    assert collect_tuples(hourly, "location", "departures") == [("Bay", 1)]


def test_harbor_filter_processes_only_the_selected_harbor(spark, serve, run):
    with pytest.raises(ValueError, match="hb_gone"):
        serve(run, "hb_gone")
    serve(run, "hb_2")
    excluded_state, selected_state, _ = collect_tuples(
        harbor_states(table(spark, "harbors", REGISTRY), run)
    )
    assert selected_state == EXPECTED_STATES[1] and excluded_state[3:] == (0,) * 5
