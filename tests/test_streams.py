"""Tests for streaming queries under restarts, replayed batches and late or out-of-order data."""

import json
import re
import time
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tests.cameras import box_rows, expected_events, make_site, tick_rows
from tests.restarts import drain, replay_with_crash
from tests.support import (
    NO_BROADCAST_CONF,
    at,
    console_output,
    read_log_lines,
    to_log_messages,
    get_physical_plan,
    reading,
    ship,
    parse_show_output,
    table,
    collect_tuples,
)
from wakeline.functions.times import format_instant, utc_day
from wakeline.jobs.crossings import CAMERA_EVENTS, start_live_crossings
from wakeline.jobs.publishing import Publisher
from wakeline.jobs.streaming_analytics import run_streaming_analytics
from wakeline.plans.scratch import session_settings
from wakeline.schemas import SHIPS
from wakeline.streaming import gate, ships, weather
from wakeline.streaming.replay import Replay
from wakeline.streaming.runs import StreamRun, supervised


@pytest.fixture
def replay(spark, tmp_path):
    return Replay(spark, str(tmp_path))


class ManualStreamSource:
    """A Parquet streaming source for an input table that tests append rows to manually."""

    def __init__(self, spark, base_dir, name):
        self.as_table = partial(table, spark, name)
        self.path = str(base_dir / name)
        self.add()
        self.stream = spark.readStream.schema(self.as_table([]).schema).parquet(
            self.path
        )

    def add(self, *rows):
        self.as_table(rows).write.mode("append").parquet(self.path)


def test_views_are_idempotent_on_batch_replay(spark, replay):
    rows = [
        ship(n, "A", at(minutes=n), enter_total=total, exit_total=1)
        for n, total in enumerate([4, 9, 2])
    ]
    events = replay.stream(table(spark, "ship_events", rows), "seq")
    replay_with_crash(
        replay,
        partial(ships.start_views, events, [ships.HOURLY_TRAFFIC, ships.OCCUPANCY]),
    )
    assert collect_tuples(ships.HOURLY_TRAFFIC.read(spark, replay.run)) == [
        (at(), "A", 3, 0, 3)
    ]
    assert collect_tuples(ships.OCCUPANCY.read(spark, replay.run)) == [("A", 9, 1, 8)]


def test_hourly_suitability_is_idempotent_on_batch_replay(spark, replay):
    events = table(spark, "ship_events", [ship(n, "A", at(), "exit") for n in range(3)])
    waves = [(20, 0.2), (40, 2.0), (10, 0.2)]
    readings = [
        reading(n, "A", at(minutes=minute), wave_height=wave)
        for n, (minute, wave) in enumerate(waves)
    ]
    streams = replay.stream(events, "seq"), replay.stream(
        table(spark, "weather_readings", readings), "seq"
    )
    replay_with_crash(replay, partial(weather.start_hourly_suitability, *streams))
    stored = weather.hourly_suitability_table(spark, replay.run).read()
    assert collect_tuples(stored, "weather_seq", "rule_suitable", "departures") == [
        (1, 0, 3)
    ]


def test_alerts_are_idempotent_on_batch_replay(spark, replay):
    waves = [(1, 0.2), (3, 0.2), (2, 2.0), (4, 2.0), (5, 2.0), (6, 0.2)]
    rows = [
        reading(n, "A", at(hour), wave_height=wave)
        for n, (hour, wave) in enumerate(waves)
    ]
    readings = replay.stream(table(spark, "weather_readings", rows), "seq")
    replay_with_crash(replay, partial(weather.start_alerts, readings))
    assert collect_tuples(weather.ALERTS.read(spark, replay.run)) == [
        (3, "A", at(4), 0, at(1)),
        (5, "A", at(6), 1, at(4)),
    ]


def test_streaming_gate_detects_all_crossings_across_micro_batches(spark, replay):
    scripts = ["".join(letters) for letters in product("MIU-", repeat=6)]
    rows = gate.build_frame_rows(
        table(spark, "ticks", tick_rows(range(6))),
        table(spark, "track_boxes", box_rows(scripts)),
    )
    replay_with_crash(
        replay,
        partial(gate.start_gate, replay.stream(rows, "tick"), make_site(spark).zones),
    )
    events = collect_tuples(
        gate.GATE_EVENTS.read(spark, replay.run),
        "tick",
        "track_id",
        "event",
        "enter_total",
        "exit_total",
    )
    assert [event[:3] for event in events] == expected_events(scripts)
    assert sum(events[-1][3:]) == len(events)
    track_state = spark.read.parquet(
        f"{replay.run.checkpoint('gate_events')}/in_view/0"
    )
    assert track_state.count() == sum(not script.endswith("-") for script in scripts)


def test_live_crossings_keep_tracks_while_camera_is_idle_and_reject_stale_frames(
    spark, replay
):
    ticks = table(spark, "ticks", tick_rows(range(9)) + tick_rows([0], "stray"))
    rows = gate.build_frame_rows(
        ticks, table(spark, "detections", box_rows(["M-MIM-MIM"]))
    )
    arrival = expr(
        "explode(if(camera_id = 'stray', array(1), if(tick < 5, array(0, 2), array(2))))"
    )
    batch_ids = spark.range(3).toDF("arrival")
    frames = replay.stream(
        rows.withColumn("arrival", arrival), "arrival", paced_by=batch_ids
    ).drop("arrival")
    publisher = Publisher.to_folder(replay.work_dir)
    replay_with_crash(
        replay, partial(start_live_crossings, frames, make_site(spark), publisher)
    )
    events = collect_tuples(
        CAMERA_EVENTS.read(spark, replay.run),
        "tick",
        "event",
        "track_id",
        "enter_total",
        "exit_total",
    )
    assert events == [
        (3, "enter", 2, 1, 0),
        (5, "exit", 2, 1, 1),
        (7, "enter", 3, 2, 1),
    ]
    assert (
        len(read_log_lines(publisher.log_of(SHIPS)))
        == publisher.broker.sent(spark).count()
        == 3
    )
    rejected = collect_tuples(
        gate.REJECTED_FRAMES.read(spark, replay.run), "tick", "reason"
    )
    assert rejected == [(tick, "not_after_last_tick") for tick in range(5)]


def test_malformed_frames_are_reported_and_boxes_are_not_partitioned_by_camera_alone(
    spark, replay
):
    # The malformed fields in these messages are synthetic.
    overrides = [{"boxes": box_rows(["M"])}, {"width": "640"}, {"boxes": "none"}]
    lines = [
        json.dumps(row | override, default=str)
        for row, override in zip(tick_rows(range(3)), overrides)
    ]
    rows = gate.parse_frames(
        table(spark, "value string", ({"value": line} for line in lines)), "detections"
    )
    plans = []

    def follow_spy(step):
        plans.append(get_physical_plan(step.boxes))
        assert collect_tuples(step.ticks, "tick", "error") == [
            (0, None),
            (2, "unreadable_boxes"),
        ]
        return gate.follow_detections(step)

    with session_settings(spark, NO_BROADCAST_CONF):
        gate.StreamingGate(
            follow_spy, make_site(spark).zones, replay.run, "gate"
        ).process(rows, 0, lambda events, batch_id: None)
    rejected = collect_tuples(
        gate.REJECTED_FRAMES.read(spark, replay.run), "tick", "reason", "message"
    )
    assert rejected == [
        (1, "unreadable_frame", lines[1]),
        (2, "unreadable_boxes", lines[2]),
    ]
    assert "InMemoryTableScan" in plans[0] and set(
        re.findall(r"hashpartitioning\((\w+)", plans[0])
    ) == {"tick"}


def test_console_shows_both_streams_without_truncation(spark, replay):
    location = "A harbor whose name is much longer than twenty letters"
    lines = to_log_messages([ship(1, location, at(9), "exit")]), to_log_messages(
        [reading(2, location, at(9), wave_height=0.123456789)]
    )
    streams = [replay.stream(table(spark, "ship_log", rows), "seq") for rows in lines]
    list(replay.deliveries())
    with console_output(spark) as get_output:
        run_streaming_analytics(*streams, replay.run, console=True)
    event, weather_reading = sorted(
        row for row in parse_show_output(get_output()) if location in row
    )
    assert {"exit", at(9).isoformat()} < set(event) and "0.123456789" in weather_reading
    assert collect_tuples(
        ships.SHIP_WEATHER.read(spark, replay.run), "wave_height"
    ) == [(0.123456789,)]


def test_console_shows_batch_exceeding_max_result_size(spark, replay, tmp_path):
    # Each row has 4 kB of incompressible noise, so the batch exceeds spark.driver.maxResultSize (1 GiB).
    spark.range(300_000, numPartitions=8).write.parquet(
        source_dir := str(tmp_path / "numbers")
    )
    noise = expr("aes_encrypt(repeat('x', 4000), md5(string(id))) AS noise")
    stream = (
        spark.readStream.schema("id bigint").parquet(source_dir).select("id", noise)
    )
    with console_output(spark) as get_output:
        drain(lambda run: run.show(stream, "noise"), replay.run)
    header, *data_rows = parse_show_output(get_output())
    assert (
        header == ["batch", "id", "noise"]
        and len(data_rows) == 20
        and "only showing top 20 rows" in get_output()
    )
    assert all(len(row[2]) > 3 * 4000 for row in data_rows)


def test_two_runs_in_one_session_can_use_same_console_sink_name(spark, tmp_path):
    events = ManualStreamSource(spark, tmp_path, "ship_events")
    runs = [
        StreamRun(str(tmp_path / "out"), str(tmp_path / name), 0.1)
        for name in ("first", "second")
    ]
    with supervised(runs[0]) as queries:
        for run in runs:
            queries.append(run.show(events.stream, SHIPS.name))
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
        queries[0].stop()


def test_replay_splits_input_by_rows_per_batch(spark, tmp_path):
    replay = Replay(spark, str(tmp_path), rows_per_batch=100)
    replay.stream(spark.range(1000), "id")
    sizes = [
        spark.read.parquet(f"{tmp_path}/source-0/inbox/{batch_id}").count()
        for batch_id in replay.deliveries()
    ]
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 110


def test_stored_weather_is_reloaded_for_each_batch(spark, replay, tmp_path):
    events = ManualStreamSource(spark, tmp_path, "ship_events")
    weather_path = str(tmp_path / "stored")
    start_query = partial(
        ships.start_views, events.stream, [ships.WeatherView(weather_path)]
    )
    events.add(ship(1, "A", at()))
    drain(start_query, replay.run)
    readings = table(spark, "weather_readings", [reading(1, "A", at())])
    readings.withColumn("timestamp", format_instant()).drop("ts").write.parquet(
        weather_path
    )
    events.add(ship(2, "A", at()))
    drain(start_query, replay.run)
    assert collect_tuples(
        ships.SHIP_WEATHER.read(spark, replay.run), "track_id", "wave_height"
    ) == [(1, None), (2, 0.2)]


def test_batch_date_range_is_pushed_down_to_weather_scan(spark, data_dir):
    batch = table(spark, "ship_events", [ship(1, "A", at())])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            ships.WeatherView(f"{data_dir}/weather_readings.parquet").readings_for(
                batch
            )
        )
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan


def test_weather_view_prunes_day_partitions(spark, tmp_path):
    readings = table(
        spark, "weather_readings", [reading(day, "A", at(24 * day)) for day in range(5)]
    )
    readings.withColumn("day", utc_day()).write.partitionBy("day").parquet(
        str(tmp_path / "weather")
    )
    view = ships.WeatherView(str(tmp_path / "weather"))
    (input_file,) = view.readings_for(
        table(spark, "ship_events", [ship(1, "A", at(50))])
    ).inputFiles()
    assert "day=2026-01-03" in input_file
    assert view.readings_for(
        table(spark, "ship_events", [ship(1, "A", at(500))])
    ).isEmpty()


def test_crossing_redelivered_after_two_hours_is_deduplicated(spark, replay):
    (line,) = to_log_messages([ship(1, "A", at(5))])
    arrival_times = [at(4), at(6), at(6, microseconds=1)]
    rows = (
        line | {"seq": n, "logged_at": arrival_time}
        for n, arrival_time in enumerate(arrival_times)
    )
    messages = replay.stream(table(spark, "ship_log", rows), "seq")
    replay.play(
        partial(ships.start_distinct_crossings, messages),
        partial(ships.start_rejected_lines, messages),
    )
    assert collect_tuples(ships.CROSSINGS.read(spark, replay.run)) == [
        ("A", at(5), "enter", 1)
    ]
    assert collect_tuples(ships.REJECTED_LINES.read(spark, replay.run), "seq") == [(2,)]


def test_warnings_are_not_dropped_when_weather_stream_is_days_ahead(
    spark, replay, tmp_path
):
    events = ManualStreamSource(spark, tmp_path, "ship_events")
    readings = ManualStreamSource(spark, tmp_path, "weather_readings")
    start_query = partial(
        weather.start_departure_warnings, events.stream, readings.stream
    )
    readings.add(
        reading(1, "A", at(0, 30), wave_height=2.0),
        reading(2, "A", at(90), wave_height=2.0),
    )
    drain(start_query, replay.run)
    events.add(
        ship(1, "A", at(), "exit"),
        ship(1, "A", at(), "exit"),
        ship(2, "A", at(0, 30), "exit"),
    )
    drain(start_query, replay.run)
    assert collect_tuples(
        weather.WARNINGS.read(spark, replay.run), "ship_seq", "weather_seq"
    ) == [(1, 1)]


def test_warnings_keep_bounded_state_and_are_idempotent_on_batch_replay(
    spark, replay, tmp_path
):
    exits = [ship(n, "A", at(minutes=10 * n), "exit") for n in range(3000)]
    unsuitable_readings = [
        reading(n, "A", at(minutes=10 * n), wave_height=2.0) for n in range(3000)
    ]
    events = replay.stream(table(spark, "ship_events", exits), "ts")
    readings = replay.stream(
        table(spark, "weather_readings", unsuitable_readings), "ts"
    )
    replay_with_crash(
        replay, partial(weather.start_departure_warnings, events, readings)
    )
    expected = [
        (n, weather_seq)
        for n in range(3000)
        for weather_seq in range(n + 1, min(n + 4, 3000))
    ]
    assert (
        collect_tuples(
            weather.WARNINGS.read(spark, replay.run), "ship_seq", "weather_seq"
        )
        == expected
    )
    assert (
        sum(
            path.stat().st_size
            for path in (tmp_path / "checkpoints").rglob("*")
            if path.is_file()
        )
        < 200_000
    )


def test_warnings_are_deduplicated_across_batches(spark, replay, tmp_path):
    events = ManualStreamSource(spark, tmp_path, "ship_events")
    readings = ManualStreamSource(spark, tmp_path, "weather_readings")
    for hour in (0, 0, 5, 0):
        events.add(ship(hour, "A", at(hour), "exit", track_id=None))
        readings.add(reading(hour, "A", at(hour, 5), wave_height=2.0))
        drain(
            partial(weather.start_departure_warnings, events.stream, readings.stream),
            replay.run,
        )
    assert collect_tuples(
        weather.WARNINGS.read(spark, replay.run), "ship_seq", "weather_seq"
    ) == [(0, 0), (5, 5)]


def test_continuous_run_stops_all_queries_when_one_terminates(spark, tmp_path):
    events = ManualStreamSource(spark, tmp_path, "ship_events")
    run = StreamRun(
        str(tmp_path / "out"), str(tmp_path / "checkpoints"), interval_seconds=0.1
    )
    with supervised(run) as queries:
        queries += [run.append(events.stream, name) for name in ("first", "second")]
        while not queries[0].lastProgress:
            time.sleep(0.05)
        queries[0].stop()
    assert not any(query.isActive for query in queries)
