"""Tests for the batch jobs' output tables, published messages and reports. Service responses are synthetic."""

import json
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from tests.cameras import box_rows, make_site, tick_rows
from tests.support import (
    at,
    collect_dicts,
    run_duckdb,
    harbor,
    line_of,
    read_log_lines,
    to_log_messages,
    reading,
    ship,
    parse_show_output,
    table,
    collect_tuples,
)
from wakeline.jobs.batch_analytics import quarantine_bad_lines, run_batch_analytics
from wakeline.jobs.crossings import (
    run_detection_crossings,
    run_tracker_traffic,
    run_video_crossings,
)
from wakeline.jobs.publishing import (
    Publisher,
    export_ship_log,
    publish_events,
    with_message_keys,
)
from wakeline.jobs.suitability import MODEL_FILE, run_suitability
from wakeline.jobs.weather_ingest import run_weather_ingest
from wakeline.ml.detectors import PixelDetector
from wakeline.ml.tree import SuitabilityTree
from wakeline.operators.polls import poll_outcomes
from wakeline.queries.catalog import QUERIES
from wakeline.schemas import FEEDS, SHIPS, WEATHER
from wakeline.sources.broker import KafkaBroker
from wakeline.sources.weather_service import HttpService, RecordedService

SHIP_ROWS = [
    ship(n, "Cove", at(n, 30), "exit", enter_total=0, exit_total=n + 1)
    for n in range(12)
]
WEATHER_ROWS = [reading(n, "Cove", at(n), wave_height=2.0 * (n % 2)) for n in range(12)]


class FailingBroker:
    def send(self, messages, segment):
        raise ConnectionError("no broker")


@pytest.fixture
def publisher(tmp_path):
    return Publisher.to_folder(str(tmp_path))


@pytest.fixture
def logs(tmp_path):
    for name, rows in {"ships": SHIP_ROWS, "weather": WEATHER_ROWS}.items():
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join([*map(line_of, rows), "restarting", ""])
        )
    return str(tmp_path / "ships.jsonl"), str(tmp_path / "weather.jsonl")


def test_batch_analytics_overwrites_five_tables_and_previews_three(
    spark, logs, tmp_path, capsys
):
    first_run = {
        name: collect_tuples(df)
        for name, df in run_batch_analytics(spark, *logs, str(tmp_path / "out")).items()
    }
    assert capsys.readouterr().out == ""
    run_batch_analytics(spark, *logs, str(tmp_path / "out"), preview=True)
    assert {
        path.name: collect_tuples(spark.read.parquet(str(path)))
        for path in (tmp_path / "out").iterdir()
    } == first_run
    assert first_run.keys() == {
        "ships",
        "weather",
        "hourly_traffic",
        "occupancy",
        "ship_weather",
    }
    assert (
        len(first_run["ship_weather"])
        == sum(row[-1] for row in first_run["hourly_traffic"])
        == 13
    )
    assert first_run["occupancy"] == [(None, None, None, None), ("Cove", 0, 12, -12)]
    assert {"hourly_traffic", "occupancy", "ship_weather"} < set(
        capsys.readouterr().out.splitlines()
    )


def test_preview_shows_first_twenty_rows_in_order(spark, logs, tmp_path, capsys):
    locations = [
        f"Harbor {n:02d} with a name of over twenty letters" for n in range(30)
    ]
    lines = (
        line_of(ship(n, locations[n], at(n), enter_total=n, exit_total=0))
        for n in reversed(range(30))
    )
    (tmp_path / "many.jsonl").write_text("\n".join(lines))
    run_batch_analytics(
        spark,
        str(tmp_path / "many.jsonl"),
        logs[1],
        str(tmp_path / "out"),
        preview=True,
    )
    preview_rows = parse_show_output(capsys.readouterr().out)
    assert len(preview_rows) == 3 * 21
    for header, *rows in (preview_rows[:21], preview_rows[21:42], preview_rows[42:]):
        assert [row[header.index("location")] for row in rows] == locations[:20]


def test_batch_analytics_handles_missing_logs(spark, logs, tmp_path, caplog):
    missing_path = str(tmp_path / "missing")
    output_dir = tmp_path / "out"
    assert run_batch_analytics(spark, missing_path, logs[1], str(output_dir)) == {}
    assert "no ship log" in caplog.text and not output_dir.exists()
    run_batch_analytics(spark, logs[0], missing_path, str(output_dir))
    assert sorted(os.listdir(output_dir)) == ["hourly_traffic", "occupancy", "ships"]


def test_log_is_split_into_valid_and_quarantined_lines(spark, tmp_path):
    messages = table(
        spark,
        "ship_log",
        to_log_messages([ship(1, "Cove", at()), ship(2, "Nowhere", at())]),
    )
    quarantine_bad_lines(messages, SHIPS, make_site(spark).harbors, str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path / "ships")), "seq", "ts") == [
        (1, at())
    ]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_tuples(quarantined, "feed", "seq", "reason") == [
        ("ships", 2, "unknown_location")
    ]


def test_suitability_prefers_enriched_events_and_saves_results(spark, logs, tmp_path):
    output_dir = str(tmp_path / "out")
    run_batch_analytics(spark, *logs, output_dir)
    result = run_suitability(spark, output_dir, max_depth=2)
    assert (
        result.metrics["train_size"],
        result.metrics["test_size"],
        result.metrics["accuracy"],
    ) == (8, 4, 1)
    assert (
        result.metrics["confusion_matrix"] == [[2, 0], [0, 2]]
        and len(result.metrics["rules"]) == 2
    )
    assert result.metrics["feature_importances"]["wave_height"] == 1
    assert len(result.metrics["classification_report"]) == 4
    assert SuitabilityTree.load(spark, f"{output_dir}/{MODEL_FILE}") == result.model
    assert len(spark.read.parquet(f"{output_dir}/hourly_suitability").columns) == 15
    departures = collect_dicts(
        spark.read.parquet(f"{output_dir}/departures_suitable_weather")
    )
    assert [(row["track_id"], row["wave_height"]) for row in departures] == [
        (n, 0) for n in range(0, 12, 2)
    ]


def test_suitability_reports_missing_inputs_and_falls_back_to_unenriched_events(
    spark, tmp_path
):
    readings = table(spark, "weather_readings", WEATHER_ROWS)
    (tmp_path / "ship_weather").mkdir()
    with pytest.raises(FileNotFoundError, match="No weather"):
        run_suitability(spark, str(tmp_path))
    readings.drop("visibility").write.parquet(str(tmp_path / "weather"))
    with pytest.raises(FileNotFoundError, match="No ship events"):
        run_suitability(spark, str(tmp_path))
    table(spark, "ship_events", SHIP_ROWS).write.parquet(str(tmp_path / "ships"))
    with pytest.raises(ValueError, match="visibility"):
        run_suitability(spark, str(tmp_path))
    readings.drop("seq").write.mode("overwrite").parquet(str(tmp_path / "weather"))
    result = run_suitability(
        spark, str(tmp_path), save=False, test_share=Decimal("0.5"), seed=7
    )
    assert len(result.departures.columns) == 5 and result.metrics["test_size"] == 6
    assert sorted(os.listdir(tmp_path)) == ["ship_weather", "ships", "weather"]


def _reference_routing(data_dir, feed):
    harbors = run_duckdb(data_dir, "FROM harbors ORDER BY harbor_id DESC").to_pylist()
    by_name, by_id = (
        {entry[key]: entry for entry in harbors} for key in ("name", "harbor_id")
    )
    for line in run_duckdb(
        data_dir, f"FROM {feed.log_table} WHERE json_valid(value)"
    ).to_pylist():
        if isinstance(record := json.loads(line["value"]), dict):
            timestamp = line["logged_at"].astimezone(at().tzinfo).isoformat()
            record = {"timestamp": timestamp, "stream": feed.name} | record
            topic = (
                by_name.get(record.get("location"), by_id["hb_main"])[feed.topic_column]
                or feed.default_topic
            )
            key = record.get("location") or record["stream"]
            yield (feed.name, line["seq"]), (
                topic,
                key,
                record["stream"],
                record["timestamp"],
                record,
            )


def test_record_defaults_and_routing_match_reference(spark, folder):
    actual = {
        row[:2]: (*row[2:-1], json.loads(row[-1]))
        for row in collect_tuples(QUERIES["publish_events_job"](spark, folder))
    }
    assert actual == {
        key: routed
        for feed in FEEDS.values()
        for key, routed in _reference_routing(folder, feed)
    }


def test_records_are_logged_in_order_and_then_sent(spark, publisher):
    messages = table(spark, "ship_log", to_log_messages(SHIP_ROWS)).repartition(3)
    for _ in range(2):
        publish_events(messages, "ships", make_site(spark).harbors, publisher)
    lines = read_log_lines(publisher.log_of(SHIPS))
    assert lines == [line_of(row) for row in SHIP_ROWS] * 2
    assert collect_tuples(publisher.broker.sent(spark)) == sorted(
        ("cove-ships", b"Cove", line.encode()) for line in lines
    )
    with pytest.raises(ValueError, match="radar"):
        publish_events(messages, "radar", make_site(spark).harbors, publisher)


def test_broker_failure_does_not_lose_log_lines(spark, tmp_path, caplog):
    publisher = Publisher(str(tmp_path), FailingBroker())
    published = publish_events(
        table(spark, "ship_log", to_log_messages(SHIP_ROWS)),
        "ships",
        make_site(spark).harbors,
        publisher,
    )
    assert (
        isinstance(published.broker_error, ConnectionError)
        and "were not sent" in caplog.text
    )
    assert len(read_log_lines(publisher.log_of(SHIPS))) == len(SHIP_ROWS)


def test_message_key_falls_back_to_location_then_stream(spark):
    rows = [
        {"message_key": "own", "location": "Cove"},
        {"message_key": "", "location": "Cove"},
        {"location": ""},
    ]
    records = table(
        spark,
        "message_key string, location string, stream string",
        (r | {"stream": "s"} for r in rows),
    )
    assert collect_tuples(with_message_keys(records), "message_key") == [
        ("Cove",),
        ("own",),
        ("s",),
    ]


def test_kafka_waits_for_all_replicas_and_reads_from_the_latest_offset():
    broker = KafkaBroker("broker.invalid:9092")
    assert [
        broker.write_options()[f"kafka.{name}"]
        for name in ("acks", "retries", "linger.ms")
    ] == ["all", "3", "50"]
    assert (
        broker.read_options(["a", "b"]).items()
        >= {"subscribe": "a,b", "startingOffsets": "latest"}.items()
    )


def test_export_appends_to_existing_log(spark, tmp_path):
    export_ship_log(table(spark, "ship_events", SHIP_ROWS[5::-1] * 2), str(tmp_path))
    export_ship_log(table(spark, "ship_events", SHIP_ROWS[6:]), str(tmp_path))
    assert [json.loads(line)["track_id"] for line in read_log_lines(tmp_path)] == list(
        range(12)
    )


def test_http_service_retries_and_requests_marine_only_after_forecast_succeeds(
    spark, tmp_path
):
    def fake_transport(url, parameters, timeout):
        harbor_index = int(parameters["latitude"])
        with (tmp_path / f"{harbor_index}-{url}").open("a") as call_log:
            is_first_attempt = call_log.tell() == 0
            call_log.write(f"{parameters['timezone']} {timeout}\n")
        if harbor_index == 1 or (harbor_index, url) == (2, "marine"):
            raise TimeoutError
        return (
            (503, "busy")
            if is_first_attempt and harbor_index == 0
            else (200, '{"current": {}}')
        )

    harbors = table(
        spark,
        "harbors",
        (harbor(f"hb_{n}", "Cove", latitude=float(n)) for n in range(3)),
    )
    attempts = HttpService(
        "forecast", "marine", pause_seconds=0, transport=fake_transport
    ).ask(harbors)
    for _ in range(2):
        outcomes = collect_tuples(
            poll_outcomes(attempts, harbors),
            "outcome",
            "forecast_attempts",
            "marine_attempts",
        )
        assert outcomes == [
            ("complete", 2, 2),
            ("forecast_failed", 3, 0),
            ("forecast_only", 1, 3),
        ]
    call_counts = {
        path.name: path.read_text().count("UTC 30\n") for path in tmp_path.iterdir()
    }
    assert call_counts == {
        "0-forecast": 2,
        "0-marine": 2,
        "1-forecast": 3,
        "2-forecast": 1,
        "2-marine": 3,
    }


def test_weather_ingest_publishes_reports_and_verifies(spark, publisher):
    def make_response(harbor_id, endpoint, **current):
        attempt = {
            "harbor_id": harbor_id,
            "polled_at": at(),
            "endpoint": endpoint,
            "attempt": 1,
        }
        return attempt | {"status": 200, "body": json.dumps({"current": current})}

    responses = [
        make_response(
            "hb_1",
            "forecast",
            time="2026-01-01T10:00",
            temperature_2m=9,
            is_day=1,
            weather_code=3.0,
        ),
        make_response("hb_1", "marine", time="2026-01-01T10:15", wave_height=0.5),
        make_response(
            "hb_2",
            "forecast",
            time="2026-01-01T10:00Z",
            temperature_2m=9,
            precipitation=None,
        ),
        make_response("hb_3", "forecast", time=""),
        make_response("hb_gone", "forecast", time="2026-01-01T10:00"),
    ]
    registry = [harbor("hb_1", "Bahía", timezone="Europe/Madrid", weather_topic="own")]
    registry += [harbor("hb_2", "B"), harbor("hb_3", "C")]
    harbors = table(spark, "harbors", registry)
    service = RecordedService(table(spark, "weather_responses", responses))

    result = run_weather_ingest(harbors, service, publisher)
    first, second = read_log_lines(publisher.log_of(WEATHER))
    assert first == (
        '{"stream":"weather","location":"Bahía","timestamp":"2026-01-01T09:15:00+00:00","wave_height":0.5,'
        '"temperature_2m":9.0,"precipitation":0.0,"weather_code":3,"visibility":null,"wind_speed_10m":null,'
        '"day_or_night":"day","wind_gusts_10m":null}'
    )
    assert json.loads(second)["precipitation"] is None
    assert collect_tuples(publisher.broker.sent(spark), "topic", "key") == [
        ("own", "Bahía".encode()),
        ("weather-events", b"B"),
    ]
    assert collect_tuples(result.skipped_polls, "harbor_id", "skipped") == [
        ("hb_3", "no_time"),
        ("hb_gone", "unknown_harbor"),
    ]
    assert collect_tuples(result.unverified_harbors, "harbor_id", "missing") == [
        ("hb_2", "wave_height"),
        ("hb_3", None),
    ]

    assert run_weather_ingest(
        harbors, service, publisher, "hb_1"
    ).unverified_harbors.isEmpty()
    assert read_log_lines(publisher.log_of(WEATHER)) == [first, second, first]
    with pytest.raises(ValueError, match="hb_gone"):
        run_weather_ingest(harbors, service, publisher, "hb_gone")


def _read_reports(spark, publisher):
    reports_dir = Path(publisher.log_dir, "reports")
    return {
        path.name: collect_tuples(spark.read.parquet(str(path)), "camera_id")
        for path in reports_dir.iterdir()
    }


def test_detection_job_publishes_crossings_and_reports_camera_issues(spark, publisher):
    boxes = box_rows(["MM-MIM-"]) + box_rows(["MI"], "stray", first_id=100)
    ticks = table(spark, "ticks", tick_rows(range(7)) + tick_rows(range(2), "stray"))
    run_detection_crossings(
        table(spark, "detections", boxes),
        ticks,
        make_site(spark, ("cam", "stray")),
        publisher,
    )
    first, second = map(json.loads, read_log_lines(publisher.log_of(SHIPS)))
    expected = ship(
        2,
        "Cove",
        at(seconds=0.4),
        zone_from="mouth",
        zone_to="inner",
        enter_total=1,
        exit_total=0,
    )
    assert first == json.loads(line_of(expected))
    assert (second["event"], second["timestamp"]) == (
        "exit",
        at(seconds=0.6).isoformat(),
    )
    assert (
        collect_tuples(publisher.broker.sent(spark), "topic", "key")
        == [("cove-ships", b"Cove")] * 2
    )
    assert _read_reports(spark, publisher) == {
        "calibration_misses": [("cam",)],
        "unplaced_cameras": [("stray",)],
    }


def test_tracker_traffic_job_is_idempotent(spark, publisher, tmp_path):
    boxes = table(spark, "track_boxes", box_rows(["MIM-", "MIII"]))
    ticks = table(spark, "ticks", tick_rows(range(4)))
    for _ in range(2):
        traffic = run_tracker_traffic(
            boxes, ticks, make_site(spark), publisher, str(tmp_path)
        )
        assert (
            collect_tuples(traffic) == [(at(), "Cove", 2, 1, 3)]
            and len(read_log_lines(publisher.log_of(SHIPS))) == 3
        )


def test_video_job_publishes_arrival_and_departure(spark, publisher):
    def make_frame(frame_no):
        image = np.full((100, 400, 3), 40, np.uint8)
        if frame_no not in (9, 10, 11):
            image[20:36, max(125 - 4 * frame_no, 30) :][:, :30] = 220
        if frame_no < 18:
            image[60:76, 45 + 4 * frame_no : 75 + 4 * frame_no] = 220
        camera = {"camera_id": "cam", "width": 400, "height": 100}
        return {
            **camera,
            "frame_no": frame_no,
            "ts": at(seconds=frame_no / 10),
            "data": image.tobytes(),
        }

    frames = table(spark, "frames", map(make_frame, range(40)))
    published = run_video_crossings(
        frames, PixelDetector.fit(frames), make_site(spark), publisher
    )
    # The departing boat is last detected in frame 17; frame 38 is the first frame more than two seconds later.
    assert collect_tuples(published.records, "tick", "event") == [
        (12, "enter"),
        (38, "exit"),
    ]
    assert Counter(
        json.loads(line)["location"] for line in read_log_lines(publisher.log_of(SHIPS))
    ) == {"Cove": 2}
