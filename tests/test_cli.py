"""End-to-end CLI tests using on-disk inputs and outputs."""

import json

from tests.cameras import box_rows, site_rows, tick_rows
from tests.support import (
    at,
    line_of,
    read_log_lines,
    reading,
    ship,
    collect_tuples,
    write_tables,
)
from wakeline.cli import build_parser, resolve_feed_source, main
from wakeline.jobs.suitability import MODEL_FILE
from wakeline.queries.catalog import QUERIES
from wakeline.schemas import FEEDS


def run(spark, *args, **options):
    return main(
        [
            *map(str, args),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ],
        spark,
    )


def write_log(log_dir, lines):
    log_dir.mkdir()
    (log_dir / "0.jsonl").write_text("\n".join(lines))
    return log_dir


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_query_prints_result_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    run(spark, "query", "occupancy", tables=odd_dir)
    run(spark, "query", "occupancy", tables=odd_dir, output=tmp_path / "out")
    assert "Alder Quay" in capsys.readouterr().out
    assert ("Alder Quay",) in collect_tuples(
        spark.read.parquet(str(tmp_path / "out")), "location"
    )


def test_streaming_output_matches_batch_and_trains_model(spark, tmp_path, capsys):
    ships = write_log(
        tmp_path / "ships", (line_of(ship(n, "Cove", at(n), "exit")) for n in range(12))
    )
    readings = (reading(n, "Cove", at(n), wave_height=n % 2) for n in range(12))
    weather = write_log(tmp_path / "weather", map(line_of, readings))
    streaming_dir = tmp_path / "live"
    dirs = {"output": streaming_dir, "checkpoints": tmp_path / "checkpoints"}
    run(
        spark,
        "streaming-analytics",
        "--drain",
        "--console",
        ships=ships,
        weather=weather,
        **dirs,
    )
    run(
        spark,
        "batch-analytics",
        "--no-preview",
        ship_log=ships,
        weather_log=weather,
        output=tmp_path / "batch",
    )
    streaming_df, batch_df = (
        spark.read.parquet(str(tmp_path / name / "hourly_traffic"))
        for name in ("live", "batch")
    )
    assert collect_tuples(streaming_df, *batch_df.columns) == collect_tuples(batch_df)

    run(spark, "suitability", tables=streaming_dir, max_depth=1)
    assert json.loads(capsys.readouterr().out)["accuracy"] == 1

    dirs["output"] = watch_dir = tmp_path / "watched"
    run(
        spark,
        "weather-watch",
        "--drain",
        ships=ships,
        weather=weather,
        model=streaming_dir / MODEL_FILE,
        **dirs,
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in watch_dir.iterdir()
    }
    assert row_counts == {
        "latest_weather": 1,
        "hourly_suitability": 12,
        "suitability_alerts": 11,
        "scored_weather": 12,
    }


def test_exported_log_can_be_appended_merged_and_validated(spark, tmp_path, capsys):
    tables = write_tables(tmp_path, ship_events=[ship(1, "Cove", at())], **site_rows())
    ships = tmp_path / "ships"
    run(spark, "export", tables=tables, output=ships)
    logs = {
        "ship_log": ships,
        "weather_log": write_log(
            tmp_path / "weather", [line_of(reading(1, "Cove", at()))]
        ),
    }
    for seq, location in enumerate(["Cove", "Nowhere"], 2):
        (ships / f"tail-{seq}.jsonl").write_text(line_of(ship(seq, location, at())))
        run(
            spark,
            "update-tables",
            "--overlap",
            tables=tables,
            output=tmp_path / "out",
            **logs,
        )
    archive, traffic = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("ship_archive", "hourly_traffic")
    )
    assert collect_tuples(archive, "seq", "track_id") == [(1, 1), (2, 2), (3, 3)]
    assert collect_tuples(traffic, "location", "events") == [
        ("Cove", 2),
        ("Nowhere", 1),
    ]

    run(spark, "quarantine", "ships", ships, tables=tables, output=tmp_path / "checked")
    assert "unknown_location" in capsys.readouterr().out


def test_kafka_topics_are_resolved_from_registry(spark, odd_dir):
    def resolve_topics(*options):
        args = [
            "streaming-analytics",
            "--kafka=broker.invalid",
            f"--tables={odd_dir}",
            "--output=",
            "--checkpoints=",
        ]
        return [
            resolve_feed_source(
                spark, build_parser().parse_args([*args, *options]), feed
            )
            for feed in FEEDS.values()
        ]

    assert resolve_topics() == [
        "alder-ships,retired,ship-events",
        "sur-weather,weather-events",
    ]
    assert resolve_topics("--harbor=hb_2") == ["ship-events", "sur-weather"]


def test_weather_ingest_fails_when_harbor_has_no_record(spark, odd_dir, tmp_path):
    assert (
        run(
            spark,
            "weather-ingest",
            "--recorded",
            harbor="hb_4",
            tables=odd_dir,
            output=tmp_path,
        )
        == 1
    )


def test_publishes_records_from_text_file(spark, odd_dir, tmp_path):
    run(
        spark,
        "publish",
        "ships",
        write_log(tmp_path / "new", ['{"event": "exit"}']),
        tables=odd_dir,
        output=tmp_path,
    )
    assert [json.loads(line).keys() for line in read_log_lines(tmp_path / "logs")] == [
        {"event", "timestamp", "stream"}
    ]


def test_live_crossings_read_json_frames(spark, tmp_path):
    boxes = box_rows(["IM-"])
    frames = [
        row | {"boxes": [box for box in boxes if box["tick"] == row["tick"]]}
        for row in tick_rows(range(3))
    ]
    input_dir = write_log(
        tmp_path / "in",
        ["camera restarted", *(json.dumps(frame, default=str) for frame in frames)],
    )
    dirs = {
        "tables": write_tables(tmp_path, **site_rows()),
        "output": tmp_path,
        "checkpoints": tmp_path / "state",
    }
    run(spark, "live-crossings", "--drain", frames=input_dir, **dirs)
    (event,) = map(json.loads, read_log_lines(tmp_path / "logs" / "ships"))
    assert (event["location"], event["event"], event["timestamp"]) == (
        "Cove",
        "exit",
        at(seconds=0.2).isoformat(),
    )
