"""Tests for text log sequence numbers and the jobs that rely on them to process each line once."""

import pytest

from tests.support import at, line_of, reading, ship, table, collect_tuples
from wakeline.jobs.incremental import HourlyTraffic, run_updates
from wakeline.jobs.weather_ingest import update_last_records
from wakeline.operators.events import parse_messages
from wakeline.plans.scratch import session_settings
from wakeline.schemas import WEATHER
from wakeline.sources.cursor import LogCursor
from wakeline.sources.logs import append_log, read_log, stream_log
from wakeline.streaming.runs import StreamRun
from wakeline.streaming.weather import latest_weather_table, start_latest_weather

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2500",
    "spark.sql.files.openCostInBytes": "1",
}


def append(spark, log_dir, lines, segment=None):
    append_log(
        table(spark, "value string", ({"value": line} for line in lines)),
        str(log_dir),
        segment,
    )


def ship_lines(location, count):
    return [line_of(ship(n, location, at())) for n in range(count)]


def test_text_logs_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 9) for n in range(600)]
    for part in range(3):
        (tmp_path / f"{part}.jsonl").write_text(
            "".join(f"{line}\n" for line in lines[200 * part : 200 * (part + 1)])
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert collect_tuples(read_log(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )


def test_sequence_numbers_are_stable_across_appends_retries_and_rotation(
    spark, tmp_path
):
    log_dir = tmp_path / "log"
    append(spark, log_dir, "abc", "tracker")
    initial_rows = collect_tuples(read_log(spark, str(log_dir)))
    append(spark, log_dir, "de")
    append(spark, log_dir, "abc", "tracker")
    all_rows = collect_tuples(read_log(spark, str(log_dir)))
    assert all_rows[:3] == initial_rows and [line for _, line in all_rows] == list(
        "abcde"
    )
    assert (
        collect_tuples(read_log(spark, str(log_dir), after=initial_rows[-1][0]))
        == all_rows[3:]
    )
    (log_dir / "segment=tracker").rename(tmp_path / "rotated")
    assert collect_tuples(read_log(spark, str(log_dir))) == all_rows[3:]


def test_refresh_matches_full_recount_after_named_segment_and_new_log(spark, tmp_path):
    traffic = HourlyTraffic(spark, str(tmp_path / "counts"))
    traffic.create(table(spark, "ship_events", []))
    for log_name, location, count, segment in [
        ("old", "A", 3, "tracker"),
        ("old", "B", 2, None),
        ("new", "C", 1, None),
    ]:
        append(spark, tmp_path / log_name, ship_lines(location, count), segment)
        refreshed = traffic.refresh(read_log(spark, str(tmp_path / log_name)))
    assert collect_tuples(refreshed, "location", "events") == [
        ("A", 3),
        ("B", 2),
        ("C", 1),
    ]


def test_cursor_delivers_each_line_once_and_replays_failed_batch(spark, tmp_path):
    log_dir, batches = tmp_path / "the log", []
    cursor = LogCursor(spark, str(log_dir), str(tmp_path / "cursor"))

    def collect_batch(batch_df):
        batches.append(collect_tuples(batch_df))

    append(spark, log_dir, "ab", "tracker")
    with pytest.raises(ZeroDivisionError):
        cursor.consume(lambda batch_df: 1 / 0, start=10)
    append(spark, log_dir, "abc", "tracker")
    for text in ("d\n", "d\ne\n", "begun anew\n"):
        (log_dir / "other.jsonl").write_text(text)
        cursor.consume(collect_batch)
    cursor.consume(collect_batch)
    assert batches == [
        [(11, "a"), (12, "b")],
        [(13, "c"), (14, "d")],
        [(15, "e")],
        [(16, "begun anew")],
    ]


def test_updates_from_rotated_file_do_not_overwrite_archived_events(spark, tmp_path):
    events = table(spark, "ship_events", [ship(1, "A", at()), ship(2, "A", at())])
    archives = events, table(spark, "weather_readings", [])
    (tmp_path / "weather").mkdir()
    for location, count in (("B", 3), ("C", 1)):
        (tmp_path / "ships.jsonl").write_text("\n".join(ship_lines(location, count)))
        run_updates(
            *archives,
            f"{tmp_path}/ships.jsonl",
            f"{tmp_path}/weather",
            f"{tmp_path}/out",
        )
    archive, traffic = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("ship_archive", "hourly_traffic")
    )
    assert collect_tuples(archive, "seq", "location") == list(enumerate("AABBBC", 1))
    assert collect_tuples(traffic, "location", "events") == [
        ("A", 2),
        ("B", 3),
        ("C", 1),
    ]


def test_streamed_sequence_numbers_increase_across_splits_and_arrow_batches(
    spark, tmp_path
):
    lines = [f"line {n}" for n in range(3000)]
    run = StreamRun(f"{tmp_path}/out", f"{tmp_path}/state", drain=True)
    append(spark, tmp_path / "log", lines[:2000], "z")
    append(spark, tmp_path / "log", lines[2000:], "a")
    with session_settings(
        spark,
        SMALL_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"},
    ):
        run.append(stream_log(spark, f"{tmp_path}/log"), "lines").awaitTermination()
    assert (
        list(
            dict(
                collect_tuples(spark.read.parquet(run.table("lines")), "seq", "value")
            ).values()
        )
        == lines
    )


def test_latest_weather_uses_last_revision_within_streamed_file(spark, tmp_path):
    (tmp_path / "log").mkdir()
    lines = [
        line_of(reading(1, location, at(), wave_height=wave))
        for location, wave in zip("AABB", (0.2, 2.0, 2.0, 0.2))
    ]
    (tmp_path / "log" / "0.jsonl").write_text("\n".join(lines))
    run = StreamRun(f"{tmp_path}/out", f"{tmp_path}/state", drain=True)
    start_latest_weather(
        parse_messages(stream_log(spark, f"{tmp_path}/log"), WEATHER), run
    ).awaitTermination()
    assert collect_tuples(
        latest_weather_table(spark, run).read(), "location", "rule_suitable"
    ) == [("A", 0), ("B", 1)]


def test_update_last_records_does_not_reread_processed_segments(spark, tmp_path):
    log_dir = tmp_path / "log"
    output_dir = str(tmp_path / "last")
    append(spark, log_dir, [line_of(reading(1, location, at())) for location in "AB"])
    update_last_records(spark, str(log_dir), output_dir)
    for part_file in log_dir.rglob("part-*"):
        # Corrupt the file so that any attempt to reread it fails checksum validation.
        part_file.write_bytes(part_file.read_bytes().replace(b"0.2", b"9.9"))
    append(spark, log_dir, [line_of(reading(2, "B", at(1), wave_height=0.5))])
    last_records = update_last_records(spark, str(log_dir), output_dir)
    assert collect_tuples(last_records, "location", "wave_height") == [
        ("A", "0.2"),
        ("B", "0.5"),
    ]
