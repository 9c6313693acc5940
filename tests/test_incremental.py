"""Tests for incremental table updates: idempotency, out-of-order loads and crash recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import at, to_log_messages, reading, ship, table, collect_tuples
from wakeline.jobs.incremental import (
    EnrichedEvents,
    HourlyTraffic,
    HourlyWeather,
    ShipArchive,
)
from wakeline.sources.partitioned import MergeOnReadTable, PartitionedTable


def ship_log(spark, *rows):
    return table(spark, "ship_log", to_log_messages(rows))


def weather_log(spark, *rows):
    return table(spark, "weather_log", to_log_messages(rows))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    events = table(
        spark, "ship_events", [ship(seq, "A", at()) for seq in (1, 1, 11, 12)]
    )
    ShipArchive(spark, str(tmp_path)).create(events, range_length=10)
    unaffected_files = set((tmp_path / "seq_range=0").iterdir())
    archive = ShipArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.merge(
            ship_log(
                spark, ship(11, None, at()), ship(12, "B", at()), ship(25, "B", at())
            )
        )
        expected = [
            (1, "A", "kept"),
            (11, "A", "kept"),
            (12, "B", "replaced"),
            (25, "B", "added"),
        ]
        assert collect_tuples(archive.read(), "seq", "location", "origin") == expected
    assert set((tmp_path / "seq_range=0").iterdir()) == unaffected_files


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_weather_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        weather_log(
            spark,
            reading(10, "A", at(0, 10)),
            reading(11, "A", at(1, 30)),
            reading(12, "A", at(50)),
        ),
        weather_log(
            spark,
            reading(20, "A", at(1, 20)),
            reading(21, "A", at(50), wave_height=None),
        ),
    ]
    hourly = HourlyWeather(spark, str(tmp_path))
    hourly.create(
        table(
            spark,
            "weather_readings",
            [reading(1, "A", at(0, 30)), reading(2, "A", at(1, 30))],
        )
    )
    for batch_index in order:
        hourly.upsert(batches[batch_index])
    expected = [(1, 0.2, "kept"), (11, 0.2, "replaced"), (21, None, "added")]
    assert collect_tuples(hourly.read(), "seq", "wave_height", "origin") == expected


def test_traffic_refresh_does_not_double_count_on_rerun(spark, tmp_path):
    traffic = HourlyTraffic(spark, str(tmp_path))
    traffic.create(table(spark, "ship_events", [ship(1, "A", at()), {"seq": 2}]))
    log = ship_log(spark, ship(2, "A", at()), ship(3, "A", at()), ship(4, None, None))
    assert collect_tuples(
        traffic.refresh(log), "location", "events", "added_events"
    ) == [(None, 2, 1), ("A", 2, 1)]
    assert collect_tuples(
        traffic.refresh(log), "location", "events", "added_events"
    ) == [(None, 2, 0), ("A", 2, 0)]


class InterruptedTable(PartitionedTable):
    """Simulate a crash mid-overwrite, after one partition is truncated but before its new rows are written."""

    def _write(self, df, overwrite_mode):
        df.drop("day").limit(0).write.mode("overwrite").parquet(
            f"{self.path}/day=2026-01-01"
        )
        raise ConnectionError


def test_refresh_recovers_from_interrupted_publish(spark, tmp_path):
    traffic = HourlyTraffic(spark, str(tmp_path))
    traffic.create(
        table(spark, "ship_events", [ship(1, "A", at()), ship(2, "A", at(24))])
    )
    log = ship_log(spark, ship(3, "A", at()), ship(4, "A", at(24)))
    traffic._table = InterruptedTable(**vars(traffic._table))
    with pytest.raises(ConnectionError):
        traffic.refresh(log)
    assert collect_tuples(
        HourlyTraffic(spark, str(tmp_path)).refresh(log), "hour", "events"
    ) == [(at(), 2), (at(24), 2)]


def make_running_total_table(spark, table_dir, table_cls=PartitionedTable):
    base_table = table_cls(
        spark,
        str(table_dir),
        "key int, total bigint",
        "day date",
        expr("date_add(DATE'2026-01-01', key)"),
    )
    return MergeOnReadTable(
        base_table,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        fold_every=3,
    )


def make_increments_df(spark):
    return table(
        spark,
        "key int, total bigint",
        [{"key": 0, "total": 1}, {"key": None, "total": 1}],
    ).coalesce(1)


def test_compaction_keeps_file_count_bounded(spark, tmp_path):
    totals = make_running_total_table(spark, tmp_path)
    file_counts = []
    for batch_id in range(12):
        totals.add(make_increments_df(spark), batch_id)
        totals.add(make_increments_df(spark), batch_id)
        file_counts.append(len(list(tmp_path.rglob("part-*"))))
    assert collect_tuples(totals.read()) == [(None, 12), (0, 12)] and collect_tuples(
        totals.read([None])
    ) == [(None, 12)]
    assert (
        max(file_counts) == file_counts[5] and len(totals.read().inputFiles()) <= 2 + 3
    )
    with pytest.raises(ValueError, match="expects batch 12"):
        totals.add(make_increments_df(spark), 0)


def test_crash_during_compaction_causes_no_data_loss_or_duplicates(spark, tmp_path):
    with pytest.raises(ConnectionError):
        for batch_id in range(4):
            make_running_total_table(spark, tmp_path, InterruptedTable).add(
                make_increments_df(spark), batch_id
            )
    totals = make_running_total_table(spark, tmp_path)
    assert collect_tuples(totals.read()) == [(None, 3), (0, 3)]
    totals.add(make_increments_df(spark), 3)
    assert collect_tuples(totals.read()) == [(None, 4), (0, 4)]
    totals.fold()
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "key", "total") == [
        (None, 4),
        (0, 4),
    ]


def test_weather_backfill_is_idempotent(spark, tmp_path):
    readings = table(
        spark,
        "weather_readings",
        [reading(1, "A", at(0, 30)), reading(2, "A", at(1, 30))],
    )
    enriched = EnrichedEvents(spark, str(tmp_path))
    enriched.create(
        table(spark, "ship_events", [ship(hour, "A", at(hour)) for hour in range(4)]),
        readings,
    )
    late_readings = [
        reading(1, "A", at(3)),
        reading(5, "A", at(0, 10)),
        reading(6, "A", at(1, 30)),
        reading(7, "A", at(2)),
    ]
    for _ in range(2):
        enriched.backfill(weather_log(spark, *late_readings), readings)
        expected = [(0, 1, False), (1, 6, True), (2, 7, True), (3, None, False)]
        assert (
            collect_tuples(enriched.read(), "seq", "weather_seq", "revised") == expected
        )
