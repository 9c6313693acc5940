"""Incrementally update tables from new and late-arriving log records.

Each update rewrites only the affected partitions. Updates are idempotent and can be safely retried after an
interruption.
"""

import json
import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from wakeline.functions.columns import floor_div, sums
from wakeline.functions.times import DAY, micros, period_number, utc_day, utc_hour
from wakeline.operators.events import parse_messages, filter_with_time_and_location
from wakeline.operators.traffic import (
    HOUR_KEY,
    TRAFFIC_DDL,
    add_up_traffic,
    hourly_traffic,
)
from wakeline.operators.weather import (
    EVENT_WEATHER,
    HOURLY_WEATHER_DDL,
    weather_by_hour,
    with_hourly_weather,
)
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.joins import skew_safe_lookup_join
from wakeline.schemas import CONDITIONS_DDL, SHIPS, WEATHER
from wakeline.sources import files
from wakeline.sources.cursor import LogCursor
from wakeline.sources.partitioned import MergeOnReadTable, PartitionedTable

_UNBOUNDED_RANGE_LENGTH = 2**62


def _with_initial_origin(rows: DataFrame) -> DataFrame:
    return rows.withColumn("origin", lit("kept"))


def _origin_after_upsert(stored_origin: Column) -> Column:
    """Return an upserted row's `origin`: `replaced` if its key was in the initial load, otherwise `added`."""
    return when(stored_origin != "added", "replaced").otherwise("added")


def _distinct_archive_rows(events: DataFrame) -> DataFrame:
    return events.select(*SHIPS.archive_columns).distinct()


def _parse_valid_events(messages: DataFrame) -> DataFrame:
    return filter_with_time_and_location(parse_messages(messages, SHIPS)).select(
        *SHIPS.archive_columns
    )


def _upsert_by_position(archived: DataFrame, lines: DataFrame) -> DataFrame:
    values = struct(*lines.drop("seq").columns)
    origin = when(isnull("new"), col("origin")).otherwise(
        _origin_after_upsert(col("origin"))
    )
    return (
        archived.select("seq", values.alias("old"), "origin")
        .join(lines.select("seq", values.alias("new")), "seq", "full")
        .withColumns({"row": coalesce("new", "old"), "origin": origin})
        .select("seq", "row.*", "origin")
    )


def preview_merged_events(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the result of merging `messages` into a `ShipArchive` of `events`, without writing anything."""
    return _upsert_by_position(
        _with_initial_origin(_distinct_archive_rows(events)),
        _parse_valid_events(messages),
    )


def _choose_range_length(
    events: DataFrame, min_rows: int = 500_000, max_ranges: int = 1000
) -> int:
    """Size each partition's offset range to avoid small partitions. An empty archive gets one unbounded range."""
    row_count, min_seq, max_seq = events.agg(
        count("*"), F.min("seq"), F.max("seq")
    ).first()
    if min_seq == max_seq:
        return _UNBOUNDED_RANGE_LENGTH
    return min(
        math.ceil((max_seq - min_seq) / row_count)
        * max(min_rows, row_count // max_ranges),
        _UNBOUNDED_RANGE_LENGTH,
    )


class ShipArchive:
    """Ship events, one row per log offset. Partitioned by offset range, so new logs touch only the last partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._range_length_file = f"{path}/_range_length"

    def _table(self, range_length: int | None = None) -> PartitionedTable:
        length = range_length or int(
            files.read_text(self.spark, self._range_length_file)
        )
        schema = f"{SHIPS.archive_ddl}, origin string"
        return PartitionedTable(
            self.spark,
            self.path,
            schema,
            "seq_range bigint",
            floor_div(col("seq"), length),
        )

    def create(self, events: DataFrame, range_length: int | None = None) -> None:
        """Write events in partitions of `range_length` offsets, derived from event density by default."""
        range_length = range_length or _choose_range_length(events)
        self._table(range_length).create(
            _with_initial_origin(_distinct_archive_rows(events))
        )
        files.write_text(self.spark, self._range_length_file, str(range_length))

    def merge(self, messages: DataFrame) -> None:
        """Upsert messages by log offset, skipping those missing a timestamp or location."""
        self._table().update(_parse_valid_events(messages), _upsert_by_position)

    def read(self) -> DataFrame:
        return self._table().read()


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    """Return the latest reading per hour and location. Duplicates of the initial load leave `origin` as `kept`."""
    latest_row = max_by(
        struct(*rows.drop(*HOUR_KEY).columns), expr("struct(ts, seq, origin = 'kept')")
    )
    hourly = rows.groupBy(*HOUR_KEY).agg(
        latest_row.alias("row"), expr("max(nullif(origin, 'added')) AS earlier")
    )
    origin = when(col("origin") == "kept", "kept").otherwise(
        _origin_after_upsert(col("earlier"))
    )
    return (
        hourly.select(*HOUR_KEY, "row.*", "earlier")
        .withColumn("origin", origin)
        .drop("earlier")
    )


class HourlyWeather:
    """The latest reading per hour and location. Loads may arrive out of order; only `fold` rewrites day partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        base_table = PartitionedTable(
            spark,
            path,
            f"{HOURLY_WEATHER_DDL}, origin string",
            "day date",
            utc_day("hour"),
        )
        self._table = MergeOnReadTable(base_table, _get_latest_readings)

    def create(self, readings: DataFrame) -> None:
        self._table.table.create(
            _with_initial_origin(
                weather_by_hour(filter_with_time_and_location(readings))
            )
        )

    def upsert(self, messages: DataFrame) -> None:
        """Upsert readings by hour and location, replacing a stored reading only with a newer one."""
        self._table.add(
            weather_by_hour(
                filter_with_time_and_location(parse_messages(messages, WEATHER))
            ).withColumn("origin", lit("added"))
        )

    def upsert_daily(self, messages: DataFrame) -> None:
        """Backfill from a log with one upsert per UTC ingestion date."""
        for (day,) in sorted(
            messages.select(period_number(DAY, "logged_at")).distinct().collect()
        ):
            start, end = (
                timestamp_micros(lit(epoch_day * micros(DAY)))
                for epoch_day in (day, day + 1)
            )
            self.upsert(
                messages.filter((col("logged_at") >= start) & (col("logged_at") < end))
            )

    def fold(self) -> None:
        """Compact pending updates into the base table so that external readers can see them."""
        self._table.fold()

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyTraffic:
    """Hourly traffic counts. Each row stores its last processed log offset, so counts and offset update atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TRAFFIC_DDL}, last_seq bigint, added_events bigint"
        self._table = PartitionedTable(spark, path, schema, "day date", utc_day("hour"))

    def create(self, events: DataFrame) -> None:
        self._table.create(
            hourly_traffic(
                events, F.max("seq").alias("last_seq"), expr("0L AS added_events")
            )
        )

    def refresh(self, messages: DataFrame) -> DataFrame:
        """Count messages past the high-water mark. Return the table with this call's counts in `added_events`."""
        self._table.recover()
        high_water_mark = self._table.read().agg(F.max("last_seq")).first()[0]

        def is_new(column: str) -> Column:
            return (
                lit(True) if high_water_mark is None else col(column) > high_water_mark
            )

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.withColumn("added_events", lit(0)).unionByName(updates)
            return add_up_traffic(
                combined, F.max("last_seq").alias("last_seq"), *sums("added_events")
            )

        new_events = parse_messages(messages.filter(is_new("seq")), SHIPS)
        new_counts = hourly_traffic(
            new_events, F.max("seq").alias("last_seq"), count("*").alias("added_events")
        )
        self._table.update(new_counts, merge_counts)
        added_events = when(is_new("last_seq"), col("added_events")).otherwise(0)
        return (
            self._table.read().withColumn("added_events", added_events).drop("last_seq")
        )


class EnrichedEvents:
    """Ship events enriched with their hour's latest reading; `revised` flags rows updated by late-arriving weather."""

    _OWN = ("seq", "ts", "location", "event")
    _WEATHER = ("weather_ts", "weather_seq", *EVENT_WEATHER)

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "seq bigint, ts timestamp, location string, event string, weather_seq bigint, weather_ts timestamp, "
            f"{CONDITIONS_DDL}, revised boolean"
        )
        self._table = PartitionedTable(spark, path, schema, "day date", utc_day())

    def create(self, events: DataFrame, readings: DataFrame) -> None:
        enriched = with_hourly_weather(
            events.select(*self._OWN, utc_hour().alias("hour")), readings
        )
        self._table.create(enriched.drop("hour").withColumn("revised", lit(False)))

    def backfill(self, messages: DataFrame, readings: DataFrame) -> None:
        """Apply late-arriving weather messages, skipping offsets in the `readings` used to create the table."""
        loaded_offsets = (
            readings.filter(col("seq") >= messages.agg(F.min("seq")).scalar())
            .select("seq")
            .distinct()
        )
        late_readings = weather_by_hour(
            filter_with_time_and_location(
                parse_messages(messages.join(loaded_offsets, "seq", "anti"), WEATHER)
            )
        )
        self._table.update(late_readings, self._revise)

    def _revise(self, existing: DataFrame, late_readings: DataFrame) -> DataFrame:
        late_readings = late_readings.withColumnsRenamed(
            {"ts": "weather_ts", "seq": "weather_seq"}
        )
        reading = struct(*self._WEATHER)
        events = existing.select(
            *self._OWN, "revised", reading.alias("old"), utc_hour().alias("hour")
        )
        is_newer = expr(
            "new IS NOT NULL AND (new.weather_ts, new.weather_seq) > (old.weather_ts, old.weather_seq)"
        )
        return (
            skew_safe_lookup_join(
                events, late_readings.select(*HOUR_KEY, reading.alias("new")), HOUR_KEY
            )
            .withColumn("weather", when(is_newer, col("new")).otherwise(col("old")))
            .select(
                *self._OWN, "weather.*", (col("revised") | is_newer).alias("revised")
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *self._OWN, "weather_seq", *EVENT_WEATHER, "revised"
        )


def run_updates(
    events: DataFrame,
    readings: DataFrame,
    ship_log: str,
    weather_log: str,
    output_dir: str,
    overlap: bool = False,
) -> None:
    """Incrementally load both logs into the `ship_archive`, `hourly_weather` and `hourly_traffic` tables.

    The first run initializes the tables from the `events` and `readings` archives, which later runs do not read.
    Offsets for text logs continue from the archives' last offsets. Set `overlap` to start at 1 instead, for logs
    that still begin with the archived records.
    """
    spark = events.sparkSession
    marker_path = f"{output_dir}/_created"
    archive = ShipArchive(spark, f"{output_dir}/ship_archive")
    weather = HourlyWeather(spark, f"{output_dir}/hourly_weather")
    traffic = HourlyTraffic(spark, f"{output_dir}/hourly_traffic")
    if not files.exists(spark, marker_path):
        sources = (archive, events), (weather, readings), (traffic, events)
        run_concurrently(spark, *(partial(table.create, df) for table, df in sources))
        end_offsets = [
            0 if overlap else df.agg(F.max("seq")).first()[0] or 0
            for df in (events, readings)
        ]
        files.write_text(spark, marker_path, json.dumps(end_offsets))

    def ingest_ships(lines: DataFrame) -> None:
        run_concurrently(
            spark, partial(archive.merge, lines), partial(traffic.refresh, lines)
        )

    def ingest_weather(lines: DataFrame) -> None:
        weather.upsert(lines)
        weather.fold()

    ship_offset, weather_offset = json.loads(files.read_text(spark, marker_path))
    run_concurrently(
        spark,
        partial(
            LogCursor(spark, ship_log, f"{output_dir}/_cursors/ships").consume,
            ingest_ships,
            ship_offset,
        ),
        partial(
            LogCursor(spark, weather_log, f"{output_dir}/_cursors/weather").consume,
            ingest_weather,
            weather_offset,
        ),
    )
