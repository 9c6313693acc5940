"""Streaming queries over parsed events: archiving, live ship traffic views and crossing deduplication."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.columns import location_bucket
from wakeline.functions.times import MINUTE, micros, micros_between, utc_day
from wakeline.operators.events import (
    ensure_ts,
    parse_messages,
    filter_with_time_and_location,
)
from wakeline.operators.history import CROSSING_KEY
from wakeline.operators.traffic import (
    OCCUPANCY_DDL,
    TRAFFIC_DDL,
    add_up_traffic,
    hourly_traffic,
    occupancy,
)
from wakeline.operators.weather import (
    HOURLY_WEATHER_DDL,
    SHIP_WEATHER_DDL,
    ship_weather,
    weather_by_hour,
)
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import cached
from wakeline.schemas import MESSAGE_DDL, SHIPS, WEATHER, Feed
from wakeline.sources.partitioned import MergeOnReadTable, PartitionedTable
from wakeline.sources.tables import read_if_present, create_local_table
from wakeline.streaming.runs import StreamRun
from wakeline.streaming.tables import StreamTable

MAX_LATENESS = 60 * MINUTE
CROSSINGS = StreamTable(
    "crossings", "location string, ts timestamp, event string, track_id int"
)
REJECTED_LINES = StreamTable("rejected_ship_lines", MESSAGE_DDL)


def start_archive(events: DataFrame, feed: Feed, run: StreamRun) -> StreamingQuery:
    """Append parsed events exactly once to the table named after their feed, partitioned by UTC `day`."""
    return run.append(events.withColumn("day", utc_day()), feed.name, "day")


def _partition_by_harbor(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap an operator keyed by `location` so that it uses the composite key (`harbor_id`, `location`)."""

    def wrapper(*dfs: DataFrame) -> DataFrame:
        result = operator(
            *(df.withColumn("location", struct("harbor_id", "location")) for df in dfs)
        )
        return result.withColumns(
            {name: col(f"location.{name}") for name in ("harbor_id", "location")}
        )

    return wrapper


@dataclass(frozen=True)
class LiveView:
    """An incremental view that merges each batch's partial aggregate (`share`). Late events are never dropped."""

    name: str
    schema: str
    share: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, run: StreamRun) -> MergeOnReadTable:
        """Return the backing table, partitioned by day for hourly views and by location bucket otherwise."""
        by_day = ("day date", utc_day("hour"))
        by_bucket = ("bucket int", location_bucket())
        partitioning = by_day if self.schema.startswith("hour ") else by_bucket
        return MergeOnReadTable(
            PartitionedTable(spark, run.table(self.name), self.schema, *partitioning),
            self.combine,
        )

    def add(self, batch: DataFrame, batch_id: int, run: StreamRun) -> None:
        self.table(batch.sparkSession, run).add(self.share(batch), batch_id)

    def read(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        return self.table(spark, run).read()

    def by_harbor(self) -> "LiveView":
        return LiveView(
            self.name,
            f"{self.schema}, harbor_id string",
            _partition_by_harbor(self.share),
            _partition_by_harbor(self.combine),
        )


HOURLY_TRAFFIC = LiveView("hourly_traffic", TRAFFIC_DDL, hourly_traffic, add_up_traffic)
OCCUPANCY = LiveView("occupancy", OCCUPANCY_DDL, occupancy, occupancy)
HOURLY_WEATHER = LiveView(
    "hourly_weather", HOURLY_WEATHER_DDL, weather_by_hour, weather_by_hour
)
SHIP_WEATHER = StreamTable("ship_weather", SHIP_WEATHER_DDL)


def _collect_distinct_days(events: DataFrame) -> list[date]:
    """Collect the distinct UTC event dates. The result size is bounded by the date range, not the event volume."""
    return [
        day
        for (day,) in filter_with_time_and_location(events)
        .select(utc_day())
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class WeatherView:
    """Ship events enriched with the readings available in `weather_table` at processing time."""

    weather_table: str
    name: str = SHIP_WEATHER.name

    def readings_for(self, batch: DataFrame) -> DataFrame:
        """Load readings for the batch's days, using predicates on `ts` and `day` (if present) that allow pushdown."""
        days = _collect_distinct_days(batch)
        readings = read_if_present(batch.sparkSession, self.weather_table, days)
        if readings is None or not days:
            return create_local_table(batch.sparkSession, [], WEATHER.archive_ddl)
        if "day" in readings.columns:
            readings = readings.filter(col("day").isin(days))
        start_ts = datetime.combine(min(days), time.min, UTC)
        end_ts = datetime.combine(max(days), time.max, UTC)
        return ensure_ts(readings).filter(
            col("ts").between(start_ts, end_ts) & utc_day().isin(days)
        )

    def add(self, batch: DataFrame, batch_id: int, run: StreamRun) -> None:
        SHIP_WEATHER.append_batch(
            ship_weather(batch, self.readings_for(batch)), batch_id, run
        )

    def read(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        return SHIP_WEATHER.read(spark, run)


def start_views(
    events: DataFrame, views: Sequence[LiveView | WeatherView], run: StreamRun
) -> StreamingQuery:
    """Update the views with each batch of ship events, reading and parsing the batch only once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                *(partial(view.add, batch, batch_id, run) for view in views),
            )

    return run.for_each_batch(
        events, "-".join(view.name for view in views), process_batch
    )


@dataclass(frozen=True)
class Analytics:
    """Tables derived from the ship and weather feeds. Enrichment uses hourly weather to avoid listing archive files."""

    traffic: LiveView
    occupancy: LiveView
    weather: LiveView
    enriched: StreamTable
    enrich: Callable[[DataFrame, DataFrame], DataFrame]

    def add(
        self, events: DataFrame, readings: DataFrame, batch_id: int, run: StreamRun
    ) -> None:
        """Process one batch, enriching its events with readings from this and all earlier batches."""
        spark = events.sparkSession

        def write_enriched() -> None:
            self.weather.add(filter_with_time_and_location(readings), batch_id, run)
            hourly_weather = self.weather.table(spark, run).read(
                _collect_distinct_days(events)
            )
            self.enriched.append_batch(
                self.enrich(events, hourly_weather), batch_id, run
            )

        view_updates = (
            partial(view.add, events, batch_id, run)
            for view in (self.traffic, self.occupancy)
        )
        run_concurrently(spark, write_enriched, *view_updates)

    def fold(self, spark: SparkSession, run: StreamRun) -> None:
        """Compact the views so that external readers of their Parquet directories see current data."""
        run_concurrently(
            spark,
            *(
                view.table(spark, run).fold
                for view in (self.traffic, self.occupancy, self.weather)
            ),
        )

    def by_harbor(self) -> "Analytics":
        """Return the same tables computed per harbor, for events and readings that have a `harbor_id`."""
        views = (
            view.by_harbor() for view in (self.traffic, self.occupancy, self.weather)
        )
        enriched = StreamTable(
            self.enriched.name, f"{self.enriched.schema}, harbor_id string"
        )
        return Analytics(*views, enriched, _partition_by_harbor(self.enrich))


ANALYTICS = Analytics(
    HOURLY_TRAFFIC, OCCUPANCY, HOURLY_WEATHER, SHIP_WEATHER, ship_weather
)


def start_analytics(
    events: DataFrame, readings: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Update the `ANALYTICS` tables with each batch of ship events and weather readings."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            ANALYTICS.add(
                batch.filter("is_event"),
                batch.filter("is_event IS NULL"),
                batch_id,
                run,
            )

    combined = events.withColumn("is_event", lit(True)).unionByName(
        readings, allowMissingColumns=True
    )
    return run.for_each_batch(combined, "analytics", process_batch)


def _validate_ship_lines(messages: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Parse ship lines and add an `accepted` flag that depends only on the line, not on batching or processing time."""
    is_crossing = expr("location IS NOT NULL AND event IN ('enter', 'exit')")
    is_on_time = F.abs(micros_between("ts", "logged_at")) <= micros(max_lateness)
    accepted = coalesce(is_crossing & is_on_time, lit(False))
    return parse_messages(messages, SHIPS, keep_value=True).withColumn(
        "accepted", accepted
    )


def start_distinct_crossings(
    messages: DataFrame, run: StreamRun, max_lateness: timedelta = MAX_LATENESS
) -> StreamingQuery:
    """Append deduplicated crossings to `CROSSINGS`. `messages` must arrive in `logged_at` order.

    Only lines logged within `max_lateness` of their event time are accepted. All duplicates of a crossing therefore
    arrive within twice that interval, after which its deduplication state is evicted.
    """
    watermark_delay = f"{micros(2 * max_lateness + MINUTE)} microseconds"
    accepted = (
        _validate_ship_lines(messages, max_lateness)
        .filter("accepted")
        .select(*CROSSING_KEY, "logged_at")
    )
    deduplicated = accepted.withWatermark(
        "logged_at", watermark_delay
    ).dropDuplicatesWithinWatermark(CROSSING_KEY)
    return CROSSINGS.append_stream(deduplicated, run)


def start_rejected_lines(
    messages: DataFrame, run: StreamRun, max_lateness: timedelta = MAX_LATENESS
) -> StreamingQuery:
    """Append the lines that `start_distinct_crossings` rejects to `REJECTED_LINES`."""
    return REJECTED_LINES.append_stream(
        _validate_ship_lines(messages, max_lateness).filter("NOT accepted"), run
    )
