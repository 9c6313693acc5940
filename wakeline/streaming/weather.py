"""Streaming weather queries: current conditions, hourly suitability, alerts, warnings and model scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.columns import location_bucket, sums
from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.functions.times import MINUTE, micros, utc_day, utc_hour
from wakeline.ml.tree import SuitabilityTree
from wakeline.operators.alerts import (
    VERDICT_DDL,
    WARNING_HORIZON,
    build_alerts,
    departure_warnings,
    get_latest_verdicts,
    find_state_starts,
    get_verdicts,
)
from wakeline.operators.events import filter_with_time_and_location
from wakeline.operators.suitability import label_readings
from wakeline.operators.traffic import HOUR_KEY, crossings
from wakeline.operators.weather import RECENCY_ORDER, latest_weather
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.joins import last_per_key
from wakeline.plans.scratch import materialize
from wakeline.schemas import CONDITION_COLUMNS, CONDITIONS_DDL
from wakeline.sources.partitioned import MergeOnReadTable, PartitionedTable
from wakeline.streaming.runs import StreamRun
from wakeline.streaming.tables import MicroBatchState, StreamTable

ALERTS = StreamTable("suitability_alerts", f"{VERDICT_DDL}, previous_since timestamp")
WARNINGS = StreamTable(
    "departure_warnings",
    "ship_seq bigint, weather_seq bigint, location string, track_id int, exit_ts timestamp, weather_ts timestamp",
)
SCORES = StreamTable(
    "scored_weather",
    f"{VERDICT_DDL}, predicted_suitable bigint, suitability_prob double",
)

# State schema for the ship events and readings that may still be part of a warning.
_RECENT_ROWS_DDL = f"is_event boolean, seq bigint, location string, ts timestamp, event string, track_id int, {CONDITIONS_DDL}"


def latest_weather_table(spark: SparkSession, run: StreamRun) -> PartitionedTable:
    """Return the table of current conditions, with one row per location."""
    schema = f"location string, seq bigint, ts timestamp, {CONDITIONS_DDL}, rule_suitable bigint"
    return PartitionedTable(
        spark, run.table("latest_weather"), schema, "bucket int", location_bucket()
    )


def start_latest_weather(
    readings: DataFrame, run: StreamRun, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> StreamingQuery:
    """Upsert each location's latest reading into `latest_weather_table`; late data never overwrites a newer reading."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        latest_weather_table(batch_df.sparkSession, run).update(
            latest_weather(batch_df).withColumn("rule_suitable", limits.label()),
            lambda existing, updates: last_per_key(
                existing.unionByName(updates), ["location"], RECENCY_ORDER
            ),
        )

    return run.for_each_batch(readings, "latest_weather", upsert)


def _merge_hourly_rows(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("weather_ts", "weather_seq", "rule_suitable")).alias(
        "reading"
    )
    aggregated = rows.groupBy(*HOUR_KEY).agg(
        latest_reading, *sums("departures", "arrivals")
    )
    return aggregated.select(*HOUR_KEY, "reading.*", "departures", "arrivals")


def hourly_suitability_table(spark: SparkSession, run: StreamRun) -> MergeOnReadTable:
    """Return the table of suitability labels and traffic counts per hour and location."""
    schema = (
        "hour timestamp, location string, weather_ts timestamp, weather_seq bigint, rule_suitable bigint, "
        "departures bigint, arrivals bigint"
    )
    base_table = PartitionedTable(
        spark, run.table("hourly_suitability"), schema, "day date", utc_day("hour")
    )
    return MergeOnReadTable(base_table, _merge_hourly_rows)


def start_hourly_suitability(
    events: DataFrame,
    readings: DataFrame,
    run: StreamRun,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Keep each hour's label and traffic in `hourly_suitability_table`, revising it when either stream is late.

    The table is the only state, so old hours cost no memory and can still be revised.
    """
    traffic = crossings(events).selectExpr(
        "ts",
        "location",
        "bigint(event = 'exit') AS departures",
        "bigint(event = 'enter') AS arrivals",
    )
    weather = label_readings(
        filter_with_time_and_location(readings), limits
    ).selectExpr(
        "ts", "location", "ts AS weather_ts", "seq AS weather_seq", "rule_suitable"
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        updates = _merge_hourly_rows(batch_df.withColumn("hour", utc_hour()))
        hourly_suitability_table(batch_df.sparkSession, run).add(updates, batch_id)

    return run.for_each_batch(
        traffic.unionByName(weather, allowMissingColumns=True),
        "hourly_suitability",
        upsert,
    )


def start_alerts(
    readings: DataFrame, run: StreamRun, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> StreamingQuery:
    """Append a row to `ALERTS` whenever a location's label changes; `readings` must arrive in log order.

    Two readings per location are saved as state and unioned with the next micro-batch: the one where the current
    label took effect, and the latest.
    """
    state = MicroBatchState(f"{run.checkpoint(ALERTS.name)}/verdicts", VERDICT_DDL)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        verdicts = batch_df.unionByName(state.before(spark, batch_id))
        state_starts = materialize(find_state_starts(verdicts))
        current_states = last_per_key(state_starts.drop("slice"), ["location"], ["ts"])
        run_concurrently(
            spark,
            lambda: ALERTS.append_batch(build_alerts(state_starts), batch_id, run),
            lambda: state.save(
                get_latest_verdicts(verdicts).unionByName(current_states), batch_id
            ),
        )

    return run.for_each_batch(get_verdicts(readings, limits), ALERTS.name, write_alerts)


def _is_within_watermark(rows: DataFrame, delay: timedelta) -> Column:
    """Return a predicate for `ts` being after the watermark: the slower stream's latest timestamp minus `delay`.

    The predicate is always true until `rows` contains data from both streams.
    """
    max_timestamps = [
        ts for _, ts in rows.groupBy("is_event").agg(F.max(unix_micros("ts"))).collect()
    ]
    return (
        unix_micros("ts") > min(max_timestamps) - micros(delay)
        if len(max_timestamps) == 2
        else lit(True)
    )


def start_departure_warnings(
    events: DataFrame,
    readings: DataFrame,
    run: StreamRun,
    limits: SmallCraftLimits = DEFAULT_LIMITS,
    max_disorder: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append `departure_warnings` to a table, joining two streams that each arrive in event-time order.

    A row may be late by less than `max_disorder` within its own stream. The lag between the streams can be unbounded,
    because rows are evicted from state only after both streams have advanced past them.

    Each micro-batch uses a batch join, and state retains only the rows needed to match or deduplicate later batches.
    A stream-stream join would store every row of the batch, however many days it spans.
    """
    state = MicroBatchState(f"{run.checkpoint(WARNINGS.name)}/recent", _RECENT_ROWS_DDL)
    delay = max_disorder + WARNING_HORIZON

    def find_warnings(rows: DataFrame) -> DataFrame:
        return departure_warnings(
            rows.filter("is_event"), rows.filter("NOT is_event"), limits
        )

    def write_warnings(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        buffered = state.before(spark, batch_id)
        combined = batch_df.filter(_is_within_watermark(buffered, delay)).unionByName(
            buffered, allowMissingColumns=True
        )
        is_duplicate = expr(
            " AND ".join(f"found.{name} <=> sent.{name}" for name in WARNINGS.columns)
        )
        new_warnings = (
            find_warnings(combined)
            .alias("found")
            .join(find_warnings(buffered).alias("sent"), is_duplicate, "anti")
        )
        run_concurrently(
            spark,
            lambda: WARNINGS.append_batch(new_warnings, batch_id, run),
            lambda: state.save(
                combined.filter(_is_within_watermark(combined, delay)), batch_id
            ),
        )

    condition_cols = [name for name in CONDITION_COLUMNS if name in readings.columns]
    traffic = filter_with_time_and_location(events).selectExpr(
        "true AS is_event", "seq", "location", "ts", "event", "track_id"
    )
    weather = filter_with_time_and_location(readings).selectExpr(
        "false AS is_event", "seq", "location", "ts", *condition_cols
    )
    return run.for_each_batch(
        traffic.unionByName(weather, allowMissingColumns=True),
        WARNINGS.name,
        write_warnings,
    )


def start_scoring(
    readings: DataFrame, model_path: str, run: StreamRun
) -> StreamingQuery:
    """Score readings that have a timestamp and location using a saved decision tree, and append them to `SCORES`."""
    model = SuitabilityTree.load(readings.sparkSession, model_path)
    return SCORES.append_stream(
        model.score(
            label_readings(filter_with_time_and_location(readings), model.limits)
        ),
        run,
    )
