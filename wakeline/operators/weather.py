"""Aggregate weather readings, build weather reports and enrich ship events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from wakeline.functions.columns import all_not_null, floor_div, nan_to_null, sums
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    period_number,
    utc_day,
    utc_hour,
)
from wakeline.operators.events import filter_with_time_and_location
from wakeline.operators.traffic import HOUR_KEY, crossings, direction_counts
from wakeline.plans.joins import last_per_key, skew_safe_lookup_join
from wakeline.schemas import (
    CONDITION_COLUMNS,
    CONDITIONS_DDL,
    CROSSING_COLUMNS,
    CROSSING_DDL,
    WEATHER,
    to_ddl,
)

# Order readings by timestamp, breaking ties by log position.
RECENCY_ORDER = ["ts", "seq"]

# Weather columns of an enriched ship event, ordered to match the stored table's schema.
EVENT_WEATHER = (
    "wave_height",
    "temperature_2m",
    "wind_speed_10m",
    "wind_gusts_10m",
    "visibility",
    "weather_code",
    "day_or_night",
    "precipitation",
)
HOURLY_WEATHER_DDL = (
    f"hour timestamp, location string, seq bigint, ts timestamp, {CONDITIONS_DDL}"
)
SHIP_WEATHER_DDL = f"ts timestamp, location string, {CROSSING_DDL}, {to_ddl({name: WEATHER.fields[name] for name in EVENT_WEATHER})}"

QUANTILE_MEASURES = ("wave_height", "wind_speed_10m", "wind_gusts_10m", "visibility")


def weather_by_hour(
    readings: DataFrame, columns: Sequence[str] = CONDITION_COLUMNS
) -> DataFrame:
    """Return the latest reading per UTC hour and location, without filling its nulls from earlier readings.

    If there is no `seq` column, timestamp ties are broken by the values of `columns`.
    """
    order_cols = RECENCY_ORDER
    if "seq" not in readings.columns:
        readings = readings.withColumn("seq", lit(None).cast("long"))
        order_cols = ["ts", *columns]
    return last_per_key(
        readings.select(utc_hour().alias("hour"), "location", "seq", "ts", *columns),
        HOUR_KEY,
        order_cols,
    )


def latest_weather(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each location."""
    return last_per_key(
        filter_with_time_and_location(readings).select(
            "location", "seq", "ts", *CONDITION_COLUMNS
        ),
        ["location"],
        RECENCY_ORDER,
    )


def with_hourly_weather(
    df: DataFrame, readings: DataFrame, columns: Sequence[str] = EVENT_WEATHER
) -> DataFrame:
    """Add `weather_seq`, `weather_ts` and `columns` from the latest reading for each row's `hour` and `location`."""
    hourly = weather_by_hour(
        filter_with_time_and_location(readings), columns
    ).withColumnsRenamed({"seq": "weather_seq", "ts": "weather_ts"})
    return skew_safe_lookup_join(df, hourly, HOUR_KEY)


def ship_weather(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each ship event with the latest reading for its UTC hour and location, even if taken after the event."""
    event_cols = ["ts", "location", *CROSSING_COLUMNS]
    return with_hourly_weather(
        events.select(*event_cols, utc_hour().alias("hour")), readings
    ).select(*event_cols, *EVENT_WEATHER)


def ship_weather_asof(
    events: DataFrame,
    readings: DataFrame,
    max_age: timedelta = HOUR,
    slice_length: timedelta = 3 * HOUR,
) -> DataFrame:
    """As-of join each logged event to the latest reading at or before it that is at most `max_age` old.

    Events and readings are unioned and the latest reading is forward-filled, which avoids a range join. The window
    is partitioned into slices of `slice_length`, and each reading is replicated to every slice where it is still fresh.
    """
    event_cols = ["seq", "ts", "location", "event"]
    current_slice = period_number(slice_length)
    last_fresh_slice = period_number(slice_length, shift=max_age)
    # Events with a null location or timestamp never match. Salt them by `seq` to avoid skew.
    event_slice = when(all_not_null("location", "ts"), current_slice).otherwise(
        col("seq")
    )
    sliced_events = (
        events.select(*event_cols).distinct().withColumn("slice", event_slice)
    )

    deduplicated = last_per_key(
        filter_with_time_and_location(readings).select(
            *RECENCY_ORDER, "location", *EVENT_WEATHER
        ),
        ["ts", "location"],
        ["seq"],
    )
    reading = struct(
        col("seq").alias("weather_seq"), col("ts").alias("weather_ts"), *EVENT_WEATHER
    )
    sliced_readings = deduplicated.select(
        "ts",
        "location",
        reading.alias("reading"),
        explode(sequence(current_slice, last_fresh_slice)).alias("slice"),
    )

    readings_first_window = Window.partitionBy("slice", "location").orderBy(
        "ts", asc_nulls_first("seq")
    )
    fill_window = readings_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_events.unionByName(sliced_readings, allowMissingColumns=True)
        .withColumn("newest", last("reading", ignorenulls=True).over(fill_window))
        .filter("seq IS NOT NULL")
        .withColumn(
            "weather",
            when(
                micros_between("newest.weather_ts", "ts") <= micros(max_age),
                col("newest"),
            ),
        )
        .select(*event_cols, "weather.*")
    )


def daily_harbor_report(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize traffic, temperature range, waves, gusts and the most common weather code per location and UTC day."""
    measures = (
        nan_to_null(name).alias(name)
        for name in ("temperature_2m", "wave_height", "wind_gusts_10m")
    )
    valid_readings = filter_with_time_and_location(readings).select(
        "ts", "location", "seq", "weather_code", *measures
    )
    stats_by_code = (
        last_per_key(valid_readings, ["ts", "location"], ["seq"])
        .groupBy("location", utc_day().alias("day"), "weather_code")
        .agg(
            count("*").alias("readings"),
            F.min("temperature_2m").alias("min_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
            F.sum("wave_height").alias("wave_sum"),
            count("wave_height").alias("waves"),
            F.max("wave_height").alias("max_wave"),
            F.max("wind_gusts_10m").alias("max_gust"),
        )
    )
    traffic = (
        crossings(events)
        .groupBy("location", utc_day().alias("day"))
        .agg(*direction_counts())
    )
    frequency = when(isnotnull("weather_code"), struct("readings", "weather_code"))
    return (
        stats_by_code.unionByName(traffic, allowMissingColumns=True)
        .groupBy("location", "day")
        .agg(
            *sums("enters", "exits", "readings"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            try_divide(F.sum("wave_sum"), F.sum("waves")).alias("mean_wave"),
            F.max("max_wave").alias("max_wave"),
            F.max("max_gust").alias("max_gust"),
            max_by("weather_code", frequency).alias("main_code"),
        )
    )


def weather_outages(
    readings: DataFrame, events: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than `max_gap` in each location's readings and count the ship events within them.

    An outage cannot fit inside a time bucket of length `max_gap`, so only each bucket's first and last timestamps
    need sorting. Events are joined to outages on location and day, and there is at most one outage per bucket.
    """
    gap = micros_between("last_before", "first_after")
    outage_key = ["location", "last_before", "first_after"]
    outages = (
        filter_with_time_and_location(readings)
        .groupBy("location", period_number(max_gap).alias("slot"))
        .agg(F.min("ts").alias("first_after"), F.max("ts").alias("last_ts"))
        .withColumn(
            "last_before",
            lag("last_ts").over(Window.partitionBy("location").orderBy("slot")),
        )
        .filter(gap > micros(max_gap))
        .select(*outage_key)
    )
    outage_days = outages.withColumn(
        "day", explode(sequence(utc_day("last_before"), utc_day("first_after")))
    )
    outage_events = (
        filter_with_time_and_location(events)
        .select("location", "ts", utc_day().alias("day"))
        .join(outage_days, ["location", "day"])
        .filter("ts > last_before AND ts < first_after")
        .select(*outage_key, "ts")
    )
    return (
        outages.unionByName(outage_events, allowMissingColumns=True)
        .groupBy(*outage_key, floor_div(gap, micros(MINUTE)).alias("minutes"))
        .agg(count("ts").alias("events"))
    )


def weather_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate percentiles per location and measure, with relative rank error of at most `1 / accuracy`."""
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(nan_to_null(name)).alias("n"),
            percentile_approx(
                nan_to_null(name), [0.05, 0.5, 0.95, 0.99], accuracy
            ).alias("q"),
        )
        for name in QUANTILE_MEASURES
    )
    return (
        readings.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(array(*summaries).alias("summaries"))
        .select("location", inline("summaries"))
        .filter("n > 0")
        .selectExpr(
            "location",
            "measure",
            "n",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
            "q[3] AS p99",
        )
    )
