"""Convert forecast and marine API poll attempts into weather events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wakeline.functions.json_lines import is_empty_object, json_double, with_json_object
from wakeline.functions.times import parse_instant
from wakeline.plans.ordered import earlier
from wakeline.schemas import CONDITION_COLUMNS, WEATHER, to_ddl

POLL_KEY = ["polled_at", "harbor_id"]
ENDPOINTS = ["forecast", "marine"]

_CURRENT_KEYS = ("time", "is_day", *WEATHER.numeric_fields)


def _aggregate_attempts(attempts: DataFrame) -> DataFrame:
    """Count attempts up to and including the first success per poll and endpoint, and keep its response body."""
    attempt_window = Window.partitionBy(*POLL_KEY, "endpoint").orderBy("attempt")
    return (
        with_json_object(
            attempts.repartition(*POLL_KEY), "object", "body", "reason string"
        )
        .withColumn(
            "good_body", expr("if(status < 400 AND object IS NOT NULL, body, NULL)")
        )
        .withColumn("earlier_answers", count("good_body").over(earlier(attempt_window)))
        .filter("earlier_answers = 0")
        .groupBy(*POLL_KEY)
        .pivot("endpoint", ENDPOINTS)
        .agg(count("attempt").alias("attempts"), F.max("good_body").alias("body"))
    )


def poll_outcomes(attempts: DataFrame, harbors: DataFrame) -> DataFrame:
    """Return one row per poll with its `outcome` and each endpoint's attempt count and accepted response body.

    An endpoint is retried until it returns a status below 400 and a JSON object. Marine attempts are counted only
    after a non-empty forecast response, and attempts for unregistered harbors are ignored. The harbor's `location`,
    `timezone` and `weather_topic` are added for downstream steps.
    """
    registry = harbors.selectExpr(
        "harbor_id", "name AS location", "timezone", "weather_topic"
    )
    is_missing = {
        name: isnull(f"{name}_body") | is_empty_object(f"{name}_body")
        for name in ENDPOINTS
    }
    outcome = (
        when(isnull("location"), "unknown_harbor")
        .when(is_missing["forecast"], "forecast_failed")
        .when(is_missing["marine"], "forecast_only")
        .otherwise("complete")
    )
    is_requested = {
        "forecast": isnotnull("location"),
        "marine": isnotnull("location") & ~is_missing["forecast"],
    }
    attempt_cols, body_cols = [], []
    for name, requested in is_requested.items():
        attempt_cols.append(
            when(requested, col(f"{name}_attempts"))
            .otherwise(0)
            .cast("int")
            .alias(f"{name}_attempts")
        )
        body_cols.append(when(requested, col(f"{name}_body")).alias(f"{name}_body"))
    polls = _aggregate_attempts(attempts).join(registry, "harbor_id", "left")
    return polls.select(
        "harbor_id",
        "polled_at",
        outcome.alias("outcome"),
        *attempt_cols,
        *body_cols,
        *registry.columns[1:],
    )


def weather_events(polls: DataFrame) -> DataFrame:
    """Convert each `poll_outcomes` row into a weather event, or record the skip reason in `skipped`.

    Marine values override forecast values per key, including explicit nulls and the time. Times without an offset
    are parsed in the harbor's timezone. A missing precipitation key defaults to 0; an explicit null stays null.
    """
    current_ddl = f"current struct<{to_ddl(dict.fromkeys(_CURRENT_KEYS, 'variant'))}>"
    for endpoint in ENDPOINTS:
        polls = with_json_object(polls, endpoint, f"{endpoint}_body", current_ddl)
    merged = struct(
        *(
            expr(f"coalesce(marine.current.{k}, forecast.current.{k}) AS {k}")
            for k in _CURRENT_KEYS
        )
    )
    numeric_cols = {
        name: json_double(f"current.{name}") for name in _CURRENT_KEYS if name != "time"
    }
    parsed = polls.withColumn("current", merged).withColumns(
        numeric_cols | {"time": expr("string(current.time)")}
    )

    event_cols = {
        "stream": lit(WEATHER.name),
        "ts": parse_instant("time", "timezone"),
        "precipitation": expr("if(current.precipitation IS NULL, 0D, precipitation)"),
        "weather_code": expr(
            "if(weather_code % 1 = 0, try_cast(weather_code AS int), NULL)"
        ),
        "day_or_night": expr("CASE is_day WHEN 1 THEN 'day' WHEN 0 THEN 'night' END"),
        "topic": coalesce("weather_topic", lit(WEATHER.default_topic)),
    }
    is_failed = col("outcome").isin("unknown_harbor", "forecast_failed")
    skip_reason = (
        when(is_failed, col("outcome")).when(isnull("ts"), "no_time").alias("skipped")
    )
    return parsed.withColumns(event_cols).select(
        *POLL_KEY, "stream", "location", "ts", *CONDITION_COLUMNS, "topic", skip_reason
    )
