"""Streaming jobs over the ship and weather feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.functions.columns import sums
from wakeline.functions.times import utc_hour
from wakeline.operators.events import parse_messages
from wakeline.operators.traffic import add_up_traffic
from wakeline.schemas import SHIPS, WEATHER
from wakeline.streaming.runs import StreamRun, supervised
from wakeline.streaming.ships import (
    HOURLY_TRAFFIC,
    OCCUPANCY,
    SHIP_WEATHER,
    start_analytics,
    start_archive,
)
from wakeline.streaming.weather import (
    start_alerts,
    start_hourly_suitability,
    start_latest_weather,
    start_scoring,
)


def run_streaming_analytics(
    ship_messages: DataFrame,
    weather_messages: DataFrame,
    run: StreamRun,
    console: bool = False,
) -> None:
    """Archive both message streams and maintain the `ship_weather`, `hourly_traffic` and `occupancy` tables.

    Ship micro-batches are enriched with the weather received so far, and retained even if there is none. Blocks
    until the input is drained or, in a continuous run, until any query terminates; the others are then stopped.
    """
    ships = parse_messages(ship_messages, SHIPS)
    weather = parse_messages(weather_messages, WEATHER)
    with supervised(run) as queries:
        queries.append(start_archive(weather, WEATHER, run))
        queries.append(start_archive(ships, SHIPS, run))
        queries.append(start_analytics(ships, weather, run))
        if console:
            queries.append(run.show(ships, SHIPS.name))
            queries.append(run.show(weather, WEATHER.name))


def run_weather_watch(
    ship_messages: DataFrame,
    weather_messages: DataFrame,
    run: StreamRun,
    model_path: str | None = None,
) -> None:
    """Keep `latest_weather`, `hourly_suitability` and `suitability_alerts` current.

    With the path of a saved tree, also append every reading's score to `scored_weather`.
    """
    ships = parse_messages(ship_messages, SHIPS)
    weather = parse_messages(weather_messages, WEATHER)
    with supervised(run) as queries:
        queries.append(start_latest_weather(weather, run))
        queries.append(start_hourly_suitability(ships, weather, run))
        queries.append(start_alerts(weather, run))
        if model_path:
            queries.append(start_scoring(weather, model_path, run))


def current_state(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return hourly traffic with each hour's enriched event count and the location's occupancy."""
    enriched_counts = (
        SHIP_WEATHER.read(spark, run)
        .groupBy(utc_hour().alias("hour"), "location")
        .count()
    )
    combined = HOURLY_TRAFFIC.read(spark, run).unionByName(
        enriched_counts, allowMissingColumns=True
    )
    hourly_totals = add_up_traffic(combined, *sums("count")).withColumnRenamed(
        "count", "enriched_rows"
    )
    occupancy = OCCUPANCY.read(spark, run).selectExpr("location AS place", "occupancy")
    return hourly_totals.join(occupancy, expr("location <=> place"), "left").drop(
        "place"
    )
