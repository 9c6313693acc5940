"""Queries over the weather archive, including joins with the ship archive."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import weather
from wakeline.sources.tables import load, load_tables


def weather_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each hour and location."""
    return weather.weather_by_hour(load(spark, data_dir, "weather_readings"))


def ship_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ship event to the latest weather reading in the same clock hour."""
    return weather.ship_weather(
        *load_tables(spark, data_dir, "ship_events", "weather_readings")
    )


def ship_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ship event to the latest weather reading as of its event time."""
    return weather.ship_weather_asof(
        *load_tables(spark, data_dir, "ship_events", "weather_readings")
    )


def daily_harbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and weather for each location and day."""
    return weather.daily_harbor_report(
        *load_tables(spark, data_dir, "weather_readings", "ship_events")
    )


def weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the weather feed and count the ship events in each."""
    return weather.weather_outages(
        *load_tables(spark, data_dir, "weather_readings", "ship_events")
    )


def weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave, wind and visibility quantiles per location."""
    return weather.weather_quantiles(load(spark, data_dir, "weather_readings"))
