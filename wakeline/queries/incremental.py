"""Queries that build a table from the archives and then update it incrementally from the logs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.incremental import (
    EnrichedEvents,
    HourlyTraffic,
    HourlyWeather,
    ShipArchive,
    preview_merged_events,
)
from wakeline.plans.scratch import new_scratch_path
from wakeline.schemas import SHIPS, WEATHER
from wakeline.sources.logs import load_log
from wakeline.sources.tables import load


def merge_ship_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new log into the ship archive by log position and return the updated archive."""
    archive = ShipArchive(spark, new_scratch_path(spark, "ship-archive"))
    archive.create(load(spark, data_dir, "ship_events"))
    archive.merge(load_log(spark, data_dir, SHIPS))
    return archive.read()


def upsert_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weather log in daily batches and return the latest reading for each hour."""
    hourly_weather = HourlyWeather(spark, new_scratch_path(spark, "hourly-weather"))
    hourly_weather.create(load(spark, data_dir, "weather_readings"))
    hourly_weather.upsert_daily(load_log(spark, data_dir, WEATHER))
    return hourly_weather.read()


def refresh_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic counts, refreshed with the log records that are not yet in the archive."""
    hourly_traffic = HourlyTraffic(spark, new_scratch_path(spark, "hourly-traffic"))
    hourly_traffic.create(load(spark, data_dir, "ship_events"))
    return hourly_traffic.refresh(load_log(spark, data_dir, SHIPS))


def backfill_ship_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill enriched ship events with late-arriving weather readings and return the updated events."""
    readings = load(spark, data_dir, "weather_readings")
    enriched = EnrichedEvents(spark, new_scratch_path(spark, "enriched-events"))
    enriched.create(
        preview_merged_events(
            load(spark, data_dir, "ship_events"), load_log(spark, data_dir, SHIPS)
        ),
        readings,
    )
    enriched.backfill(load_log(spark, data_dir, WEATHER), readings)
    return enriched.read()
