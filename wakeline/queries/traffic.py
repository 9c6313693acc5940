"""Queries over the ship archive."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import events, history, traffic
from wakeline.operators.weather import with_hourly_weather
from wakeline.plans.scratch import new_scratch_path
from wakeline.sources.tables import load, load_tables, replace_table


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enter, exit and total ship events per hour and location."""
    return traffic.hourly_traffic(load(spark, data_dir, "ship_events"))


def occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's net boat count from the gate counters."""
    return traffic.occupancy(load(spark, data_dir, "ship_events"))


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals for each hour and location with at least one crossing."""
    return traffic.hourly_departures(load(spark, data_dir, "ship_events"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by location and day, with subtotals and a grand total."""
    return traffic.traffic_rollup(load(spark, data_dir, "ship_events"))


def local_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each harbor's weekly traffic profile in its local time zone."""
    return traffic.local_traffic_profile(
        *load_tables(spark, data_dir, "ship_events", "harbors")
    )


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours per location, enriched with weather."""
    weather_columns = ["wave_height", "wind_speed_10m", "weather_code"]
    top_hours = traffic.busiest_hours(load(spark, data_dir, "ship_events"))
    enriched_hours = with_hourly_weather(
        top_hours, load(spark, data_dir, "weather_readings"), weather_columns
    )
    return enriched_hours.select(
        "location", "place", "hour", "enters", "exits", "crossings", *weather_columns
    )


def rolling_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly time series with trailing 24-hour totals."""
    return traffic.rolling_traffic(load(spark, data_dir, "ship_events"))


def traffic_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with traffic well above the baseline for their location and time of day."""
    return traffic.traffic_surges(load(spark, data_dir, "ship_events"))


def distinct_tracks_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track counts at four aggregation levels from stored daily sketches."""
    sketches = traffic.daily_track_sketches(load(spark, data_dir, "ship_events"))
    return traffic.estimate_distinct_tracks(
        replace_table(sketches, new_scratch_path(spark, "track-sketches"))
    )


def dedup_ship_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the archive with one row per event."""
    deduplicated_events = events.deduplicate_events(
        load(spark, data_dir, "ship_events")
    )
    return replace_table(
        deduplicated_events, new_scratch_path(spark, "compacted-ships")
    )


def running_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute running counters and occupancy from events so that gate restarts do not affect them."""
    return history.running_occupancy(
        history.deduplicate_crossings(load(spark, data_dir, "ship_events"))
    )


def counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy and missing events for each interval between gate restarts."""
    return history.counter_runs(load(spark, data_dir, "ship_events"))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entries with the same track's exit and compute the dwell time."""
    return history.round_trips(load(spark, data_dir, "ship_events"))


def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's events into periods of continuous activity."""
    return history.traffic_bursts(load(spark, data_dir, "ship_events"))
