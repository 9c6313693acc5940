"""Queries on rule-based hourly weather suitability for small craft and its relationship to departures."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import suitability
from wakeline.sources.tables import load, load_tables


def _load_observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return suitability.observed_hours(
        *load_tables(spark, data_dir, "weather_readings", "ship_events")
    )


def weather_hourly_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hour and location using the suitability rule."""
    return suitability.label_hours(load(spark, data_dir, "weather_readings"))


def hourly_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add departure and arrival counts to each labeled hour."""
    labeled_hours = weather_hourly_labeled(spark, data_dir).drop("is_day")
    return suitability.with_traffic(labeled_hours, load(spark, data_dir, "ship_events"))


def departures_in_suitable_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures during suitable hours, enriched with that hour's weather."""
    labeled_hours = weather_hourly_labeled(spark, data_dir)
    return suitability.suitable_departures(
        load(spark, data_dir, "ship_events"), labeled_hours, add_weather=True
    )


def suitability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the share of suitable hours and their effect on departures per location."""
    return suitability.suitability_summary(_load_observed_hours(spark, data_dir))


def unsuitable_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather conditions that cause unsuitable hours at each location."""
    return suitability.unsuitable_causes(_load_observed_hours(spark, data_dir))


def suitable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive suitable hours with their boat traffic."""
    return suitability.suitable_spells(_load_observed_hours(spark, data_dir))


def suitability_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate suitability under alternative wave and wind thresholds."""
    return suitability.sweep_limits(_load_observed_hours(spark, data_dir))


def weather_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each weather measurement and departures per location."""
    return suitability.weather_traffic_correlation(
        _load_observed_hours(spark, data_dir)
    )
