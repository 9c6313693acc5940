"""Queries that read, validate, publish and export raw logs and weather service responses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.jobs import batch_analytics, publishing
from wakeline.jobs.publishing import Publisher
from wakeline.jobs.weather_ingest import run_weather_ingest
from wakeline.operators import verification
from wakeline.operators.polls import poll_outcomes
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import new_scratch_path
from wakeline.schemas import SHIPS, WEATHER, Feed
from wakeline.sources.logs import load_log
from wakeline.sources.tables import load, load_tables, table_path
from wakeline.sources.weather_service import RecordedService


def _apply_to_both_logs(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    jobs = (
        partial(job, load_log(spark, data_dir, feed), feed) for feed in (SHIPS, WEATHER)
    )
    ships, weather = run_concurrently(spark, *jobs)
    return ships.unionByName(weather)


def parse_ship_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ship log into typed events, keeping malformed lines as rows of nulls."""
    return batch_analytics.read_events(spark, table_path(data_dir, "ship_log"), SHIPS)


def parse_weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather log into typed readings, keeping malformed lines as rows of nulls."""
    return batch_analytics.read_events(
        spark, table_path(data_dir, "weather_log"), WEATHER
    )


def batch_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five analytics tables from both logs, preview them and return the stored enriched events."""
    log_paths = table_path(data_dir, "ship_log"), table_path(data_dir, "weather_log")
    tables = batch_analytics.run_batch_analytics(
        spark, *log_paths, new_scratch_path(spark, "analytics"), preview=True
    )
    return tables["ship_weather"]


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid lines of both logs and return the invalid ones with their rejection reason."""
    harbors = load(spark, data_dir, "harbors")
    output_dir = new_scratch_path(spark, "validated-logs")
    return _apply_to_both_logs(
        spark,
        data_dir,
        partial(
            batch_analytics.quarantine_bad_lines, harbors=harbors, output_dir=output_dir
        ),
    )


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of both logs and return each with its topic and key."""
    harbors = load(spark, data_dir, "harbors")
    publisher = Publisher.to_folder(new_scratch_path(spark, "published"))

    def publish_feed(messages: DataFrame, feed: Feed) -> DataFrame:
        records = publishing.publish_events(
            messages, feed.name, harbors, publisher
        ).records
        tagged_records = records.withColumn("feed", lit(feed.name))
        return tagged_records.select(
            "feed", "seq", "topic", "message_key", "stream", "timestamp", "value"
        )

    return _apply_to_both_logs(spark, data_dir, publish_feed)


def export_ship_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ship archive as a JSON Lines log and return the lines."""
    return publishing.export_ship_log(
        load(spark, data_dir, "ship_events"), new_scratch_path(spark, "ship-export")
    )


def fetch_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and accepted responses for each recorded poll."""
    responses, harbors = load_tables(spark, data_dir, "weather_responses", "harbors")
    polls = poll_outcomes(RecordedService(responses).ask(harbors), harbors)
    return polls.drop("location", "timezone", "weather_topic")


def weather_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert recorded responses into weather events, then publish, verify and return them."""
    responses, harbors = load_tables(spark, data_dir, "weather_responses", "harbors")
    publisher = Publisher.to_folder(new_scratch_path(spark, "weather-ingest"))
    result = run_weather_ingest(harbors, RecordedService(responses), publisher)
    return result.published.records.select("harbor_id", "polled_at", *WEATHER.fields)


def verify_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each harbor's latest logged weather record is complete."""
    return verification.verify_latest_weather(
        load_log(spark, data_dir, WEATHER), load(spark, data_dir, "harbors")
    )
