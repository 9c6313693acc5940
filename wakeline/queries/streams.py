"""Queries that replay stored tables through the streaming jobs, restarting them between batches.

Each query returns its job's output table after all rows have been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeline.jobs.crossings import (
    CAMERA_EVENTS,
    Site,
    start_live_crossings,
    start_live_video,
)
from wakeline.jobs.harbor_topics import harbor_states, run_harbor_topics
from wakeline.jobs.publishing import Publisher
from wakeline.jobs.streaming_analytics import current_state, run_streaming_analytics
from wakeline.ml.detectors import bright_patches
from wakeline.operators.events import parse_messages
from wakeline.plans.concurrent import repartition_if_few_splits
from wakeline.plans.scratch import new_scratch_path
from wakeline.queries.ingest import publish_events_job
from wakeline.queries.models import train_and_save
from wakeline.schemas import SHIPS, WEATHER
from wakeline.sources.tables import load, load_tables, table_path
from wakeline.streaming import gate, ships, weather
from wakeline.streaming.replay import Replay
from wakeline.streaming.tables import StreamTable


def _create_replay(
    spark: SparkSession, data_dir: str, *tables: str, order: str = "seq"
) -> tuple[Replay, *tuple[DataFrame, ...]]:
    """Return a new replay followed by one streaming DataFrame per table."""
    replay = Replay(spark, new_scratch_path(spark, "replay"))
    return replay, *(
        replay.stream(df, order) for df in load_tables(spark, data_dir, *tables)
    )


def _replay_frames(
    spark: SparkSession, data_dir: str, boxes: str
) -> tuple[Replay, DataFrame]:
    replay = Replay(spark, new_scratch_path(spark, "replay"))
    ticks = load(spark, data_dir, "ticks")
    return replay, replay.stream(
        gate.build_frame_rows(ticks, load(spark, data_dir, boxes)),
        "tick",
        paced_by=ticks,
    )


def streaming_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming analytics on both logs and return hourly traffic, enriched events and occupancy."""
    replay, ship_messages, weather_messages = _create_replay(
        spark, data_dir, "ship_log", "weather_log"
    )
    for _ in replay.deliveries():
        run_streaming_analytics(
            ship_messages, weather_messages, replay.run, console=True
        )
    return current_state(spark, replay.run)


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each ship and weather message once and return the union of both archives."""
    replay, ship_messages, weather_messages = _create_replay(
        spark, data_dir, "ship_log", "weather_log"
    )
    replay.play(
        partial(ships.start_archive, parse_messages(ship_messages, SHIPS), SHIPS),
        partial(
            ships.start_archive, parse_messages(weather_messages, WEATHER), WEATHER
        ),
    )
    events, readings = (
        StreamTable(feed.name, feed.archive_ddl)
        .read(spark, replay.run)
        .withColumn("feed", lit(feed.name))
        for feed in (SHIPS, WEATHER)
    )
    records = events.unionByName(readings, allowMissingColumns=True)
    return records.select(
        "feed",
        "seq",
        "stream",
        "location",
        "ts",
        "event",
        "track_id",
        "wave_height",
        "weather_code",
    )


def _replay_view(
    spark: SparkSession, data_dir: str, view: ships.LiveView | ships.WeatherView
) -> DataFrame:
    replay, events = _create_replay(spark, data_dir, "ship_events")
    replay.play(partial(ships.start_views, events, [view]))
    return view.read(spark, replay.run)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly traffic incrementally in each micro-batch, including late events."""
    return _replay_view(spark, data_dir, ships.HOURLY_TRAFFIC)


def stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update occupancy incrementally in each micro-batch."""
    return _replay_view(spark, data_dir, ships.OCCUPANCY)


def stream_ship_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming ship events with stored weather readings."""
    return _replay_view(
        spark, data_dir, ships.WeatherView(table_path(data_dir, "weather_readings"))
    )


def stream_dedup_ship_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time crossings from the ship log and write rejected lines to a separate table."""
    replay, messages = _create_replay(spark, data_dir, "ship_log", order="logged_at")
    replay.play(
        partial(ships.start_distinct_crossings, messages),
        partial(ships.start_rejected_lines, messages),
    )
    return ships.CROSSINGS.read(spark, replay.run)


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each location."""
    replay, readings = _create_replay(spark, data_dir, "weather_readings")
    replay.play(partial(weather.start_latest_weather, readings))
    return weather.latest_weather_table(spark, replay.run).read()


def stream_hourly_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly suitability labels and traffic counts as records arrive on either stream."""
    replay, events, readings = _create_replay(
        spark, data_dir, "ship_events", "weather_readings"
    )
    replay.play(partial(weather.start_hourly_suitability, events, readings))
    return (
        weather.hourly_suitability_table(spark, replay.run)
        .read()
        .drop("weather_ts", "batch_id")
    )


def stream_suitability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a location's weather changes between suitable and unsuitable."""
    replay, readings = _create_replay(spark, data_dir, "weather_readings")
    replay.play(partial(weather.start_alerts, readings))
    return weather.ALERTS.read(spark, replay.run)


def stream_departure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boats that departed in the 30 minutes before an unsuitable weather reading."""
    replay, events, readings = _create_replay(
        spark, data_dir, "ship_events", "weather_readings", order="ts"
    )
    replay.play(partial(weather.start_departure_warnings, events, readings))
    return weather.WARNINGS.read(spark, replay.run)


def stream_predict_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a decision tree, then use it to score incoming weather messages."""
    model_path = train_and_save(spark, data_dir)
    replay, messages = _create_replay(spark, data_dir, "weather_log")
    replay.play(
        partial(weather.start_scoring, parse_messages(messages, WEATHER), model_path)
    )
    return weather.SCORES.read(spark, replay.run)


def stream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect enter and exit events in a stream of tracked frames."""
    replay, frames = _replay_frames(spark, data_dir, "track_boxes")
    replay.play(partial(gate.start_gate, frames, load(spark, data_dir, "zones")))
    return gate.GATE_EVENTS.read(spark, replay.run)


def live_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enter and exit events from a stream of raw detections."""
    replay, frames = _replay_frames(spark, data_dir, "detections")
    replay.play(
        partial(
            start_live_crossings,
            frames,
            Site.load(spark, data_dir),
            Publisher.to_folder(replay.work_dir),
        )
    )
    return CAMERA_EVENTS.read(spark, replay.run)


def live_video_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enter and exit events from a stream of video frames, tracking boats across missed frames."""
    replay = Replay(spark, new_scratch_path(spark, "replay"))
    frames = replay.stream(
        repartition_if_few_splits(
            load(spark, data_dir, "video_frames"), "camera_id", "frame_no"
        ),
        "frame_no",
    )
    site = Site.load(spark, data_dir)
    publisher = Publisher.to_folder(replay.work_dir)
    replay.play(partial(start_live_video, frames, bright_patches, site, publisher))
    return CAMERA_EVENTS.read(spark, replay.run).withColumnRenamed("tick", "frame_no")


def harbor_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each harbor's topics and return its resulting archive and counter state."""
    replay = Replay(spark, new_scratch_path(spark, "replay"))
    harbors = load(spark, data_dir, "harbors")
    messages = replay.stream(
        publish_events_job(spark, data_dir).select(
            "seq", "topic", "message_key", "value"
        ),
        "seq",
    )
    for _ in replay.deliveries():
        run_harbor_topics(
            lambda topics: messages.filter(col("topic").isin(topics)),
            harbors,
            replay.run,
        )
    return harbor_states(harbors, replay.run)
