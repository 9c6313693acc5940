"""Consume each harbor's broker topics and maintain per-harbor archives and traffic tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wakeline.functions.columns import sums
from wakeline.operators.events import parse_messages
from wakeline.operators.registry import (
    select_harbors,
    build_subscriptions,
    get_topics,
    with_default_topics,
    with_subscribers,
)
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.scratch import cached, materialize
from wakeline.schemas import FEEDS, SHIPS, WEATHER
from wakeline.streaming.runs import StreamRun, supervised
from wakeline.streaming.ships import ANALYTICS
from wakeline.streaming.tables import StreamTable

HARBOR_ANALYTICS = ANALYTICS.by_harbor()
ARCHIVES = {
    name: StreamTable(name, f"harbor_id string, {feed.archive_ddl}")
    for name, feed in FEEDS.items()
}
UNROUTED_MESSAGES = StreamTable(
    "unclaimed_messages", "topic string, message_key string, value string"
)


def _process_batch(routed: DataFrame, batch_id: int, run: StreamRun) -> None:
    events, readings = (
        parse_messages(
            routed.filter(col("feed") == feed.name).select("harbor_id", "seq", "value"),
            feed,
        )
        for feed in (SHIPS, WEATHER)
    )
    with cached(routed), cached(events), cached(readings):
        run_concurrently(
            routed.sparkSession,
            partial(HARBOR_ANALYTICS.add, events, readings, batch_id, run),
            # Sort by harbor so that queries filtering on `harbor_id` can skip row groups.
            partial(
                ARCHIVES[SHIPS.name].append_batch,
                events.sortWithinPartitions("harbor_id"),
                batch_id,
                run,
            ),
            partial(
                ARCHIVES[WEATHER.name].append_batch,
                readings.sortWithinPartitions("harbor_id"),
                batch_id,
                run,
            ),
            partial(
                UNROUTED_MESSAGES.append_batch,
                routed.filter("harbor_id IS NULL"),
                batch_id,
                run,
            ),
        )


def run_harbor_topics(
    subscribe: Callable[[Sequence[str]], DataFrame],
    harbors: DataFrame,
    run: StreamRun,
    harbor_id: str | None = None,
) -> None:
    """Maintain the `run_streaming_analytics` tables with an added `harbor_id` column, for one or all harbors.

    `subscribe` takes the registry's topics and returns a stream of `topic`, `message_key`, `value` and, if the source
    has offsets, `seq`. Messages that match no registered harbor are written to `UNROUTED_MESSAGES`.
    """
    messages = subscribe(get_topics(select_harbors(harbors, harbor_id))).withColumn(
        "value", expr("string(value)")
    )
    if "seq" not in messages.columns:
        messages = messages.withColumn("seq", lit(None).cast("long"))
    subscriptions = materialize(build_subscriptions(harbors))
    harbor_filter = coalesce(col("harbor_id") == harbor_id, lit(True))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        _process_batch(
            with_subscribers(batch_df, subscriptions).filter(harbor_filter),
            batch_id,
            run,
        )

    with supervised(run) as queries:
        queries.append(run.for_each_batch(messages, "harbor_topics", route_batch))


def harbor_states(harbors: DataFrame, run: StreamRun) -> DataFrame:
    """Summarize each harbor's topics, archived message counts, location mismatches (`strays`) and traffic."""
    spark = harbors.sparkSession
    metrics = HARBOR_ANALYTICS.traffic.read(spark, run).select(
        "harbor_id", "location", "enters", "exits"
    )
    for feed, column in ((SHIPS, "ship_messages"), (WEATHER, "weather_messages")):
        counts = (
            ARCHIVES[feed.name]
            .read(spark, run)
            .groupBy("harbor_id", "location")
            .agg(count("*").alias(column))
        )
        metrics = metrics.unionByName(counts, allowMissingColumns=True)
    return (
        with_default_topics(harbors)
        .join(metrics, "harbor_id", "left")
        .withColumn(
            "strays",
            expr("if(location = name, 0, coalesce(ship_messages, weather_messages))"),
        )
        .groupBy("harbor_id", SHIPS.topic_column, WEATHER.topic_column)
        .agg(*sums("ship_messages", "weather_messages", "strays", "enters", "exits"))
    )
