"""Registry lookups for harbors, camera locations and broker topics.

The registry grows with the number of harbors, so these joins do not force a broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
)

from wakeline.plans.joins import skew_safe_lookup_join
from wakeline.schemas import FEEDS, Feed

DEFAULT_HARBOR = "hb_main"


def harbors_by_name(harbors: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `location`, keeping the lowest harbor id when retired entries duplicate a name."""
    by_name = harbors.groupBy(col("name").alias("location"))
    return by_name.agg(*(min_by(name, "harbor_id").alias(name) for name in columns))


def select_harbors(harbors: DataFrame, harbor_id: str | None) -> DataFrame:
    """Filter to `harbor_id`, or return all harbors if it is None. Raise ValueError for an unregistered id."""
    if harbor_id is None:
        return harbors
    if (selected := harbors.filter(col("harbor_id") == harbor_id)).isEmpty():
        raise ValueError(f"Unknown harbor {harbor_id!r}")
    return selected


def with_default_topics(harbors: DataFrame) -> DataFrame:
    """Fill null topic columns with each feed's default topic."""
    return harbors.fillna(
        {feed.topic_column: feed.default_topic for feed in FEEDS.values()}
    )


def resolve_cameras(
    cameras: DataFrame, harbors: DataFrame, default_harbor: str = DEFAULT_HARBOR
) -> DataFrame:
    """Resolve each camera's harbor, location and topics, with a `status` of `ok` or `unknown_harbor`.

    Cameras without a harbor id use the default harbor. A camera's own location overrides the harbor name.
    """
    return (
        cameras.withColumn(
            "harbor_id", coalesce(expr("nullif(harbor_id, '')"), lit(default_harbor))
        )
        .join(with_default_topics(harbors), "harbor_id", "left")
        .selectExpr(
            "camera_id",
            "harbor_id",
            "if(name IS NULL, 'unknown_harbor', 'ok') AS status",
            "if(name IS NULL, NULL, coalesce(location, name)) AS location",
            "ship_topic",
            "weather_topic",
        )
    )


def with_camera_locations(df: DataFrame, resolved_cameras: DataFrame) -> DataFrame:
    """Add the camera's `location` and `ship_topic` to each row, dropping rows whose camera has no known harbor."""
    return df.join(
        resolved_cameras.filter("status = 'ok'").select(
            "camera_id", "location", "ship_topic"
        ),
        "camera_id",
    )


def unplaced_cameras(df: DataFrame, resolved_cameras: DataFrame) -> DataFrame:
    """Return the cameras that `with_camera_locations` drops from `df`, marked `unknown_harbor` or `unregistered`."""
    statuses = (
        df.select("camera_id")
        .distinct()
        .join(resolved_cameras.select("camera_id", "status"), "camera_id", "left")
    )
    return statuses.fillna({"status": "unregistered"}).filter("status != 'ok'")


def with_topics(
    records: DataFrame,
    feed: Feed,
    harbors: DataFrame,
    default_harbor: str = DEFAULT_HARBOR,
) -> DataFrame:
    """Look up each record's `topic` by `location`, falling back to the default harbor's for unknown locations."""
    registry = with_default_topics(harbors).withColumnRenamed(
        feed.topic_column, "topic"
    )
    fallback = (
        registry.filter(col("harbor_id") == default_harbor).select("topic").scalar()
    )
    routed = skew_safe_lookup_join(
        records, harbors_by_name(registry, "topic"), ["location"]
    )
    return routed.withColumn(
        "topic", coalesce("topic", fallback, lit(feed.default_topic))
    )


def get_topics(harbors: DataFrame, feeds: Iterable[Feed] = FEEDS.values()) -> list[str]:
    """Return the sorted, distinct topics for the given harbors and feeds."""
    topics = with_default_topics(harbors).select(
        explode(array(*(feed.topic_column for feed in feeds)))
    )
    return sorted(topic for (topic,) in topics.distinct().collect())


def build_subscriptions(harbors: DataFrame) -> DataFrame:
    """Return one row per harbor and `feed` with its `topic`; `is_shared` flags topics with multiple subscriptions."""
    feed_topics = (
        expr(f"struct('{feed.name}' AS feed, {feed.topic_column} AS topic)")
        for feed in FEEDS.values()
    )
    subscriptions = with_default_topics(harbors).select(
        "harbor_id", "name", inline(array(*feed_topics))
    )
    return subscriptions.join(
        subscriptions.groupBy("topic").agg((count("*") > 1).alias("is_shared")), "topic"
    )


def with_subscribers(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fan out each message to its matching rows from `build_subscriptions`, adding `harbor_id` and `feed`.

    On a shared topic, the message key must equal the harbor name. Unmatched messages are kept once, with nulls.
    """
    routes = subscriptions.selectExpr(
        "topic", "if(is_shared, name, '') AS _addressee", "harbor_id", "feed"
    )
    flagged = skew_safe_lookup_join(
        messages, subscriptions.select("topic", "is_shared").distinct(), ["topic"]
    )
    keyed = flagged.withColumn("_addressee", expr("if(is_shared, message_key, '')"))
    return keyed.join(routes, ["topic", "_addressee"], "left").select(
        *messages.columns, "harbor_id", "feed"
    )
