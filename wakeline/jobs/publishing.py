"""Publish records to their feed's log (the source of truth), then to the broker."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif

from wakeline.operators.events import fill_envelope_defaults, encode_events
from wakeline.operators.registry import with_topics
from wakeline.plans.scratch import materialize
from wakeline.schemas import SHIPS, Feed, get_feed
from wakeline.sources.broker import Broker, TableBroker
from wakeline.sources.logs import append_log, new_segment
from wakeline.sources.tables import report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The records written to the log. `broker_error` is set if sending them to the broker failed."""

    records: DataFrame
    broker_error: Exception | None = None


def with_message_keys(records: DataFrame) -> DataFrame:
    """Fill a missing or empty `message_key` from `location`, falling back to `stream`."""
    candidates = [
        nullif(name, lit(""))
        for name in ("message_key", "location")
        if name in records.columns
    ]
    return records.withColumn("message_key", coalesce(*candidates, "stream"))


@dataclass(frozen=True)
class Publisher:
    """Writes records to one log per feed under `log_dir` and, optionally, to a broker."""

    log_dir: str
    broker: Broker | None = None

    @classmethod
    def to_folder(cls, base_dir: str) -> "Publisher":
        """Create a publisher that writes logs and sent messages under `base_dir` and needs no running broker."""
        return cls(f"{base_dir}/logs", TableBroker(f"{base_dir}/messages"))

    def log_of(self, feed: Feed) -> str:
        return f"{self.log_dir}/{feed.name}"

    def publish(
        self,
        records: DataFrame,
        feed: Feed,
        segment: str | None = None,
        route: Callable[[DataFrame], DataFrame] | None = None,
    ) -> PublishResult:
        """Append each record's `value` to the log in row order, then send it to its `topic`.

        Records are materialized once so the log and broker receive the same data. If they have no topic, `route`
        adds it after the log write, when order no longer matters. Retrying with the same `segment` overwrites it.
        """
        segment = segment or new_segment()
        records = materialize(records)
        append_log(records, self.log_of(feed), segment)
        records = with_message_keys(route(records) if route else records)
        if self.broker is not None:
            messages = records.selectExpr(
                "topic", "binary(message_key) AS key", "binary(value) AS value"
            )
            try:
                self.broker.send(messages, f"{segment}-{feed.name}")
            except Exception as error:
                log.error(
                    "The %s records of segment %s are logged but were not sent: %s",
                    feed.name,
                    segment,
                    error,
                )
                return PublishResult(records, error)
        return PublishResult(records)

    def report(self, issues: DataFrame, name: str) -> DataFrame:
        """Write non-fatal data quality issues alongside the logs."""
        return report(issues, self.log_dir, name)


def publish_events(
    messages: DataFrame, feed_name: str, harbors: DataFrame, publisher: Publisher
) -> PublishResult:
    """Publish messages that are JSON objects in `seq` order, filling in missing envelope fields."""
    feed = get_feed(feed_name)
    records = fill_envelope_defaults(messages.sort("seq"), feed)
    return publisher.publish(
        records, feed, route=lambda df: with_topics(df, feed, harbors)
    )


def export_ship_log(events: DataFrame, log_dir: str) -> DataFrame:
    """Deduplicate the ship archive and append it to a log in wire format, ordered by offset, for replay or transfer."""
    lines = encode_events(materialize(events.distinct().sort("seq")), SHIPS).select(
        "seq", "timestamp", "value"
    )
    append_log(lines, log_dir)
    return lines
