"""Message brokers: Kafka and a Parquet-backed substitute for environments without Kafka."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.tables import read_or_empty

MESSAGE_SCHEMA = "topic string, key binary, value binary"

_RECEIVED_COLUMNS = ("topic", "string(key) AS message_key", "value")


class Broker(Protocol):
    def send(self, messages: DataFrame, segment: str) -> None:
        """Send rows matching `MESSAGE_SCHEMA`. `segment` identifies the batch and is stable across retries."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker with at-least-once delivery. The session requires the `spark-sql-kafka-0-10` package."""

    bootstrap_servers: str
    starting_offsets: str = "latest"
    messages_per_batch: int = 10_000_000

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.linger.ms": "50",
        }

    def read_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def send(self, messages: DataFrame, segment: str) -> None:
        messages.write.format("kafka").options(**self.write_options()).save()

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream topics as `seq`, `logged_at`, `topic`, `message_key` and `value`.

        `seq` is the Kafka offset. Messages are keyed by location, so `seq` orders them within each location. A busy
        location therefore creates a hot Kafka partition, which is split into offset ranges read by multiple tasks.
        """
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        records = reader.options(**self.read_options(topics)).load()
        return records.selectExpr(
            "offset AS seq", "timestamp AS logged_at", *_RECEIVED_COLUMNS
        )


@dataclass(frozen=True)
class TableBroker:
    """Broker backed by a Parquet table. Sends are idempotent: a retry overwrites its segment's partition."""

    path: str

    def send(self, messages: DataFrame, segment: str) -> None:
        messages.write.mode("overwrite").parquet(f"{self.path}/segment={segment}")

    def sent(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path, MESSAGE_SCHEMA).select(
            "topic", "key", "value"
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream topics as `topic`, `message_key` and `value`."""
        records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return records.filter(records.topic.isin(*topics)).selectExpr(
            *_RECEIVED_COLUMNS
        )
