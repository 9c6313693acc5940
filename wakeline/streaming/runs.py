"""Starting and supervising streaming queries."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.plans.scratch import session_settings
from wakeline.sources import files
from wakeline.sources.logs import new_segment

_POLL_SECONDS = 0.05
_SHOWN_ROWS = 20
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Output, checkpoint and trigger configuration for streaming queries.

    With `drain`, queries process all available input and stop; otherwise they trigger every `interval_seconds`.
    Restarting a query with the same directories resumes it. `state_settings` holds Spark settings, such as the state
    store provider, for queries that use Spark's built-in state store: those started by `append`.
    """

    output_dir: str
    checkpoint_dir: str
    interval_seconds: float = 30
    drain: bool = False
    state_settings: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir}/{name}"

    def identity(self, spark: SparkSession, name: str) -> str:
        """Get or create a query id with the same lifetime as the checkpoint, and therefore as its batch ids."""
        path = f"{self.checkpoint(name)}/identity"
        if not (files.exists(spark, path) and files.read_text(spark, path)):
            files.write_text(spark, path, new_segment())
        return files.read_text(spark, path)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        interval = f"{int(self.interval_seconds * 1000)} milliseconds"
        trigger = {"availableNow": True} if self.drain else {"processingTime": interval}
        return (
            writer.option("checkpointLocation", self.checkpoint(name))
            .trigger(**trigger)
            .start()
        )

    def append(self, df: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
        """Append each row exactly once to the Parquet table `name`."""
        writer = df.writeStream.format("parquet").option("path", self.table(name))
        # The query copies the settings at startup, so the session's original values can then be restored.
        with _SETTINGS_LOCK, session_settings(df.sparkSession, self.state_settings):
            return self._start(writer.partitionBy(*partition_by), name)

    def for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call `handler(batch, batch_id)` per batch. After a failure, the last batch is replayed with the same id."""
        return self._start(df.writeStream.foreachBatch(handler), name)

    def show(self, df: DataFrame, name: str) -> StreamingQuery:
        """Print the first rows of each batch with the batch id, without truncating values.

        The limit runs on the executors. Spark's console sink prints as many rows, but collects the whole batch first.
        """

        def print_batch(batch: DataFrame, batch_id: int) -> None:
            numbered = batch.select(
                lit(batch_id).alias("batch"),
                "*",
                monotonically_increasing_id().alias("_row"),
            )
            # Take one extra row so that the console output indicates when there are more.
            preview = numbered.sort("_row").limit(_SHOWN_ROWS + 1).drop("_row")
            preview.write.format("console").options(
                numRows=_SHOWN_ROWS, truncate=False
            ).save()

        return self.for_each_batch(df, f"{name}_console", print_batch)


@contextmanager
def supervised(run: StreamRun) -> Iterator[list[StreamingQuery]]:
    """Yield a list for started queries, then wait until all terminate (with `drain`) or any one does (without).

    Query failures are re-raised. All queries are stopped on exit, even after an error.
    """
    queries: list[StreamingQuery] = []
    should_stop = all if run.drain else any
    try:
        yield queries
        while queries:
            terminated = [not query.isActive for query in queries]
            if error := next(
                filter(None, (query.exception() for query in queries)), None
            ):
                raise error
            if should_stop(terminated):
                break
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
