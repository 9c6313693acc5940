"""Output and state tables for streaming queries, with idempotent writes so that batches can be replayed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.sources.tables import read_or_empty, create_local_table
from wakeline.streaming.runs import StreamRun


@dataclass(frozen=True)
class StreamTable:
    """An output table written by a single streaming query, using either `append_stream` or `append_batch`."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def append_stream(self, df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that appends each row exactly once."""
        return run.append(df.select(*self.columns), self.name)

    def append_batch(self, df: DataFrame, batch_id: int, run: StreamRun) -> None:
        """Write a micro-batch to its own `batch_id` partition, which is overwritten on replay."""
        df.select(*self.columns).write.mode("overwrite").parquet(
            f"{run.table(self.name)}/batch_id={batch_id}"
        )

    def read(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        """Read all rows appended so far."""
        return read_or_empty(spark, run.table(self.name), self.schema).select(
            *self.columns
        )


@dataclass(frozen=True)
class MicroBatchState:
    """State passed between micro-batches, stored as a table in `folder` inside the query's checkpoint.

    Spark's keyed state would send all of a hot key's rows through one task. A state table can instead be joined to
    the batch, so the batch operators apply unchanged. Writes alternate between two subdirectories: only the latest
    batch is ever replayed, and its input state is still intact.
    """

    folder: str
    schema: str

    def _after(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id % 2}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch, or an empty state for the first batch."""
        if batch_id == 0:
            return create_local_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self._after(batch_id - 1))

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save the state at the end of a batch."""
        df.to(StructType.fromDDL(self.schema)).write.mode("overwrite").parquet(
            self._after(batch_id)
        )
