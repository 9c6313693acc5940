"""Replay of stored tables through streaming queries, to backfill their outputs or test them on real data."""

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.concurrent import run_concurrently
from wakeline.sources import files
from wakeline.streaming.runs import StreamRun, supervised

MIN_BATCHES = 3
ROWS_PER_BATCH = 50_000_000

_ROWS_PER_STATE_PARTITION = 50_000
_STATE_SETTINGS = {
    # Keep state off-heap in RocksDB so that a batch's state can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The next batch evicts expired state anyway, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class Replay:
    """Replays table rows unchanged through file stream sources. `work_dir` must be a new directory.

    The input is split into batches of about `rows_per_batch` rows, with a minimum of `MIN_BATCHES` batches.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, rows_per_batch: int = ROWS_PER_BATCH
    ) -> None:
        self.spark = spark
        self.work_dir = work_dir
        self.rows_per_batch = rows_per_batch
        self._state_settings = dict(_STATE_SETTINGS)
        run_dirs = f"{work_dir}/tables", f"{work_dir}/checkpoints"
        self.run = StreamRun(*run_dirs, drain=True, state_settings=self._state_settings)
        self._cuts: dict[str, Callable[[int], None]] = {}
        self._counts: list[Callable[[], int]] = []

    def stream(
        self, df: DataFrame, order_col: str, paced_by: DataFrame | None = None
    ) -> DataFrame:
        """Stream `df` in order of the numeric or timestamp `order_col`. Ties share a batch and nulls come first.

        Batch boundaries are quantiles of `df`, or of `paced_by`, a cheaper table with the same column.
        """
        source_dir = f"{self.work_dir}/source-{len(self._cuts)}"
        self._cuts[source_dir] = partial(
            self._cut, df, order_col, paced_by or df, source_dir
        )
        self._counts.append((paced_by or df).count)
        files.create_directory(self.spark, f"{source_dir}/inbox")
        return self.spark.readStream.schema(df.schema).parquet(
            f"{source_dir}/inbox", recursiveFileLookup=True
        )

    def _cut(
        self,
        df: DataFrame,
        order_col: str,
        paced_by: DataFrame,
        source_dir: str,
        n_batches: int,
    ) -> None:
        sort_key = col(order_col).cast("long")
        quantiles = [i / n_batches for i in range(1, n_batches)]
        bounds = (
            paced_by.agg(
                percentile_approx(sort_key, quantiles, 30 * n_batches)
            ).first()[0]
            or []
        )
        batch_index = size(
            F.filter(lit(bounds).cast("array<bigint>"), lambda bound: bound < sort_key)
        )
        df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
            f"{source_dir}/waiting"
        )

    def deliveries(self) -> Iterator[int]:
        """Publish the next batch of every stream and yield its index. Start or resume queries between iterations."""
        n_rows = sum(run_concurrently(self.spark, *self._counts))
        n_batches = max(math.ceil(n_rows / self.rows_per_batch), MIN_BATCHES)
        # Each shuffle partition has its own state stores, which AQE can neither coalesce nor split.
        self._state_settings["spark.sql.shuffle.partitions"] = str(
            n_rows // n_batches // _ROWS_PER_STATE_PARTITION + 2
        )
        run_concurrently(
            self.spark,
            *(partial(split_source, n_batches) for split_source in self._cuts.values()),
        )
        for batch_index in range(n_batches):
            for source_dir in self._cuts:
                if files.exists(
                    self.spark,
                    staged_path := f"{source_dir}/waiting/batch={batch_index}",
                ):
                    files.move(
                        self.spark, staged_path, f"{source_dir}/inbox/{batch_index}"
                    )
            yield batch_index

    def play(self, *query_starters: Callable[[StreamRun], StreamingQuery]) -> None:
        """Publish each batch, then restart the queries from their checkpoints and wait for them to process it."""
        for _ in self.deliveries():
            with supervised(self.run) as queries:
                for start_query in query_starters:
                    queries.append(start_query(self.run))
