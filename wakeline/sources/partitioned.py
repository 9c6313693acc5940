"""In-place updates of partitioned Parquet tables, using copy-on-write or merge-on-read."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from wakeline.plans.scratch import materialize
from wakeline.sources import files
from wakeline.sources.tables import read_or_empty

COMPACTION_INTERVAL = 16

_PUBLISHING = "publishing"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _is_in_partitions(partitions: Sequence | None, partition_col: Column) -> Column:
    """Build a predicate matching the given partitions, or all partitions if `partitions` is None."""
    if partitions is None:
        return lit(True)
    is_listed = partition_col.isin(
        [partition for partition in partitions if partition is not None]
    )
    return is_listed | isnull(partition_col) if None in partitions else is_listed


@dataclass(frozen=True)
class PartitionedTable:
    """A plain, single-writer Parquet table whose updates rewrite only the affected partitions.

    `schema` is the DDL of the data columns. The partition column is declared by `partition_ddl` and derived with
    `partition_value`. Partition overwrites are not atomic, so each update is fully staged first. If a writer is
    interrupted while publishing, the next writer recovers from the staged copy before doing anything else.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_ddl: str
    partition_value: Column

    @property
    def _partition(self) -> str:
        return self.partition_ddl.split()[0]

    def _stored(self, path: str) -> DataFrame:
        return read_or_empty(self.spark, path, f"{self.schema}, {self.partition_ddl}")

    def _published(self, partitions: Sequence) -> DataFrame:
        """Read the given published partitions without listing files in the others."""
        dir_names = {
            f"{self._partition}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        paths = [
            f"{self.path}/{name}"
            for name in files.names(self.spark, self.path)
            if name in dir_names
        ]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn(self._partition, self.partition_value)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Unlike a repartition, this splits skewed partitions."""
        return df.withColumn(self._partition, self.partition_value).hint(
            "rebalance", self._partition
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self._partition).parquet(self.path)

    def _progress(self) -> tuple[bool, int]:
        status, version = files.read_text(
            self.spark, self._status, default="done 0"
        ).split()
        return status == _PUBLISHING, int(version)

    def version(self) -> int:
        """Return the version of the latest update. It changes together with the rows that `read` returns."""
        return self._progress()[1]

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table or the given partitions, including any update that is not yet fully published."""
        df = (
            self._stored(self.path)
            if partitions is None
            else self._published(partitions)
        )
        if self._progress()[0]:
            staged = self._stored(self._staged)
            staged_partitions = staged.select(
                col(self._partition).alias("_replaced")
            ).distinct()
            df = df.join(
                staged_partitions, expr(f"{self._partition} <=> _replaced"), "anti"
            ).unionByName(staged)
        return df.filter(_is_in_partitions(partitions, col(self._partition))).drop(
            self._partition
        )

    def create(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(self._arranged(df), "static")

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        version: int = 0,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge(existing_rows, changes)`.

        `merge` must not move rows between partitions. Only the affected partition values are collected to the driver.
        """
        self.recover()
        changes = materialize(changes)
        partitions = [
            value
            for (value,) in changes.select(self.partition_value).distinct().collect()
        ]
        if partitions:
            self._arranged(merge(self.read(partitions), changes)).write.mode(
                "overwrite"
            ).parquet(self._staged)
        files.write_text(
            self.spark,
            self._status,
            f"{_PUBLISHING if partitions else 'done'} {version}",
        )
        self.recover()

    def recover(self) -> None:
        """Publish the staged update, if one is pending."""
        is_pending, version = self._progress()
        if is_pending:
            self._write(self._stored(self._staged), "dynamic")
            files.write_text(self.spark, self._status, f"done {version}")

    @property
    def _staged(self) -> str:
        return f"{self.path}/_update/rows"

    @property
    def _status(self) -> str:
        return f"{self.path}/_update/status"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A wrapper around `table` that accepts frequent small changes without rewriting partitions each time.

    Change batches go to a ring buffer of `fold_every` slots. When it is full, they are compacted into the base table
    and the slots are reused, so reads and writes do not slow down over time. `combine` reduces base and change rows,
    which share a schema, to one row per key. Direct readers of the directory see the table as of the last `fold`.
    """

    table: PartitionedTable
    combine: Callable[[DataFrame], DataFrame]
    fold_every: int = COMPACTION_INTERVAL

    def _path(self, name: str | int) -> str:
        return f"{self.table.path}/_changes/{name}"

    def _added(self) -> int:
        return int(files.read_text(self.table.spark, self._path("added"), default="0"))

    def _waiting(self) -> DataFrame | None:
        paths = [
            self._path(batch_id % self.fold_every)
            for batch_id in range(self.table.version(), self._added())
        ]
        return (
            self.table.spark.read.schema(self.table.schema).parquet(*paths)
            if paths
            else None
        )

    def add(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append the next change batch. With a zero-based `batch_id`, retrying the latest batch is a no-op."""
        next_id = self._added()
        if batch_id == next_id - 1:
            return
        if batch_id not in (None, next_id):
            raise ValueError(
                f"{self.table.path} expects batch {next_id}, not {batch_id}; is this its own checkpoint?"
            )
        if next_id - self.table.version() == self.fold_every:
            self.fold()
        changes.write.mode("overwrite").parquet(self._path(next_id % self.fold_every))
        files.write_text(self.table.spark, self._path("added"), str(next_id + 1))

    def fold(self) -> None:
        """Compact pending changes into the base table. An interruption never loses or duplicates a change."""
        self.table.recover()
        if (pending := self._waiting()) is not None:
            self.table.update(
                pending,
                lambda base, changes: self.combine(base.unionByName(changes)),
                self._added(),
            )

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table or the given partitions, merging in pending changes."""
        base = self.table.read(partitions)
        pending = self._waiting()
        if pending is None:
            return base
        return self.combine(
            base.unionByName(
                pending.filter(
                    _is_in_partitions(partitions, self.table.partition_value)
                )
            )
        )
