"""Incremental, exactly-once reads of a growing, rotating log."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    regexp_extract,
    unix_micros,
    xxhash64,
)

from wakeline.plans.scratch import materialize
from wakeline.sources import files
from wakeline.sources.logs import (
    SEGMENT_FILE,
    is_recorded_table,
    number_lines,
    position_at,
    read_lines,
    read_log,
)
from wakeline.sources.tables import read_or_empty

# One row per unit (a segment or standalone file): a hash of its size and modification time, a hash of its first
# line, and the number of lines read.
_LEDGER_DDL = "unit string, stamp bigint, head bigint, lines bigint"


def _numbering_unit() -> Column:
    return coalesce(
        nullif(regexp_extract("file_path", SEGMENT_FILE, 1), lit("")), "file_path"
    )


@dataclass(frozen=True)
class LogCursor:
    """Tracks a single consumer's progress through `log`, checkpointing its state in `folder`.

    Lines are assigned positions on first delivery, continuing from the last position. Numbering is therefore
    independent of segment names, file growth, and log rotation or recreation. Unchanged files are not opened.
    """

    spark: SparkSession
    log: str
    folder: str

    def consume(
        self, process_batch: Callable[[DataFrame], object], start: int = 0
    ) -> None:
        """Call `process_batch` with the unread lines as (seq, value). A new cursor numbers lines from `start` + 1.

        An interrupted batch is redelivered first, unchanged. Tables of recorded messages already have positions
        and are always passed in full.
        """
        if is_recorded_table(self.log):
            process_batch(read_log(self.spark, self.log))
            return
        state = {"deliveries": 0, "position": start, "is_open": False}
        state |= json.loads(
            files.read_text(self.spark, f"{self.folder}/state", default="{}")
        )
        if state["is_open"]:
            self._deliver(state, process_batch)
        if (
            position := self._set_aside(state["deliveries"], state["position"])
        ) is not None:
            self._deliver(
                {"deliveries": state["deliveries"] + 1, "position": position},
                process_batch,
            )

    def _deliver(
        self, state: dict, process_batch: Callable[[DataFrame], object]
    ) -> None:
        files.write_text(
            self.spark, f"{self.folder}/state", json.dumps(state | {"is_open": True})
        )
        process_batch(
            read_or_empty(
                self.spark, f"{self.folder}/lines", "seq bigint, value string"
            )
        )
        files.write_text(
            self.spark, f"{self.folder}/state", json.dumps(state | {"is_open": False})
        )

    def _changed_units(self, ledger: DataFrame) -> DataFrame:
        """Return new or modified units with their `paths` and chronological sort key, using only file metadata."""
        listing = self.spark.read.load(
            self.log, "binaryFile", recursiveFileLookup=True
        ).drop("content")
        first_position = (
            regexp_extract("file_path", SEGMENT_FILE, 2).try_cast("long").alias("first")
        )
        files_by_unit = listing.select("*", "_metadata.file_path").groupBy(
            _numbering_unit().alias("unit"), first_position
        )
        mtime_position = position_at(unix_micros(F.max("modificationTime")))
        fingerprint = xxhash64(F.sum("length"), mtime_position).alias("stamp")
        units = files_by_unit.agg(
            fingerprint,
            mtime_position.alias("written"),
            collect_list("path").alias("paths"),
        )
        # Keep standalone files in path order, regardless of their modification times.
        sort_key = coalesce(
            "first", F.max("written").over(Window.partitionBy("first").orderBy("unit"))
        )
        return materialize(
            units.join(ledger, ["unit", "stamp"], "anti").withColumn("place", sort_key)
        )

    def _set_aside(self, delivery_count: int, position: int) -> int | None:
        """Stage the unread lines and the next ledger. Return the last position, or None if nothing changed."""
        ledger = read_or_empty(
            self.spark, f"{self.folder}/ledger-{delivery_count % 2}", _LEDGER_DDL
        )
        changed = self._changed_units(ledger)
        if not (
            paths := [path for (path,) in changed.select(explode("paths")).collect()]
        ):
            return None
        lines = number_lines(read_lines(self.spark, paths), _numbering_unit())
        head_hash = min_by(xxhash64("value"), "number").alias("head")
        units = (
            lines.groupBy("unit")
            .agg(head_hash, count("*").alias("lines"))
            .join(changed.drop("paths"), "unit")
        )
        read_counts = ledger.selectExpr("unit", "head", "lines AS read")
        units = units.join(read_counts, ["unit", "head"], "left").fillna({"read": 0})
        last_position = position + F.sum(expr("greatest(lines - read, 0)")).over(
            Window.orderBy("place", "unit")
        )
        units = materialize(units.withColumn("last", last_position))

        unread = (
            lines.join(units, "unit")
            .filter("number > read")
            .selectExpr("last - lines + number AS seq", "value")
        )
        unread.write.mode("overwrite").parquet(f"{self.folder}/lines")
        updated_ledger = ledger.join(units, "unit", "anti").unionByName(
            units.select(ledger.columns)
        )
        updated_ledger.write.mode("overwrite").parquet(
            f"{self.folder}/ledger-{(delivery_count + 1) % 2}"
        )
        return units.agg(coalesce(F.max("last"), lit(position))).first()[0]
