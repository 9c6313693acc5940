"""Ordered windows over a key's whole history that never bring that history into one task.

A plain window sorts all rows of a location or camera together. Here each history is cut into slices, such as hours,
that are windowed in parallel. One summary row per slice carries totals and neighbours across the cuts, so the result
is exactly that of the plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from wakeline.functions.columns import all_not_null


def earlier(window: WindowSpec) -> WindowSpec:
    """The rows of an ordered window that come before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindow:
    """A window by `keys` in `order`. The `slice` column must never fall along the order; it and the keys are not null.

    Each method reads its rows twice, so they should be materialized or come straight from a scan or a shuffle.
    """

    keys: Sequence[str]
    slice: str
    order: Sequence[str]

    @property
    def rows(self) -> WindowSpec:
        """The rows of one slice, in order."""
        return Window.partitionBy(self.slice, *self.keys).orderBy(*self.order)

    @property
    def slices(self) -> WindowSpec:
        """The slices of one key, in order."""
        return Window.partitionBy(*self.keys).orderBy(self.slice)

    def carry(self, rows: DataFrame, **carried: Column) -> DataFrame:
        """Tell every row something about its key's other slices.

        Each value is a function over `slices` of an aggregate of one slice, such as `lead(min("ts")).over(slices)`.
        """
        slice_key = [self.slice, *self.keys]
        # The join would imply this filter for one side only. Stated for both, it lets them share earlier shuffles.
        rows = rows.filter(all_not_null(*slice_key))
        summaries = rows.groupBy(*slice_key).agg(
            *(value.alias(name) for name, value in carried.items())
        )
        # An inner join could broadcast the rows to their summaries, of which each key has all in one task.
        return rows.join(summaries, slice_key, "left").select(*rows.columns, *carried)

    def running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each value up to this row, including the rows that tie with it in the order."""
        before = {
            name: F.sum(F.sum(value)).over(earlier(self.slices))
            for name, value in values.items()
        }
        sums = {
            name: F.sum(value).over(self.rows) + coalesce(name, lit(0))
            for name, value in values.items()
        }
        return self.carry(rows, **before).withColumns(sums)

    def greatest_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the greatest of each value among the earlier rows; null at the first."""
        before = {
            name: F.max(F.max(value)).over(earlier(self.slices))
            for name, value in values.items()
        }
        greatest = {
            name: F.greatest(F.max(value).over(earlier(self.rows)), name)
            for name, value in values.items()
        }
        return self.carry(rows, **before).withColumns(greatest)
