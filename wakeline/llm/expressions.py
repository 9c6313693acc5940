"""String and array column expressions that run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`.

    A named column does not guarantee single evaluation: the optimizer may inline it into a lambda that runs per word.
    """
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster than `translate`, but is only equivalent for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent (start, stop) ranges into a sorted array. Stops are exclusive.

    Starts and stops are sorted independently: a merged range ends wherever the running counts of both are equal.
    """

    def merge_sorted(starts: Column, stops: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        run_stops = F.filter(
            stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
        )
        return zip_with(
            run_starts,
            run_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    sorted_bounds = struct(
        sort_array(ranges["start"]).alias("starts"),
        sort_array(ranges["stop"]).alias("stops"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_sorted(bounds["starts"], bounds["stops"])
    )


def total_length(ranges: Column) -> Column:
    """Sum the lengths of an array of (start, stop) ranges."""
    return aggregate(
        ranges,
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
