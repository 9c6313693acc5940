"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, explode, lit, pmod


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def nan_to_null(column: str) -> Column:
    """Cast a column to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.expr(f"nanvl(double({column}), NULL)")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def location_bucket(num_buckets: int = 8) -> Column:
    """Return the hash bucket used to partition a table with one row per `location`."""
    return pmod(F.hash("location"), lit(num_buckets))


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into every downstream filter that uses its result.

    Catalyst pushes filters through projections by inlining them, but never through a generator.
    """
    return explode(array(expr))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate per column, keeping the column name and defaulting to 0 for empty or all-null input."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
