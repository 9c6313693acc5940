"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, max_by, row_number, size, struct, xxhash64

from wakeline.plans.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


def skew_safe_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts that may be skewed on any key, including null, to a lookup table with at most one row per key.

    Spark broadcasts `lookup` if it is small enough. Otherwise adaptive query execution splits the skewed fact
    partitions, but only if both sides come directly from a shuffle, which a table just aggregated by `keys` does not.
    Adding a hash of the keys to the join key forces that shuffle and provides a cheap leading sort key.
    """
    key_hash = xxhash64(*keys)
    joined = facts.withColumn("_key", key_hash).join(
        lookup.withColumn("_key", key_hash), ["_key", *keys], how
    )
    return joined.drop("_key")


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, array: str | None = None
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Use this for a join side whose size the planner overestimates, causing it to shuffle the other side before the
    actual size is known. Larger inputs fall back to a shuffle join. If `array` names a column, each of its elements
    counts as an additional row.
    """
    materialized = materialize(df)
    row_count = (
        materialized.count()
        if array is None
        else materialized.agg(F.sum(size(array) + 1)).first()[0] or 0
    )
    return broadcast(materialized) if row_count <= max_rows else materialized


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order`; nulls sort first.

    Partial aggregation reduces a hot key to one row per input partition before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def select_best_matches(
    pairs: DataFrame,
    own_key: Sequence[str],
    own_order: Sequence[Column | str],
    partner_key: Sequence[str],
    partner_order: Sequence[Column | str],
) -> DataFrame:
    """Keep the top-ranked candidate pair per `own_key`; `is_mutual` is true if it also ranks first for `partner_key`.

    Neither ordering may have ties.
    """
    partner_rank = row_number().over(
        Window.partitionBy(*partner_key).orderBy(*partner_order)
    )
    own_rank = row_number().over(Window.partitionBy(*own_key).orderBy(*own_order))
    ranked = pairs.withColumn("is_mutual", partner_rank == 1).withColumn(
        "_place", own_rank
    )
    return ranked.filter("_place = 1").drop("_place")
