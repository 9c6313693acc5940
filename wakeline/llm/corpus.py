"""Helpers for loading corpus tables and joining results back to their documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wakeline.sources import files
from wakeline.sources.tables import table_path

_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.size(spark, table_path(data_dir, "documents"))
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_text() -> Column:
    """Return `text` as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build a join key, `key`, that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumns(
        {field: col(col_name)[field] for field in df.schema[col_name].dataType.names}
    ).drop(col_name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = _temp_column_name()
    return _flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def join_results(
    df: DataFrame, results: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join `results` to `df` on `join_key`, which defaults to `document_key()`.

    `results` must have at most one row per value of its `key` column. Unmatched rows get nulls.
    """
    key_col = _temp_column_name()
    result_col = _temp_column_name()
    packed = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    keyed = df.withColumn(key_col, document_key() if join_key is None else join_key)
    return _flatten_struct(
        keyed.join(packed, key_col, "left").drop(key_col), result_col
    )
