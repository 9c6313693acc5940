"""Helpers that increase parallelism when a single Spark action or input would leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results. Any failure is raised after all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_few_splits(
    df: DataFrame, *keys: str, splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a scan across all cores if its splits per core are below `splits_per_core`; otherwise return it.

    Intended for highly compressed tables, where a single split is expensive to process. `keys` should be unique.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < splits_per_core * num_cores
        else df
    )
