"""Submit independent Spark actions concurrently, so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def estimate_concurrency(*dfs: DataFrame) -> int:
    """Estimate how many concurrent actions on ``dfs`` give about three tasks per core. More only compete for memory."""
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    tasks_per_action = max(1, *(df.rdd.getNumPartitions() for df in dfs))
    return max(1, min(3 * num_cores // tasks_per_action, MAX_CONCURRENT_ACTIONS))


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run the actions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run ``action`` once per item, such as one model fit per candidate, and return the results in order."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )
