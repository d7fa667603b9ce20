"""Submit independent Spark actions concurrently so that they share cluster resources."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_PARALLELISM = 8
_SCHEDULER_POOL_KEY = "spark.scheduler.pool"


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = _PARALLELISM,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scratch scope. After a failure, actions that have
    not started are cancelled.
    """
    executor = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            executor.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        executor.shutdown(cancel_futures=True)


def call_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], parallelism: int = _PARALLELISM
) -> list[Any]:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions, parallelism)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run jobs submitted by the block and its child threads in the named scheduler pool.

    With ``spark.scheduler.mode=FAIR`` all pools get an equal share of the cores, so short jobs in
    one pool are not starved by long-running jobs in another. Otherwise this has no effect.
    """
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY)
    sc.setLocalProperty(_SCHEDULER_POOL_KEY, name)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCHEDULER_POOL_KEY, previous_pool)
