"""Concurrent execution of Spark jobs and database statements."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply ``func`` to each item in threads that inherit the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
