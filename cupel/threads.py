"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, task: Callable, *args
) -> Future:
    """Submit a task that inherits the caller's job group, so that it can be cancelled."""
    return pool.submit(inheritable_thread_target(spark)(task), *args)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run tasks in a thread pool and return their results in input order.

    If any task fails, the first error in input order is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [submit(spark, pool, task) for task in tasks]
    return [future.result() for future in futures]
