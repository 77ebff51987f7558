"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over ``iterables`` in a thread pool so small jobs do not leave the cluster idle.

    Threads inherit the caller's job group. All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
