"""Concurrent submission of independent Spark jobs to keep the cluster busy between stages."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run `jobs` concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
