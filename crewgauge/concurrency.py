"""Submit independent Spark jobs concurrently so that one job's straggler tasks do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Key, Callable[[], Result]],
    max_workers: int | None = None,
) -> dict[Key, Result]:
    """Start the steps in order, running up to ``max_workers`` at a time, and return their results by name.

    After a failure, pending steps are skipped. The exception is re-raised once the running steps finish.
    """
    failed = threading.Event()

    def run_step(step: Callable[[], Result]) -> Result | None:
        if failed.is_set():
            return None
        try:
            return step()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers or len(steps) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), step)
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
