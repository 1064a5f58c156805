"""Submit independent Spark jobs concurrently, so that short stages do not leave executors idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_WORKERS = 12


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over items in parallel, preserving order. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results."""
    return parallel_map(spark, lambda step: step(), steps)


class ResourceBudget:
    """A weighted semaphore for a resource shared by concurrent steps, such as memory."""

    def __init__(self):
        self._free = Fraction(1)
        self._released = threading.Condition()

    @contextmanager
    def share(self, requested: Fraction) -> Iterator[None]:
        """Reserve a fraction of the budget, blocking until it is free. Requests are capped at 1."""
        reserved = min(requested, 1)
        with self._released:
            self._released.wait_for(lambda: reserved <= self._free)
            self._free -= reserved
        try:
            yield
        finally:
            with self._released:
                self._free += reserved
                self._released.notify_all()
