"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8


def run_concurrently_to_completion(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Future[Result]]:
    """Run all steps to completion, even if some fail, and return their futures in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all steps to completion, then return their results or raise the first failure."""
    return [future.result() for future in run_concurrently_to_completion(spark, steps)]


def raise_failures(label: str, futures: Mapping[object, Future]) -> None:
    """Raise an ``ExceptionGroup`` naming the failed steps, if there are any."""
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ExceptionGroup(f"{label} {list(errors)} failed", list(errors.values()))
