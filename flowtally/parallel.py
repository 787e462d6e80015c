"""Run independent steps of a job concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps, wait for all, and return their results or raise the first failure.

    A small step underutilizes the cluster, so running several concurrently reduces total runtime.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
