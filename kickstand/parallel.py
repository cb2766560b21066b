"""Concurrent execution of independent job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run all steps in threads and return their results in order.

    If any step fails, the first failed step's exception is raised after all steps have finished.
    """
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(with_inherited_properties(step)) for step in steps]
    return [future.result() for future in futures]
