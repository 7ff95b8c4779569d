"""Runs independent Spark actions concurrently, so that stragglers do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def try_each_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Future[Result]]:
    """Run the action per key concurrently; return completed futures holding results or errors."""
    with ThreadPoolExecutor() as pool:
        return {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run the action per key concurrently; wait for all, then raise the first failure, if any."""
    return {
        key: future.result()
        for key, future in try_each_concurrently(spark, keys, action).items()
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return list(
        map_concurrently(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )
