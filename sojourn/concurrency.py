"""Run independent Spark actions concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


@contextmanager
def background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future]]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit.

    Actions inherit the caller's job group, tags and scratch scope. If one fails, its exception is
    raised after all the others have finished.
    """
    futures = []

    def submit(action: Callable[[], Result]) -> Future:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        futures.append(future)
        return future

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently using ``background`` and return results in input order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
