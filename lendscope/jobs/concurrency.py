"""Run independent Spark actions concurrently so that small final stages don't leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_WORKERS = 10


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a task to a thread pool, inheriting the caller's job group.

    Tasks start in submission order, so a task can safely wait on an earlier one. On exit, the
    context manager waits for all tasks and re-raises the first error.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:

        def submit(task: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(task), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
