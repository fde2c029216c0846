"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class BackgroundTasks:
    """Context manager for background actions. On exit, it waits for all of them and raises the first failure."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor()
        self._started: list[Future] = []

    def start(self, action: Callable[..., Any], *args: Any) -> None:
        """Submit ``action`` to run in a background thread."""
        # The thread inherits the caller's job group, so stopping a streaming query also cancels the action.
        self._started.append(
            self._threads.submit(inheritable_thread_target(self._spark)(action), *args)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._threads.shutdown()
        if exc_type is None:
            for future in self._started:
                future.result()
