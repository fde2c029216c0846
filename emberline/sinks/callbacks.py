"""Sinks that send rows to a user-defined callback or to the console."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from emberline.sinks.base import Batch, Sink


@dataclass(frozen=True)
class CallbackSink(Sink):
    """Calls ``handle`` for each row on the executors. A retried task or batch calls it again."""

    handle: Callable[[Row], None]

    def write(self, df: DataFrame, batch: Batch) -> None:
        df.foreach(self.handle)


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints every row of each batch with a label, for debugging. The driver holds one partition at a time."""

    label: str = ""

    def write(self, df: DataFrame, batch: Batch) -> None:
        print(f"{self.label}> batch {batch.number}: {', '.join(df.columns)}")
        for row in df.toLocalIterator():
            print(f"{self.label}> {', '.join(map(str, row))}")
