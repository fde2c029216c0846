"""Replay stored tables through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberline.background import BackgroundTasks
from emberline.model import Table
from emberline.session import REPLAY_DELIVERIES, get_int_setting
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.sources.files import read_table, stream_parquet, table_path
from emberline.storage import ManagedFolder, SharedPath, new_scratch_path
from emberline.streaming.runner import Job, Run

# Two input batches are enough to stop and resume a job once.
DELIVERIES = 2

_MIN_FILE_ROWS = 25_000


@dataclass(frozen=True)
class _ReplaySource:
    """A streaming source directory and the input batches staged in hidden directories for publishing to it."""

    folder: SharedPath
    deliveries: Sequence[ManagedFolder]


class Replay:
    """One replay of the tables in ``folder``, with its outputs under ``spark.checkpoint.dir``.

    A table's unchanged rows are copied and reach the job in consecutive ``deliveries``, between which the job is
    stopped and resumed from its checkpoint. With a single delivery the table is streamed where it lies.
    The session setting ``spark.emberline.replay.deliveries`` takes precedence.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
    ):
        self.spark, self.folder = spark, data_dir
        self.deliveries = get_int_setting(spark, REPLAY_DELIVERIES, deliveries)
        if self.deliveries < 1:
            raise ValueError("a replay needs at least one delivery")
        self._root = new_scratch_path(spark, "replay")
        self._staging = ManagedFolder(self._root)
        self._inboxes: list[_ReplaySource] = []
        # A micro-batch may be an entire table, which is cheaper to rescan than to cache.
        self.run = Run(self.path("checkpoint"), cache_input=False)

    def stream(self, table: Table, order_col: Column | None = None) -> DataFrame:
        """Stream ``table`` in batches of ascending ``order_col``, an integer column that defaults to arrival order."""
        if self.deliveries == 1:
            return stream_parquet(
                self.spark, table_path(self.folder, table), table.schema
            )
        return stream_parquet(
            self.spark, self._inbox(table, order_col, "parquet", "*"), table.schema
        )

    def text_folder(self, table: Table) -> str:
        """Return a source directory that receives the ``line`` column of ``table`` as text files."""
        return self._inbox(table, None, "text", "line")

    def path(self, name: str) -> str:
        """Return the path for a named job output."""
        return (self._root / name).path

    def table(self, name: str) -> AppendTable:
        """Return an empty append-only output table."""
        return AppendTable(self.path(name))

    def keyed_table(
        self, name: str, *keys: str, version: str | None = None
    ) -> KeyedTable:
        """Return an empty output table for upserts by key."""
        return KeyedTable(self.path(name), keys, version)

    def play(self, start: Callable[..., Job], *args: Any, **options: Any) -> None:
        """Run ``start(*args, run=..., **options)`` after publishing each batch, and finish the job after the last."""
        try:
            for batch_index in range(self.deliveries):
                for source in self._inboxes:
                    source.deliveries[batch_index].publish(
                        source.folder / f"delivery-{batch_index}"
                    )
                job = start(*args, run=self.run, **options)
                job.wait()
            job.finish()
        finally:
            self._staging.discard()

    def _inbox(
        self, table: Table, order_col: Column | None, file_format: str, columns: str
    ) -> str:
        df = read_table(self.spark, self.folder, table)
        order_col = col(table.order) if order_col is None else order_col
        splits, row_count = _split_by_range(df, order_col, self.deliveries)
        # Write several files even for a small batch, so that the job reads it in parallel.
        rows_per_file = max(
            _MIN_FILE_ROWS,
            row_count // (self.deliveries * self.spark.sparkContext.defaultParallelism),
        )
        staging = self._staging.location
        source = _ReplaySource(
            staging / f"{table.name}-{len(self._inboxes)}",
            [ManagedFolder(staging) for _ in splits],
        )
        source.folder.make_folder()
        with BackgroundTasks(self.spark) as background:
            for split_df, batch_dir in zip(splits, source.deliveries):
                writer = (
                    split_df.select(columns)
                    .write.mode("append")
                    .option("maxRecordsPerFile", rows_per_file)
                )
                background.start(
                    writer.format(file_format).save, batch_dir.location.path
                )
        self._inboxes.append(source)
        return source.folder.path


def _split_by_range(
    df: DataFrame, order_col: Column, num_splits: int
) -> tuple[list[DataFrame], int]:
    """Split ``df`` into ``num_splits`` equal-width ranges of ``order_col``. Return the splits and total row count."""
    low, high, row_count = (
        value or 0
        for value in df.agg(F.min(order_col), F.max(order_col), count("*")).first()
    )
    boundaries = [
        low + (high + 1 - low) * i // num_splits for i in range(num_splits + 1)
    ]
    return [
        df.filter(order_col.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ], row_count
