"""Run streaming jobs that can be stopped and resumed from a checkpoint."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.model import SENSOR
from emberline.plans.ordering import validate_batch_order
from emberline.plans.state import State
from emberline.session import default_settings, is_local_mode, get_shuffle_partitions
from emberline.sinks.base import Batch
from emberline.storage import SharedPath, cached, materialize, working_folder
from emberline.streaming.state import SnapshotStore

_log = logging.getLogger(__name__)

# Default configuration for streaming queries. Session settings take precedence.
_STREAM_DEFAULTS = {
    # Keep Spark's state store off-heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached only briefly, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unlike the legacy INT96 encoding, this one has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Job:
    """One or more running streaming queries. ``a + b`` combines two jobs into one."""

    queries: tuple[StreamingQuery, ...]
    closers: tuple[Callable[[], None], ...] = ()

    def __add__(self, other: "Job") -> "Job":
        return Job(self.queries + other.queries, self.closers + other.closers)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries immediately. Restarting the job with the same checkpoint resumes it."""
        for query in self.queries:
            query.stop()

    def finish(self) -> None:
        """Signal end of input: process available data, stop, and flush results still waiting for the watermark."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()
        self.wait()
        for close in self.closers:
            close()


@dataclass(frozen=True)
class Run:
    """A job's run configuration: its checkpoint location and trigger interval, for example ``"10 seconds"``.

    Without an interval, the job processes available data and stops, which suits scheduled runs. Micro-batches are
    cached because stateful operators scan them several times; disable ``cache_input`` if they are too large to cache.
    """

    checkpoint: str
    every: str | None = None
    cache_input: bool = True

    def branch(self, name: str) -> "Run":
        """Return the configuration for one query of a multi-query job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def holding(self, df: DataFrame) -> AbstractContextManager:
        """Return a context manager that caches the micro-batch if ``cache_input`` is enabled."""
        return cached(df) if self.cache_input else nullcontext()

    @contextmanager
    def computed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Fully materialize ``df`` once: in the cache if ``cache_input`` is enabled, otherwise in a temporary table."""
        if self.cache_input:
            # Coalescing drops a sort-based aggregate's ordering, which Spark 4.1 fails to cache, without a shuffle.
            with cached(
                df.coalesce(get_shuffle_partitions(df.sparkSession))
            ) as cached_df:
                cached_df.write.format("noop").mode("append").save()
                yield cached_df
        else:
            with working_folder(
                SharedPath(df.sparkSession, self.checkpoint)
            ) as temp_dir:
                yield materialize(df, temp_dir / "rows")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> Job:
        """Start ``writer``, resuming from the checkpoint if it exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = dict(_STREAM_DEFAULTS)
        if is_local_mode(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, defaults):
            return Job(
                (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger)
                    .start(),
                )
            )


def start_batches(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None], run: Run
) -> Job:
    """Pass each micro-batch of an append-only stream to ``handler``, such as a sink's ``write`` method."""
    return _start(stream, handler, run, "append")


def start_updates(
    aggregate: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    run: Run,
    mode: str = "update",
) -> Job:
    """Pass the output of a query using Spark's state store to ``handler``. The default ``mode`` emits changed rows."""

    def materialize_and_handle(batch_df: DataFrame, batch: Batch) -> None:
        # Evaluating the batch updates Spark's state, so it must happen exactly once, whatever ``handler`` reads.
        with run.computed(batch_df) as changes_df:
            handler(changes_df, batch)

    return _start(aggregate, materialize_and_handle, run, mode)


def start_stateful(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch, State], None],
    run: Run,
    *,
    order: Sequence[str] = SENSOR.by_arrival,
    holds_rows: bool = False,
    updating: bool = False,
    costly: bool = False,
) -> Job:
    """Pass each micro-batch to ``handler`` along with the operator state from the previous batch.

    A micro-batch fails before anything is written unless its rows sort after all earlier rows by ``order``.

    Set ``holds_rows`` if results wait for the watermark: :meth:`Job.finish` then calls ``handler`` once more with an
    empty batch and a closing state. Set ``updating`` if ``stream`` is an aggregate. Set ``costly`` if it is expensive
    to compute: an uncached batch is then materialized once instead of being recomputed on every pass.
    """
    spark = stream.sparkSession
    snapshot_store = SnapshotStore(run.checkpoint)

    def handle_with_state(batch_df: DataFrame, batch: Batch) -> None:
        with run.holding(batch_df), snapshot_store.for_batch(
            batch_df.sparkSession, batch.number
        ) as state:
            if costly and not run.cache_input:
                batch_df = state.reuse(batch_df)
            if order:
                validate_batch_order(batch_df, order, state["processed"])
            handler(batch_df, batch, state)

    job = (start_updates if updating else start_batches)(stream, handle_with_state, run)

    def flush_pending_rows() -> None:
        with snapshot_store.for_closing(spark) as (batch_id, state):
            handler(
                spark.createDataFrame([], stream.schema).limit(0),
                Batch(job.queries[0].id, batch_id),
                state,
            )

    return replace(job, closers=(flush_pending_rows,)) if holds_rows else job


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None], run: Run, mode: str
) -> Job:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        # The query ID is stored in the checkpoint, so it identifies the writer across restarts.
        handler(
            batch_df,
            Batch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )
        _log.info(
            "%s: batch %d took %.1f s",
            run.checkpoint,
            batch_id,
            time.monotonic() - start_time,
        )

    return run.start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
    )
