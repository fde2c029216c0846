"""Helpers for building small test inputs and feeding them to operators and jobs in micro-batches."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from emberline.model import READINGS, Table
from emberline.sinks.base import Batch, Sink
from emberline.sources.files import stream_parquet
from emberline.storage import new_scratch_path
from emberline.streaming.state import SnapshotStore
from tests.compare import rows_of
from tests.odd_tables import Reading


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = READINGS.schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_readings(
    *points: tuple, sensor: str = "a", first_seq: int = 1
) -> list[Reading]:
    """Build readings from ``(epoch_s, temperature[, sensor])`` tuples, with arrival time equal to event time."""
    return [
        Reading(
            seq,
            rest[0] if rest else sensor,
            epoch_s,
            float(temperature),
            datetime.fromtimestamp(epoch_s, UTC),
        )
        for seq, (epoch_s, temperature, *rest) in enumerate(points, first_seq)
    ]


def make_lines(*texts: str, first_seq: int = 1) -> list[tuple]:
    return [
        (seq, text, datetime.fromtimestamp(seq, UTC))
        for seq, text in enumerate(texts, first_seq)
    ]


def run_in_batches(
    spark: SparkSession,
    batches: Sequence[Sequence[Reading]],
    operator: Callable[..., DataFrame],
    close: bool = False,
) -> list[list[tuple]]:
    """Return the output of ``operator(df, state=...)`` for each batch, plus the final flush if ``close`` is set."""
    snapshot_store = SnapshotStore(new_scratch_path(spark, "checkpoint").path)
    outputs = []
    for batch_id, rows in enumerate(batches):
        with snapshot_store.for_batch(spark, batch_id) as state:
            outputs.append(rows_of(operator(make_df(spark, rows), state=state)))
    if close:
        with snapshot_store.for_closing(spark) as (_, state):
            outputs.append(rows_of(operator(make_df(spark, []), state=state)))
    return outputs


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows that the block's jobs ``read`` from files and ``shuffled``, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield totals
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # In a long-running session, Spark quickly evicts skipped stages. They did no work, so ignore them.
        if tracker.getStageInfo(stage) is None:
            continue
        attempt = status_store.lastStageAttempt(stage)
        totals.update(
            read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
        )


class StreamInputFolder:
    """A source directory that a test writes rows to while a streaming job reads from it."""

    def __init__(self, spark: SparkSession, folder: Path, table: Table = READINGS):
        self.folder, self.schema = folder, table.schema
        folder.mkdir()
        self.stream = stream_parquet(spark, str(folder), table.schema)

    def deliver(self, rows: Sequence[tuple]) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)


class FailOnceSink:
    """A sink that fails once on ``batch_id``, either before or after writing that batch to the wrapped sink."""

    def __init__(self, sink: Sink, batch_id: int, after_writing: bool):
        self.sink = sink
        self.number = batch_id
        self.after_writing = after_writing

    def write(self, df: DataFrame, batch: Batch) -> None:
        should_fail = batch.number == self.number
        if self.after_writing or not should_fail:
            self.sink.write(df, batch)
        if should_fail:
            self.number = None
            raise ConnectionError("the sink broke down")
