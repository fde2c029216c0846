"""Helpers that load or replay a stored table as job input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from emberline.model import READINGS, Table
from emberline.operators.parsing import filter_valid_readings
from emberline.sources.files import read_table
from emberline.storage import new_scratch_path
from emberline.streaming.replay import DELIVERIES, Replay
from emberline.streaming.runner import Job

SENSOR_ID = "sensor_1"
SENSOR_TOPIC = "sensor"


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings table and drop invalid rows."""
    return filter_valid_readings(read_table(spark, data_dir, READINGS))


def write_text_files(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Write the raw lines of ``table`` as UTF-8 text files to a new scratch directory and return its path."""
    path = new_scratch_path(spark, "lines").path
    read_table(spark, data_dir, table).select("line").write.text(path)
    return path


def replay_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Job],
    table: Table = READINGS,
    *,
    by_arrival_clock: bool = False,
    deliveries: int = DELIVERIES,
    **job_kwargs,
) -> DataFrame:
    """Replay ``table`` through a single-input, single-output job and return the rows it appends."""
    replay = Replay(spark, data_dir, deliveries)
    stream_df = replay.stream(
        table, unix_millis("arrived_at") if by_arrival_clock else None
    )
    sink = replay.table("output")
    replay.play(job, stream_df, sink, **job_kwargs)
    return sink.read(spark)
