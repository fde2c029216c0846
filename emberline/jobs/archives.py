"""Jobs that write readings to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.numbers import floor_to
from emberline.functions.records import (
    LONG_RECORD_TEMPLATE,
    SHORT_RECORD_TEMPLATE,
    format_record_line,
    format_record,
)
from emberline.functions.times import HOUR_FORMAT, time_bucket
from emberline.jobs.common import start_rejects_stream
from emberline.model import READINGS
from emberline.operators.parsing import get_valid_records, parse_lines
from emberline.operators.routing import split_by_condition
from emberline.sinks.base import Sink
from emberline.sinks.files import BUCKET, export_csv, stream_to_files
from emberline.sources.files import require_columns, stream_parquet
from emberline.streaming.runner import Job, Run

EVENT_HOUR = "hour_s"


def archive_by_arrival(
    rows: DataFrame, archive: str, *, run: Run, layout: str = HOUR_FORMAT
) -> Job:
    """Archive a stream as Parquet, exactly once, partitioned by arrival time (hourly by default)."""
    bucketed_df = rows.withColumn(BUCKET, time_bucket(col("arrived_at"), layout))
    return stream_to_files(bucketed_df, archive, run, folders_by=[BUCKET])


def archive_lines_as_text(
    lines: DataFrame, folder: str, rejects: Sink, *, run: Run, layout: str = HOUR_FORMAT
) -> Job:
    """Parse a line stream and write the readings as text, partitioned by arrival time (hourly by default)."""
    parsed_df = parse_lines(lines)
    bucket = time_bucket(col("arrived_at"), layout).alias(BUCKET)
    records_df = get_valid_records(parsed_df).select(
        format_record(SHORT_RECORD_TEMPLATE), bucket
    )
    return stream_to_files(
        records_df, folder, run.branch("files"), "text", [BUCKET]
    ) + start_rejects_stream(parsed_df, rejects, run)


def write_rolling_text(
    readings: DataFrame, folder: str, *, run: Run, max_file_rows: int = 1_000_000
) -> Job:
    """Write readings as text to one directory, rolling over to a new file after ``max_file_rows`` lines."""
    return stream_to_files(
        readings.select(format_record_line(LONG_RECORD_TEMPLATE)),
        folder,
        run,
        "text",
        max_file_rows=max_file_rows,
    )


def rewrite_by_event_hour(
    spark: SparkSession, archive: str, target: str, undated: str, *, run: Run
) -> Job:
    """Copy an archive of readings, partitioning by event hour so that queries find late data in the right partition.

    Rows without an event time are written to ``undated``. Each run copies only the files added since the last run.
    """
    require_columns(spark, archive, READINGS)
    readings_df = stream_parquet(spark, archive, READINGS.schema)
    dated_df, undated_df = split_by_condition(readings_df, col("epoch_s").isNotNull())
    hourly_df = dated_df.withColumn(EVENT_HOUR, floor_to(col("epoch_s"), 3600))
    rewrite_job = stream_to_files(
        hourly_df, target, run.branch("dated"), folders_by=[EVENT_HOUR]
    )
    return rewrite_job + stream_to_files(undated_df, undated, run.branch("undated"))


def export_readings(
    history: DataFrame, folder: str, *, overwrite: bool = False
) -> str | None:
    """Export stored readings as headerless CSV. If a previous export is replaced, return its backup path."""
    return export_csv(history.select("id", "epoch_s", "temperature"), folder, overwrite)
