"""Archive and export queries, which read their results back from the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, unix_seconds

from emberline.functions.numbers import floor_to
from emberline.jobs import archives as jobs
from emberline.model import FEED_READINGS, READING_RECORD, READINGS, SENSOR_LINES
from emberline.queries.shared_sql import (
    VALID_LINES_SQL,
    floor_sql,
    long_record_sql,
    short_record_sql,
)
from emberline.sinks.files import BUCKET, read_bucketed_lines, read_csv_export
from emberline.sources.files import read_table
from emberline.storage import new_scratch_path
from emberline.streaming.replay import Replay
from emberline.streaming.runner import Run

_BUCKET_SQL = "strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d--%H') AS bucket"

FEED_TO_HOURLY_PARQUET_SQL = (
    f"SELECT seq, {_BUCKET_SQL}, id, epoch_ms, temperature FROM feed_readings"
)


def feed_to_hourly_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the fast feed as Parquet partitioned by arrival hour and read it back."""
    replay = Replay(spark, folder)
    archive_path = replay.path("archive")
    replay.play(jobs.archive_by_arrival, replay.stream(FEED_READINGS), archive_path)
    archived_df = spark.read.schema(f"{FEED_READINGS.schema}, {BUCKET} STRING").parquet(
        archive_path
    )
    return archived_df.select("seq", BUCKET, "id", "epoch_ms", "temperature")


LINES_TO_HOURLY_TEXT_SQL = (
    f"SELECT {_BUCKET_SQL}, {short_record_sql()} AS line FROM {VALID_LINES_SQL}"
)


def lines_to_hourly_text(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a line stream's readings as text partitioned by arrival hour and read them back."""
    replay = Replay(spark, folder)
    archive_path = replay.path("archive")
    replay.play(
        jobs.archive_lines_as_text,
        replay.stream(SENSOR_LINES),
        archive_path,
        replay.table("rejects"),
    )
    return read_bucketed_lines(spark, archive_path)


ROLLING_TEXT_FILES_SQL = f"""
SELECT {long_record_sql("translate(id, chr(13) || chr(10), '  ')")} AS line FROM readings
"""


def rolling_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings to files of at most 100,000 lines; return each line and its file name (which the SQL omits)."""
    replay = Replay(spark, folder)
    output_path = replay.path("files")
    replay.play(
        jobs.write_rolling_text,
        replay.stream(READINGS),
        output_path,
        max_file_rows=100_000,
    )
    return spark.read.text(output_path).select(
        "_metadata.file_name", col("value").alias("line")
    )


CSV_OVERWRITE_EXPORT_SQL = "SELECT id, epoch_s, temperature FROM readings"


def csv_overwrite_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings to CSV, overwrite them with a second export and read the result back."""
    readings = read_table(spark, folder, READINGS)
    export_path = (new_scratch_path(spark, "export") / "readings").path
    jobs.export_readings(readings, export_path)
    jobs.export_readings(readings, export_path, overwrite=True)
    return read_csv_export(spark, export_path, READING_RECORD)


ARCHIVE_BY_EVENT_HOUR_SQL = f"""
SELECT hour_s, count(*) AS cnt, count(DISTINCT id) AS sensors, count(*) FILTER (arrival_hour <> hour_s) AS moved_cnt
FROM (SELECT id, {floor_sql("epoch_s", 3600)} AS hour_s,
             {floor_sql("epoch_us(arrived_at)", 3_600_000_000)} // 1000000 AS arrival_hour
      FROM readings WHERE epoch_s IS NOT NULL)
GROUP BY hour_s
"""


def archive_by_event_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition an archive by event hour; count each hour's rows, sensors and rows that arrived in another hour."""
    replay = Replay(spark, folder)
    arrival_path = replay.path("by_arrival")
    event_path = replay.path("by_event")
    replay.play(jobs.archive_by_arrival, replay.stream(READINGS), arrival_path)
    rewrite_run = Run(replay.path("rewrite"))
    jobs.rewrite_by_event_hour(
        spark, arrival_path, event_path, replay.path("undated"), run=rewrite_run
    ).wait()

    rewritten_df = spark.read.schema(
        f"{READINGS.schema}, {jobs.EVENT_HOUR} BIGINT"
    ).parquet(event_path)
    hour_differs = floor_to(unix_seconds("arrived_at"), 3600) != col(jobs.EVENT_HOUR)
    return rewritten_df.groupBy(jobs.EVENT_HOUR).agg(
        count("*").alias("cnt"),
        count_distinct("id").alias("sensors"),
        count_if(hour_differs).alias("moved_cnt"),
    )
