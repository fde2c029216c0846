"""Ingestion queries that parse, merge and clean readings and convert their timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from emberline.functions.times import date_to_epoch_text, epoch_text_to_date
from emberline.jobs import ingest as jobs
from emberline.model import (
    FEED_READINGS,
    READINGS,
    SENSOR_LINES,
    TIME_TEXTS,
    TOPIC_MESSAGES,
    Table,
)
from emberline.operators.parsing import IS_GOOD, decode_payload
from emberline.operators.routing import union_streams, with_event_time
from emberline.queries.inputs import SENSOR_TOPIC, write_text_files, replay_job
from emberline.queries.shared_sql import (
    VALID_LINES_SQL,
    VALID_MESSAGES_SQL,
    SENSOR_MESSAGES_SQL,
    VALID_READINGS_SQL,
    floor_sql,
    parsed_lines_sql,
)
from emberline.sinks.tables import AppendTable
from emberline.sources.files import read_table
from emberline.storage import new_scratch_path
from emberline.streaming.replay import Replay

INGEST_READING_FILES_SQL = f"SELECT line, is_good, id, epoch_s, temperature FROM {parsed_lines_sql('sensor_lines')}"


def ingest_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw sensor files and return every line as either a parsed reading or a rejected record."""
    readings, rejects = (
        AppendTable(new_scratch_path(spark, name).path)
        for name in ("readings", "rejects")
    )
    jobs.ingest_files(
        spark, write_text_files(spark, folder, SENSOR_LINES), readings, rejects
    )
    flagged_dfs = [
        table.read(spark).withColumn(IS_GOOD, lit(table is readings))
        for table in (readings, rejects)
    ]
    return union_streams(*flagged_dfs).select(
        "line", IS_GOOD, "id", "epoch_s", "temperature"
    )


MERGE_READING_SOURCES_SQL = f"""
SELECT 'lines' AS origin, id, epoch_s, temperature FROM {VALID_LINES_SQL}
UNION ALL SELECT 'topic', id, epoch_s, temperature FROM {VALID_MESSAGES_SQL}
UNION ALL SELECT 'feed', id, {floor_sql("epoch_ms", 1000)} // 1000, temperature FROM feed_readings
"""


def merge_reading_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the line stream, the sensor topic and the fast feed into one table and return it."""
    merged, _ = _run_merge_sources(spark, folder)
    return merged.read(spark)


REJECTED_RECORDS_SQL = f"""
SELECT 'lines' AS origin, seq, NULL::BIGINT AS partition_no, NULL::BIGINT AS msg_offset, line AS text
FROM {parsed_lines_sql("sensor_lines")} WHERE NOT is_good
UNION ALL
SELECT 'topic', NULL, partition_no, msg_offset, line FROM {parsed_lines_sql(SENSOR_MESSAGES_SQL)} WHERE NOT is_good
"""


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines and messages rejected by the merge, each with its source, source position and raw text."""
    _, rejects = _run_merge_sources(spark, folder)
    text = coalesce("line", decode_payload()).alias("text")
    return rejects.read(spark).select(
        "origin", "seq", "partition_no", "msg_offset", text
    )


def _run_merge_sources(
    spark: SparkSession, folder: str
) -> tuple[AppendTable, AppendTable]:
    replay = Replay(spark, folder)
    merged = replay.table("merged")
    rejects = replay.table("rejects")
    sources = [
        replay.stream(table) for table in (SENSOR_LINES, TOPIC_MESSAGES, FEED_READINGS)
    ]
    replay.play(jobs.merge_sources, *sources, merged, rejects, topic=SENSOR_TOPIC)
    return merged, rejects


DROP_RESENT_READINGS_SQL = f"SELECT min(seq) AS seq, id, epoch_s, temperature FROM {VALID_READINGS_SQL} GROUP BY ALL"


def drop_resent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates caused by at-least-once delivery from a stream of readings."""
    return replay_job(spark, folder, jobs.drop_resent)


ROWTIME_ATTRIBUTE_SQL = """
SELECT 'readings' AS origin, seq, id, temperature,
       CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(epoch_s * 1000000) END AS ts
FROM readings
UNION ALL
SELECT 'feed_readings', seq, id, temperature,
       CASE WHEN epoch_ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(epoch_ms * 1000) END
FROM feed_readings
"""


def rowtime_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the epoch-second and epoch-millisecond readings, each with its event time as a timestamp."""

    def read_with_event_time(table: Table, epoch_col: str, unit: str) -> DataFrame:
        df = with_event_time(read_table(spark, folder, table), epoch_col, unit)
        return df.select(
            lit(table.name).alias("origin"), "seq", "id", "temperature", "ts"
        )

    return union_streams(
        read_with_event_time(READINGS, "epoch_s", "s"),
        read_with_event_time(FEED_READINGS, "epoch_ms", "ms"),
    )


_FORMAT_TIMESTAMP_SQL = """CASE {layout}
  WHEN 'yyyy-MM-dd HH:mm:ss' THEN strftime(instant, '%Y-%m-%d %H:%M:%S')
  WHEN 'yyyy-MM-dd--HH' THEN strftime(instant, '%Y-%m-%d--%H')
  WHEN 'yyyy/MM/dd HH:mm' THEN strftime(instant, '%Y/%m/%d %H:%M')
  WHEN 'yyyy-MM-dd' THEN strftime(instant, '%Y-%m-%d') END"""

FORMAT_EPOCH_SQL = rf"""
SELECT epoch_text, layout,
       if(epoch_text IS NULL OR epoch_text IN ('', 'null'), '',
          {_FORMAT_TIMESTAMP_SQL.format(layout="coalesce(nullif(layout, ''), 'yyyy-MM-dd HH:mm:ss')")}) AS formatted
FROM (SELECT *, CASE WHEN regexp_full_match(epoch_text, '[+-]?\d+')
                      AND try_cast(epoch_text AS BIGINT) BETWEEN -62135596800 AND 253402300799
                     THEN make_timestamp(epoch_text::BIGINT * 1000000) END AS instant
      FROM time_texts)
"""


def format_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Format epoch-second strings as dates, using the pattern in each row's ``layout`` column."""
    formatted = epoch_text_to_date(col("epoch_text"), col("layout"))
    return read_table(spark, folder, TIME_TEXTS).select(
        "epoch_text", "layout", formatted.alias("formatted")
    )


PARSE_EPOCH_SQL = f"""
SELECT date_text, layout,
       if(year(instant) >= 1 AND {_FORMAT_TIMESTAMP_SQL.format(layout="layout")} = date_text,
          epoch(instant)::BIGINT::VARCHAR, '') AS parsed
FROM (SELECT *, try_strptime(date_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d--%H', '%Y/%m/%d %H:%M', '%Y-%m-%d']) AS instant
      FROM time_texts)
"""


def parse_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Parse dates into epoch-second strings, left empty if a date is invalid or does not match its pattern."""
    parsed = date_to_epoch_text(col("date_text"), col("layout"))
    return read_table(spark, folder, TIME_TEXTS).select(
        "date_text", "layout", parsed.alias("parsed")
    )
