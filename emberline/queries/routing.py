"""Queries for filters, splits, unions, named tables and row-level user-defined functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.jobs import routing as jobs
from emberline.model import READINGS, SENSOR_LINES
from emberline.operators.custom import map_rows
from emberline.operators.parsing import get_valid_records
from emberline.operators.recipes import TemperatureLabel
from emberline.operators.routing import (
    union_streams,
    build_status_feed,
    tag_high_low,
    union_selections,
    filter_by_id_prefix,
)
from emberline.queries.inputs import (
    SENSOR_ID,
    write_text_files,
    replay_job,
    load_valid_readings,
)
from emberline.queries.shared_sql import (
    VALID_CSV_LINES_SQL,
    VALID_LINES_SQL,
    VALID_READINGS_SQL,
    tokens_sql,
)
from emberline.sinks.tables import AppendTable
from emberline.sources.files import read_table
from emberline.storage import new_scratch_path
from emberline.streaming.replay import Replay

ID_PREFIX_FILTER_SQL = "SELECT seq, id, epoch_s, temperature FROM readings WHERE starts_with(id, 'sensor_1')"


def id_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose sensor id starts with ``sensor_1``."""
    return filter_by_id_prefix(read_table(spark, data_dir, READINGS), SENSOR_ID).drop(
        "arrived_at"
    )


SPLIT_SELECT_UNION_SQL = """
SELECT seq, unnest([if(temperature > 30 AND NOT isnan(temperature), 'high', 'low'), 'all']) AS selection,
       id, epoch_s, temperature
FROM readings
"""


def split_select_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high, low and all readings by tag and union the selections, keeping duplicates."""
    tagged_df = tag_high_low(read_table(spark, data_dir, READINGS))
    selections = {"high": ["high"], "low": ["low"], "all": ["high", "low"]}
    return union_selections(tagged_df, selections, "selection").select(
        "seq", "selection", "id", "epoch_s", "temperature"
    )


TEMPERATURE_STATUS_FEED_SQL = f"""
SELECT seq, id, if(temperature > 30, temperature, NULL) AS temperature,
       if(temperature > 30, 'warning', 'healthy') AS status
FROM {VALID_LINES_SQL}
"""


def temperature_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a stream of raw lines into a feed of ``warning`` and ``healthy`` statuses."""
    replay = Replay(spark, data_dir)
    sink = replay.table("feed")
    replay.play(
        jobs.publish_status, replay.stream(SENSOR_LINES), sink, replay.table("rejects")
    )
    return sink.read(spark)


TEMPERATURE_STATUS_HISTORY_SQL = f"""
SELECT seq, id, temperature, if(temperature > 30, 'warning', 'normal') AS status FROM {VALID_READINGS_SQL}
"""


def temperature_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored reading as ``warning`` or ``normal``, keeping its temperature."""
    return build_status_feed(
        load_valid_readings(spark, data_dir), low_status="normal", show_low=True
    )


THRESHOLD_SIDE_OUTPUT_SQL = f"""
SELECT seq, if(temperature > 30, 'main', 'low') AS route, id, epoch_s, temperature FROM {VALID_LINES_SQL}
"""


def threshold_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records routed to the main output (above 30 degrees) and to the side output."""
    replay = Replay(spark, data_dir)
    sinks = {route: replay.table(route) for route in ("main", "low")}
    replay.play(
        jobs.split_by_threshold,
        replay.stream(SENSOR_LINES),
        **sinks,
        rejects=replay.table("rejects"),
    )
    routed_dfs = [
        sink.read(spark).withColumn("route", lit(route))
        for route, sink in sinks.items()
    ]
    return union_streams(*routed_dfs).select(
        "seq", "route", "id", "epoch_s", "temperature"
    )


SQL_OVER_STREAM_SQL = (
    f"SELECT id, temperature FROM {VALID_LINES_SQL} WHERE id = 'sensor_1'"
)


def sql_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one sensor's temperatures with SQL from a line stream registered as a view."""
    replay = Replay(spark, data_dir)
    sink = replay.table("selected")
    replay.play(
        jobs.select_sensor,
        replay.stream(SENSOR_LINES),
        sink,
        replay.table("rejects"),
        sensor=SENSOR_ID,
    )
    return sink.read(spark)


CSV_TABLE_QUERY_SQL = (
    f"SELECT id, temperature AS temp FROM {VALID_CSV_LINES_SQL} WHERE id = 'sensor_1'"
)


def csv_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sensor's rows from a CSV table, passing each to a callback that counts them."""
    row_count = spark.sparkContext.accumulator(0)
    input_path = write_text_files(spark, data_dir, SENSOR_LINES)
    rejects_sink = AppendTable(new_scratch_path(spark, "rejects").path)
    return jobs.query_csv_table(
        spark, input_path, lambda row: row_count.add(1), rejects_sink, sensor=SENSOR_ID
    )


CSV_TABLE_EXPORT_SQL = (
    f"SELECT id, temperature FROM {VALID_CSV_LINES_SQL} WHERE id = 'sensor_1'"
)


def csv_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one sensor's temperatures from one CSV table to another and return the exported rows."""
    replay = Replay(spark, data_dir)
    source = replay.text_folder(SENSOR_LINES)
    target = replay.path("temperatures")
    replay.play(
        jobs.export_csv_table,
        spark,
        source,
        target,
        replay.table("rejects"),
        sensor=SENSOR_ID,
    )
    return get_valid_records(jobs.temperature_table(target).parsed(spark)).drop("line")


_UTF16_UNITS_SQL = """flatten(list_transform(regexp_extract_all({text}, '(?s).'), lambda c:
  if(unicode(c) > 65535, [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024], [unicode(c)])))"""

ID_HASH_FUNCTION_SQL = f"""
SELECT seq, id, epoch_s,
       if(id IS NULL, NULL, ((code * 23 - 10000 + 2147483648) % 4294967296 - 2147483648)::INT) AS id_hash
FROM (SELECT *, list_reduce([0::BIGINT] || {_UTF16_UNITS_SQL.format(text="id")},
                            lambda h, u: (h * 31 + u) % 4294967296) AS code
      FROM readings)
"""


def id_hash_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a user-defined hash of the sensor id to each streamed reading."""
    return replay_job(spark, data_dir, jobs.hash_ids, deliveries=1)


LATERAL_ID_SPLIT_SQL = f"""
SELECT *, len({_UTF16_UNITS_SQL.format(text="word")})::INT AS word_length
FROM (SELECT seq, generate_subscripts(words, 1)::INT AS pos, id, epoch_s, unnest(words) AS word
      FROM (SELECT *, {tokens_sql("id", "_")} AS words FROM readings))
"""


def lateral_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each streamed reading's id into words using a lateral join with a table function."""
    return replay_job(spark, data_dir, jobs.split_ids, deliveries=1)


MAPPER_WITH_LIFECYCLE_SQL = "SELECT seq, id || ' temperature' AS label FROM readings"


def mapper_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading using a user-defined mapper with setup and teardown hooks."""
    return map_rows(read_table(spark, data_dir, READINGS), TemperatureLabel())


def processing_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a processing-time column to a stream of readings."""
    return replay_job(spark, data_dir, jobs.stamp_processing_time, deliveries=1)
