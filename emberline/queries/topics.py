"""Queries that run the topic jobs. The stored message log is the source, and published messages are written to a table
with the schema that the Kafka writer expects."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from emberline.jobs import topics as jobs
from emberline.model import GROUP_OFFSETS, TOPIC_MESSAGES
from emberline.operators.routing import union_streams
from emberline.operators.windows import START
from emberline.queries.inputs import SENSOR_ID, SENSOR_TOPIC
from emberline.queries.shared_sql import (
    VALID_MESSAGES_SQL,
    SENSOR_MESSAGES_SQL,
    decimal_text_sql,
    floor_sql,
    long_record_sql,
    parsed_csv_sql,
    short_record_sql,
)
from emberline.sinks.topics import decode_messages
from emberline.sources.files import read_lines, read_table
from emberline.sources.topics import (
    RESET_POLICIES,
    resolve_starting_offsets,
    get_committed_offsets,
)
from emberline.streaming.replay import Replay
from emberline.streaming.runner import Job

CONSUMER_GROUP = "consumer-group"

TOPIC_TO_TEXT_FILES_SQL = rf"""
SELECT {long_record_sql()} AS line FROM {VALID_MESSAGES_SQL} WHERE NOT regexp_matches(id, '[\r\n]')
"""


def topic_to_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sensor topic to text files and return their lines."""
    replay = Replay(spark, data_dir)
    output_path = replay.path("files")
    replay.play(
        jobs.write_topic_to_text,
        replay.stream(TOPIC_MESSAGES),
        output_path,
        replay.table("rejects"),
    )
    return read_lines(spark, output_path)


TOPIC_TO_TOPIC_RECORDS_SQL = f"""
SELECT partition_no, msg_offset, 'sinktest' AS out_topic, {short_record_sql()} AS out_text FROM {VALID_MESSAGES_SQL}
"""


def topic_to_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor topic's readings to a second topic as text records and return the messages."""
    return _run_and_read_published(Replay(spark, data_dir), jobs.relay_records)


TOPIC_CSV_FILTER_SQL = f"""
SELECT partition_no, msg_offset, 'sinktest' AS out_topic, id || ',' || {decimal_text_sql("temperature")} AS out_text
FROM {parsed_csv_sql(SENSOR_MESSAGES_SQL)} WHERE id = 'sensor_1'
"""


def topic_csv_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one sensor's readings to a second topic as CSV and return the messages."""
    return _run_and_read_published(
        Replay(spark, data_dir), jobs.relay_sensor_csv, sensor=SENSOR_ID
    )


TOPIC_ALERT_FEED_SQL = f"""
SELECT partition_no, msg_offset, kind, id, temperature, last_temperature
FROM (SELECT *, unnest(['warning', 'jump']) AS kind
      FROM (SELECT *, lag(temperature) OVER (PARTITION BY partition_no, id ORDER BY msg_offset) AS last_temperature
            FROM {VALID_MESSAGES_SQL}))
WHERE if(kind = 'warning', temperature > 30, abs(temperature - last_temperature) > 10)
"""


def topic_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor topic's ``warning`` and ``jump`` alerts, parsed from the published JSON messages."""
    alert = from_json(
        "out_text",
        "kind STRING, id STRING, temperature DOUBLE, last_temperature DOUBLE",
    )
    published_df = _run_and_read_published(
        Replay(spark, data_dir), jobs.publish_topic_alerts
    )
    return published_df.withColumn("alert", alert).select(
        "partition_no", "msg_offset", "alert.*"
    )


def _run_and_read_published(
    replay: Replay, job: Callable[..., Job], **job_kwargs: str
) -> DataFrame:
    sink = replay.table("published")
    replay.play(
        job,
        replay.stream(TOPIC_MESSAGES),
        sink,
        replay.table("rejects"),
        topic=SENSOR_TOPIC,
        **job_kwargs,
    )
    return decode_messages(sink.read(replay.spark))


TOPIC_WINDOW_UPSERT_SQL = f"""
SELECT id, {floor_sql("epoch_s", 10)} AS start_s, count(*) AS cnt, avg(temperature) AS avg_temperature
FROM {VALID_MESSAGES_SQL} GROUP BY ALL
"""


def topic_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's count and mean per 10-second window from the sensor topic and return the table."""
    replay = Replay(spark, data_dir)
    sink = replay.keyed_table("means", "id", START)
    replay.play(
        jobs.keep_topic_window_means,
        replay.stream(TOPIC_MESSAGES),
        sink,
        replay.table("rejects"),
        size=10,
    )
    return sink.read(spark)


TOPIC_RESUME_FROM_OFFSETS_SQL = f"""
SELECT reset_policy, partition_no, msg_offset, line AS text
FROM (SELECT *, unnest(['latest', 'earliest']) AS reset_policy FROM {SENSOR_MESSAGES_SQL})
LEFT JOIN (SELECT * FROM group_offsets WHERE group_id = 'consumer-group' AND topic = 'sensor') USING (partition_no)
WHERE coalesce(msg_offset >= next_offset, reset_policy = 'earliest')
"""


def topic_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a consumer group receives when resuming from committed offsets, for each reset policy."""
    message_log_df = read_table(spark, data_dir, TOPIC_MESSAGES)
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, GROUP_OFFSETS), CONSUMER_GROUP, SENSOR_TOPIC
    )

    def consume(reset_policy: str) -> DataFrame:
        replay = Replay(spark, data_dir)
        text_sink = replay.table("texts")
        offsets_sink = replay.keyed_table(
            "offsets", "group_id", "topic", "partition_no"
        )
        starting_offsets = resolve_starting_offsets(
            message_log_df, SENSOR_TOPIC, committed_offsets, reset_policy
        )
        stream_df = replay.stream(TOPIC_MESSAGES)
        replay.play(
            jobs.consume_as_group,
            stream_df,
            text_sink,
            offsets_sink,
            group=CONSUMER_GROUP,
            positions=starting_offsets,
        )
        return text_sink.read(spark).select(
            lit(reset_policy).alias("reset_policy"), "*"
        )

    return union_streams(*map(consume, RESET_POLICIES))
