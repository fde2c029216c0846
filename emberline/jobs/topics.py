"""Jobs that consume a topic. Invalid messages go to the rejects sink with their partition, offset and payload."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline.functions.numbers import decimal_text
from emberline.functions.records import (
    LONG_RECORD_TEMPLATE,
    SHORT_RECORD_TEMPLATE,
    to_csv_record,
    to_json_document,
    format_record,
)
from emberline.jobs.common import (
    copy_stream,
    start_rejects_stream,
    start_validated_stateful_stream,
    transform_records,
)
from emberline.model import HIGH_TEMPERATURE, JUMP_DEGREES, READING_RECORD, Fields
from emberline.operators.alerts import warning_and_jump_alerts
from emberline.operators.parsing import (
    IS_GOOD,
    get_valid_records,
    parse_csv,
    parse_lines,
    decode_payload,
)
from emberline.operators.windows import TimeWindows, count_and_mean, summarize_windows
from emberline.plans.ordering import validate_batch_order_per_partition
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink, rename_by_position
from emberline.sinks.files import stream_to_files
from emberline.sinks.topics import as_messages
from emberline.sources.topics import (
    Broker,
    filter_from_offsets,
    filter_by_topic,
    compute_next_offsets,
    create_offsets_table,
    build_starting_offsets_option,
    get_committed_offsets,
)
from emberline.streaming.runner import Job, Run, start_stateful, start_updates

# Offsets order messages only within a partition, so a sensor's readings are compared per partition.
_PER_PARTITION = Fields(keys=("partition_no", "id"), order="msg_offset")
_TEMPERATURE_MESSAGES = "partition_no BIGINT, msg_offset BIGINT, id STRING, temp DOUBLE"


def relay_records(
    messages: DataFrame,
    producer: Sink,
    rejects: Sink,
    *,
    run: Run,
    topic: str = "sensor",
    out_topic: str = "sinktest",
) -> Job:
    """Parse a topic's readings and publish them as formatted text records to a second topic."""

    def build_messages(readings: DataFrame) -> DataFrame:
        return as_messages(readings, out_topic, format_record(SHORT_RECORD_TEMPLATE))

    return transform_records(
        _parse_messages(messages, topic), build_messages, producer, rejects, run
    )


def relay_sensor_csv(
    messages: DataFrame,
    producer: Sink,
    rejects: Sink,
    *,
    run: Run,
    sensor: str,
    topic: str = "sensor",
    out_topic: str = "sinktest",
) -> Job:
    """Read a topic as a CSV table and publish one sensor's id and temperature as CSV to another topic.

    The input and output are temporary views with explicit schemas: ``topic_readings`` and ``topic_temperatures``.
    """
    spark = messages.sparkSession
    parsed = parse_csv(
        filter_by_topic(messages, topic), READING_RECORD, decode_payload()
    )
    get_valid_records(parsed).drop("payload").createOrReplaceTempView("topic_readings")
    selected = spark.table("topic_readings").filter(col("id") == sensor).drop("epoch_s")
    rename_by_position(selected, _TEMPERATURE_MESSAGES).createOrReplaceTempView(
        "topic_temperatures"
    )
    payload = to_csv_record(col("id"), decimal_text(col("temp")))
    out_messages = as_messages(spark.table("topic_temperatures"), out_topic, payload)
    return copy_stream(
        out_messages, producer, run=run.branch("relay")
    ) + start_rejects_stream(parsed, rejects, run)


def write_topic_to_text(
    messages: DataFrame, folder: str, rejects: Sink, *, run: Run, topic: str = "sensor"
) -> Job:
    """Write a topic's readings to text files, one record per line. Messages with a line break in the id are rejected."""
    is_single_line = ~(col("id").contains("\n") | col("id").contains("\r"))
    parsed = _parse_messages(messages, topic).withColumn(
        IS_GOOD, col(IS_GOOD) & is_single_line
    )
    lines = get_valid_records(parsed).select(format_record(LONG_RECORD_TEMPLATE))
    return stream_to_files(
        lines, folder, run.branch("files"), "text"
    ) + start_rejects_stream(parsed, rejects, run)


def publish_topic_alerts(
    messages: DataFrame,
    producer: Sink,
    rejects: Sink,
    *,
    run: Run,
    topic: str = "sensor",
    out_topic: str = "alerts",
    limit: float = HIGH_TEMPERATURE,
    threshold: float = JUMP_DEGREES,
) -> Job:
    """Detect high temperatures and temperature jumps in a topic, and publish each alert as JSON to another topic."""

    def process_batch(readings: DataFrame, batch: Batch, state: State) -> None:
        validate_batch_order_per_partition(
            readings, "partition_no", "msg_offset", state["processed"]
        )
        alerts = warning_and_jump_alerts(
            readings, limit, threshold, fields=_PER_PARTITION, state=state
        )
        payload = to_json_document(
            **{
                name: col(name)
                for name in ("kind", "id", "temperature", "last_temperature")
            }
        )
        producer.write(as_messages(alerts, out_topic, payload), batch)

    return start_validated_stateful_stream(
        _parse_messages(messages, topic), rejects, process_batch, run, order=()
    )


def keep_topic_window_means(
    messages: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    topic: str = "sensor",
    size: int = 10,
) -> Job:
    """Upsert each sensor's count and mean per window into a sink keyed by ``id`` and ``start_s``.

    Late messages are never dropped, so every window stays in Spark's state store.
    """
    parsed = _parse_messages(messages, topic)
    means = summarize_windows(
        get_valid_records(parsed), TimeWindows(size), count_and_mean()
    )
    return start_updates(
        means, output.write, run.branch("windows")
    ) + start_rejects_stream(parsed, rejects, run)


def consume_as_group(
    messages: DataFrame,
    output: Sink,
    offsets: Sink,
    *,
    run: Run,
    group: str,
    topic: str = "sensor",
    positions: Mapping[int, int] | None = None,
) -> Job:
    """Write a topic's messages as text, committing the consumer group's offsets after each micro-batch.

    ``offsets`` is keyed by group, topic and partition. ``positions`` sets the starting offsets for the first run
    only; restarts resume from the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        validate_batch_order_per_partition(
            batch_df, "partition_no", "msg_offset", state["processed"]
        )
        starting_offsets = state.recall() or create_offsets_table(
            batch_df.sparkSession, positions or {}
        )
        state.keep(starting_offsets)
        consumed = filter_from_offsets(batch_df, starting_offsets)
        output.write(
            consumed.select(
                "partition_no", "msg_offset", decode_payload().alias("text")
            ),
            batch,
        )
        next_offsets = compute_next_offsets(consumed).select(
            lit(group).alias("group_id"), lit(topic).alias("topic"), "*"
        )
        offsets.write(next_offsets, batch)

    return start_stateful(
        filter_by_topic(messages, topic), process_batch, run, order=()
    )


def resume_consumer_group(
    spark: SparkSession,
    broker: Broker,
    group_offsets: DataFrame,
    output: Sink,
    offsets: Sink,
    *,
    run: Run,
    group: str,
    partitions: int,
    topic: str = "sensor",
    reset_policy: str = "latest",
) -> Job:
    """Resume consuming from a broker at a consumer group's committed offsets, writing the messages as text.

    Partitions without a committed offset start at the ``latest`` or ``earliest`` message, per ``reset_policy``.
    """
    starting_offsets = build_starting_offsets_option(
        topic,
        partitions,
        get_committed_offsets(group_offsets, group, topic),
        reset_policy,
    )
    return consume_as_group(
        broker.stream(spark, topic, starting_offsets),
        output,
        offsets,
        run=run,
        group=group,
        topic=topic,
    )


def _parse_messages(messages: DataFrame, topic: str) -> DataFrame:
    return parse_lines(filter_by_topic(messages, topic), decode_payload())
