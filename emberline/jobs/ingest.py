"""Jobs that ingest readings from files, sockets or multiple sources at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from emberline.functions.numbers import floor_divide
from emberline.jobs.common import run_operator, transform_records, write_to_sinks
from emberline.model import MAX_CLOCK_LEAD
from emberline.operators.latest import first_occurrences
from emberline.operators.numbering import number_file_lines, number_lines
from emberline.operators.parsing import (
    IS_GOOD,
    get_rejected_records,
    full_readings,
    get_valid_records,
    parse_lines,
    decode_payload,
    reject_future_records,
    filter_valid_readings,
)
from emberline.operators.routing import union_streams
from emberline.sinks.base import Batch, Sink
from emberline.sources.files import read_lines, stream_file_lines
from emberline.sources.socket import stream_socket_lines
from emberline.sources.topics import filter_by_topic
from emberline.streaming.runner import Job, Run, start_stateful


def ingest_files(
    spark: SparkSession,
    folder: str,
    output: Sink,
    rejects: Sink,
    *,
    strict: bool = False,
) -> None:
    """Parse raw sensor files into typed readings. Invalid lines go to ``rejects``, or fail the job in strict mode."""
    # The input can be arbitrarily large, so it is read once per output instead of being cached.
    parsed_df = parse_lines(read_lines(spark, folder), strict=strict)
    write_to_sinks(
        Batch.unique(),
        (output, get_valid_records(parsed_df)),
        (rejects, get_rejected_records(parsed_df)),
    )


def land_files(spark: SparkSession, folder: str, output: Sink, *, run: Run) -> Job:
    """Store lines from incoming text files with sequence numbers and timestamps for downstream line-based jobs.

    Files in the same micro-batch are processed in filename order.
    """
    return run_operator(
        stream_file_lines(spark, folder), number_file_lines, output, run=run, order=()
    )


def land_lines(lines: DataFrame, output: Sink, *, run: Run) -> Job:
    """Store lines from a non-replayable source with sequence numbers for downstream line-based jobs."""
    return run_operator(lines, number_lines, output, run=run, order=())


def ingest_socket(
    spark: SparkSession, host: str, port: int, output: Sink, *, run: Run
) -> Job:
    """Store lines from a TCP socket with sequence numbers and timestamps for downstream line-based jobs."""
    if run.every is None:
        raise ValueError(
            "a socket has no backlog to work off; run this job with an interval"
        )
    return land_lines(stream_socket_lines(spark, host, port), output, run=run)


def parse_readings(
    lines: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    max_lead: int | None = MAX_CLOCK_LEAD,
) -> Job:
    """Parse landed lines into full readings for the downstream window, alert and trace jobs.

    Lines that are invalid, or whose event time is more than ``max_lead`` seconds after arrival, go to ``rejects``.
    """
    return transform_records(
        reject_future_records(parse_lines(lines), max_lead),
        full_readings,
        output,
        rejects,
        run,
    )


def merge_sources(
    lines: DataFrame,
    messages: DataFrame,
    feed: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    topic: str = "sensor",
) -> Job:
    """Union a line stream, a topic and the millisecond feed into one readings table with an ``origin`` column."""
    raw_df = union_streams(
        lines.select(lit("lines").alias("origin"), "seq", "line"),
        filter_by_topic(messages, topic).withColumn("origin", lit("topic")),
    )
    typed_df = feed.select(
        lit("feed").alias("origin"),
        lit(True).alias(IS_GOOD),
        "id",
        floor_divide(col("epoch_ms"), 1000).alias("epoch_s"),
        "temperature",
    )
    parsed_df = union_streams(
        parse_lines(raw_df, coalesce("line", decode_payload())), typed_df
    )
    columns = ["origin", "id", "epoch_s", "temperature"]
    return transform_records(
        parsed_df, lambda valid_df: valid_df.select(columns), output, rejects, run
    )


def drop_resent(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """Deduplicate readings by sensor, event time and temperature, keeping the first arrival, with no lateness limit."""
    deduped_df = first_occurrences(
        filter_valid_readings(readings), ["id", "epoch_s", "temperature"]
    )
    return start_stateful(
        deduped_df,
        lambda batch_df, batch, _: output.write(batch_df, batch),
        run,
        updating=True,
    )
