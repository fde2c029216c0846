"""Stateless row-level jobs: routing, temporary views and UDFs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from emberline.functions.numbers import is_above
from emberline.functions.registry import (
    HASH_FACTOR,
    join_lateral,
    register_text_hash,
    register_word_split,
)
from emberline.jobs.common import (
    copy_stream,
    start_rejects_stream,
    start_validated_stream,
    transform_records,
    write_to_sinks,
)
from emberline.model import HIGH_TEMPERATURE
from emberline.operators.parsing import (
    get_rejected_records,
    get_valid_records,
    parse_lines,
)
from emberline.operators.routing import (
    split_by_condition,
    select_sensor_temperatures,
    select_sensor_temperatures_by_sql,
    build_status_feed,
    with_processing_time,
)
from emberline.sinks.base import Batch, Sink
from emberline.sinks.callbacks import CallbackSink
from emberline.sinks.files import insert_into_csv
from emberline.sources.csv_table import CsvTable
from emberline.streaming.runner import Job, Run


def publish_status(
    lines: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    threshold: float = HIGH_TEMPERATURE,
) -> Job:
    """Parse a line stream and publish a warning or healthy status per reading. Only warnings include the temperature."""
    return transform_records(
        parse_lines(lines),
        lambda readings: build_status_feed(readings, threshold),
        output,
        rejects,
        run,
    )


def split_by_threshold(
    lines: DataFrame,
    main: Sink,
    low: Sink,
    rejects: Sink,
    *,
    run: Run,
    threshold: float = HIGH_TEMPERATURE,
) -> Job:
    """Route readings above the threshold to the ``main`` sink and all others to the ``low`` sink."""

    def route_batch(readings: DataFrame, batch: Batch) -> None:
        records = readings.select("seq", "id", "epoch_s", "temperature")
        high_readings, low_readings = split_by_condition(
            records, is_above(col("temperature"), threshold)
        )
        write_to_sinks(batch, (main, high_readings), (low, low_readings))

    return start_validated_stream(parse_lines(lines), rejects, route_batch, run)


def select_sensor(
    lines: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    sensor: str,
    view: str = "sensor",
    by_sql: bool = True,
) -> Job:
    """Register a parsed line stream as a temporary view and publish one sensor's temperatures from it."""
    parsed = parse_lines(lines)
    get_valid_records(parsed).createOrReplaceTempView(view)
    selected = _query_sensor(lines.sparkSession, view, sensor, by_sql)
    return copy_stream(
        selected, output, run=run.branch("selected")
    ) + start_rejects_stream(parsed, rejects, run)


def query_csv_table(
    spark: SparkSession,
    folder: str,
    callback: Callable[[Row], None],
    rejects: Sink,
    *,
    sensor: str,
    view: str = "csv_readings",
    by_sql: bool = False,
) -> DataFrame:
    """Register CSV files as a view, invoke ``callback`` on each of one sensor's rows, and return those rows."""
    table = CsvTable(folder)
    table.declare(spark, view)
    selected = _query_sensor(spark, view, sensor, by_sql).withColumnRenamed(
        "temperature", "temp"
    )
    write_to_sinks(
        Batch.unique(),
        (CallbackSink(callback), selected),
        (rejects, get_rejected_records(table.parsed(spark))),
    )
    return selected


def export_csv_table(
    spark: SparkSession,
    folder: str,
    target: str,
    rejects: Sink,
    *,
    run: Run,
    sensor: str,
) -> Job:
    """Stream readings from a CSV table and append one sensor's temperatures to a second CSV table."""
    parsed = CsvTable(folder).parsed(spark, streaming=True)
    selected = select_sensor_temperatures(
        get_valid_records(parsed), sensor
    ).withColumnRenamed("temperature", "temp")
    insert_job = insert_into_csv(
        selected, temperature_table(target), run.branch("insert")
    )
    return insert_job + start_rejects_stream(parsed, rejects, run)


def temperature_table(path: str) -> CsvTable:
    """Return the target table of :func:`export_csv_table`."""
    return CsvTable(path, "id STRING, temperature DOUBLE")


def hash_ids(
    readings: DataFrame, output: Sink, *, run: Run, factor: int = HASH_FACTOR
) -> Job:
    """Add a hash of the sensor id to every reading. The function stays registered in SQL as ``id_hash``."""
    id_hash = register_text_hash(readings.sparkSession, "id_hash", factor)
    return copy_stream(
        readings.select("seq", "id", "epoch_s", id_hash("id").alias("id_hash")),
        output,
        run=run,
    )


def split_ids(
    readings: DataFrame, output: Sink, *, run: Run, separator: str = "_"
) -> Job:
    """Lateral join each reading to the words of its sensor id. The function stays registered in SQL as ``id_words``."""
    register_word_split(readings.sparkSession, "id_words", separator)
    words = join_lateral(readings, "id_words", "id").select(
        "seq", "pos", "id", "epoch_s", "word", "word_length"
    )
    return copy_stream(words, output, run=run)


def stamp_processing_time(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """Add a processing-time timestamp to every reading."""
    return copy_stream(
        with_processing_time(readings.select("seq", "id", "epoch_s", "temperature")),
        output,
        run=run,
    )


def _query_sensor(
    spark: SparkSession, view: str, sensor: str, by_sql: bool
) -> DataFrame:
    return (
        select_sensor_temperatures_by_sql(spark, view, sensor)
        if by_sql
        else select_sensor_temperatures(spark.table(view), sensor)
    )
