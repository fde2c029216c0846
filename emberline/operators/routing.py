"""Filter, tag, split and union rows, and add time attributes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    col,
    current_timestamp,
    explode,
    lit,
    unix_millis,
    unix_seconds,
    when,
)

from emberline.functions.numbers import is_above
from emberline.functions.times import to_timestamp
from emberline.model import ARRIVAL_CLOCK, HIGH_TEMPERATURE

TAGS = "tags"

SENSOR_TEMPERATURES_SQL = (
    "SELECT id, temperature FROM IDENTIFIER(:table) WHERE id = :sensor"
)


def select_sensor_temperatures(readings: DataFrame, sensor_id: str) -> DataFrame:
    """Select ``id`` and ``temperature`` for a single sensor."""
    return readings.filter(col("id") == sensor_id).select("id", "temperature")


def select_sensor_temperatures_by_sql(
    spark: SparkSession, table: str, sensor_id: str
) -> DataFrame:
    """Run the SQL equivalent of :func:`select_sensor_temperatures` against a named table or stream."""
    return spark.sql(
        SENSOR_TEMPERATURES_SQL, args={"table": table, "sensor": sensor_id}
    )


def filter_by_id_prefix(readings: DataFrame, prefix: str) -> DataFrame:
    """Return the rows whose ``id`` starts with the literal ``prefix``."""
    return readings.filter(col("id").startswith(prefix))


def tag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``tags`` column with the names of all rules that each row matches."""
    matched_tags = array(
        *[when(rule, tag).otherwise("") for tag, rule in rules.items()]
    )
    return df.withColumn(TAGS, array_remove(matched_tags, ""))


def filter_by_tags(tagged_df: DataFrame, *tags: str) -> DataFrame:
    """Return the rows that have any of ``tags``. A row matching several tags appears only once."""
    return tagged_df.filter(arrays_overlap(TAGS, lit(list(tags)))).drop(TAGS)


def union_selections(
    tagged_df: DataFrame, selections: Mapping[str, Sequence[str]], label_col: str
) -> DataFrame:
    """Union several labeled :func:`filter_by_tags` selections in one pass, with each row's label in ``label_col``."""
    matched_labels = [
        when(arrays_overlap(TAGS, lit(list(tags))), label)
        for label, tags in selections.items()
    ]
    return (
        tagged_df.withColumn(label_col, explode(array(*matched_labels)))
        .dropna(subset=label_col)
        .drop(TAGS)
    )


def tag_high_low(readings: DataFrame, threshold: float = HIGH_TEMPERATURE) -> DataFrame:
    """Tag each row ``high`` or ``low``. Null, NaN and values equal to the threshold are ``low``."""
    is_high = is_above(col("temperature"), threshold)
    return tag_rows(readings, {"high": is_high, "low": ~is_high})


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the rows matching ``condition`` and a side output of the rows where it is false or null."""
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_status_feed(
    readings: DataFrame,
    threshold: float = HIGH_TEMPERATURE,
    low_status: str = "healthy",
    show_low: bool = False,
) -> DataFrame:
    """Assign the status ``warning`` to high readings and ``low_status`` to the rest.

    Low readings have a null temperature unless ``show_low`` is set.
    """
    high_df, low_df = split_by_condition(
        readings, is_above(col("temperature"), threshold)
    )
    warnings_df = high_df.select(
        "seq", "id", "temperature", lit("warning").alias("status")
    )
    low_status_df = low_df.select(
        "seq",
        "id",
        *(["temperature"] if show_low else []),
        lit(low_status).alias("status"),
    )
    return union_streams(warnings_df, low_status_df)


def with_event_time(
    df: DataFrame, epoch_col: str, unit: str, output_col: str = "ts"
) -> DataFrame:
    """Add a timestamp for ``withWatermark`` from ``epoch_col``, in seconds (``"s"``) or milliseconds (``"ms"``)."""
    return df.withColumn(output_col, to_timestamp(col(epoch_col), unit))


def with_arrival_clock(df: DataFrame) -> DataFrame:
    """Add ``arrived_at`` in epoch milliseconds as the time column of :data:`emberline.model.ARRIVAL_CLOCK`."""
    return df.withColumn(ARRIVAL_CLOCK.time, unix_millis("arrived_at"))


def with_processing_time(df: DataFrame, output_col: str = "pt") -> DataFrame:
    """Add the processing time as a timestamp and as a string of epoch seconds.

    All rows in a micro-batch share one timestamp, which stays the same if the batch is retried.
    """
    timestamped_df = df.withColumn(output_col, current_timestamp())
    return timestamped_df.withColumn(
        f"{output_col}_text", unix_seconds(output_col).cast("string")
    )
