"""Serialize readings and results as text, CSV and JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, struct, to_json, when

from emberline.functions.numbers import decimal_text
from emberline.functions.text import format_template

# Wire formats that downstream consumers parse: a reading in short and long form, a mean, and the rising alert.
SHORT_RECORD_TEMPLATE = "SensorReading({},{},{})"
LONG_RECORD_TEMPLATE = "SensorReading1{id='{}', timestamp={}, temperature={}}"
MEAN_LABEL_TEMPLATE = "{}:{}"
RISING_ALERT_TEMPLATE = "传感器{}的温度连续{}秒连续上升"


def format_record(template: str) -> Column:
    """Format a row's ``id``, ``epoch_s`` and ``temperature`` with a record template, rendering nulls as ``null``."""
    values = (
        col("id"),
        col("epoch_s").cast("string"),
        decimal_text(col("temperature")),
    )
    return format_template(
        template, *[coalesce(value, lit("null")) for value in values]
    )


def format_record_line(template: str) -> Column:
    """Like :func:`format_record`, but replace line breaks with spaces so that each record is a single line."""
    return replace(
        replace(format_record(template), lit("\r"), lit(" ")), lit("\n"), lit(" ")
    )


def format_mean_label(key: Column, mean: Column) -> Column:
    """Format a key and its mean as ``key:mean``."""
    return format_template(MEAN_LABEL_TEMPLATE, key, mean)


def format_rising_alert(key: Column, interval_ms: int) -> Column:
    """Format the alert message for a sensor whose temperature rose continuously over an interval."""
    return format_template(RISING_ALERT_TEMPLATE, key, lit(interval_ms // 1000))


def to_csv_record(*values: Column) -> Column:
    """Build a CSV record without a line terminator, quoting only the fields that need it."""
    fields = [
        when(
            value.rlike(r'[",\r\n]'),
            format_template('"{}"', replace(value, lit('"'), lit('""'))),
        ).otherwise(value)
        for value in values
    ]
    return format_template(",".join(["{}"] * len(fields)), *fields)


def to_json_document(**fields: Column) -> Column:
    """Serialize the fields as a JSON object, preserving their types and including nulls."""
    return to_json(
        struct(*[value.alias(name) for name, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )
