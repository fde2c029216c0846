"""Parse raw lines and payloads into typed rows, and separate valid records from malformed ones."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    substring,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from emberline.functions.numbers import is_finite, parse_decimal, parse_integer
from emberline.functions.text import decode_utf8, trim_blanks
from emberline.model import READING_RECORD, READINGS, SENSOR, Fields
from emberline.plans.search import with_pinned_column

IS_GOOD = "is_good"

# Matches one CSV field: either quoted, with inner quotes escaped by doubling, or unquoted up to the next comma.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'


def is_valid(fields: Fields = SENSOR) -> Column:
    """Return a predicate that is true for readings with non-null keys, a non-null time and a finite value."""
    not_null_checks = [
        col(name).isNotNull() for name in (*fields.keys, fields.time, fields.value)
    ]
    return reduce(operator.and_, not_null_checks) & is_finite(col(fields.value))


def filter_valid_readings(readings: DataFrame, fields: Fields = SENSOR) -> DataFrame:
    """Return the readings that satisfy :func:`is_valid`."""
    return readings.filter(is_valid(fields))


def parse_lines(
    lines: DataFrame, text: Column | None = None, *, strict: bool = False
) -> DataFrame:
    """Parse ``text`` (default: the ``line`` column), adding ``is_good``, ``id``, ``epoch_s`` and ``temperature``.

    The first three comma-separated fields are trimmed and parsed. Extra fields are ignored and quotes are treated as
    literal characters. A malformed line yields three nulls or, if ``strict``, raises an error containing the line.
    """
    text = col("line") if text is None else text
    split_df = lines.withColumn("_fields", split(text, ",", 4))
    raw_fields = [trim_blanks(get("_fields", 0)), get("_fields", 1), get("_fields", 2)]
    return _apply_schema(
        split_df, raw_fields, StructType.fromDDL(READING_RECORD), text, strict
    )


def parse_csv(
    lines: DataFrame,
    schema: str = READING_RECORD,
    text: Column | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse CSV records against ``schema``, handling malformed lines like :func:`parse_lines`.

    A valid line is one record with exactly the schema's fields, each optionally double-quoted. Strings are not
    trimmed; padding around numbers is ignored. Spark's built-in CSV reader is not used because it silently skips
    empty lines and accepts malformed quotes and ``NaN``, all of which must be rejected here.
    """
    text = col("line") if text is None else text
    struct_type = StructType.fromDDL(schema)
    split_df = lines.withColumn("_fields", _split_csv_fields(text, len(struct_type)))
    raw_fields = when(size("_fields") == len(struct_type), col("_fields"))
    return _apply_schema(
        split_df,
        [_unquote(get(raw_fields, i)) for i in range(len(struct_type))],
        struct_type,
        text,
        strict,
    )


def reject_future_records(parsed_df: DataFrame, max_lead: int | None) -> DataFrame:
    """Mark records timestamped more than ``max_lead`` seconds after arrival as invalid. None disables the check.

    A single such record would advance the watermark past every legitimate reading.
    """
    if max_lead is None:
        return parsed_df
    return parsed_df.withColumn(
        IS_GOOD,
        col(IS_GOOD) & (col("epoch_s") <= unix_seconds("arrived_at") + max_lead),
    )


def full_readings(valid_df: DataFrame) -> DataFrame:
    """Project parsed records onto the readings table schema, which all window, alert and trace jobs expect."""
    return valid_df.select(StructType.fromDDL(READINGS.schema).names)


def decode_payload() -> Column:
    """Decode the ``payload`` column as UTF-8, for use as a parser's ``text`` argument."""
    return decode_utf8(col("payload"))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records marked as valid, without the ``is_good`` flag."""
    return parsed_df.filter(IS_GOOD).drop(IS_GOOD)


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with only their original input columns (those preceding ``is_good``)."""
    return parsed_df.filter(~col(IS_GOOD)).select(
        parsed_df.columns[: parsed_df.columns.index(IS_GOOD)]
    )


def _split_csv_fields(text: Column, num_fields: int) -> Column:
    """Split a record into fields, preserving quotes. Most lines have no quotes or line breaks and use a plain split."""
    record = rtrim(text, lit("\r\n"))
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z"
    )
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD}),")
    )
    return when(is_plain, split(text, ",")).when(is_well_formed, extracted_fields)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return parse_integer(text)
    return (
        parse_decimal(text)
        if isinstance(data_type, DoubleType)
        else text.try_cast(data_type)
    )


def _apply_schema(
    split_df: DataFrame,
    raw_fields: list[Column],
    schema: StructType,
    text: Column,
    strict: bool,
) -> DataFrame:
    input_cols = [name for name in split_df.columns if name != "_fields"]
    typed_df = split_df.withColumns(
        {
            field.name: _cast_field(raw, field.dataType)
            for field, raw in zip(schema, raw_fields)
        }
    )
    is_complete = reduce(
        operator.and_, [col(name).isNotNull() for name in schema.names]
    )
    if strict:
        is_complete = when(is_complete, True).otherwise(
            raise_error(concat_ws("", lit("malformed record: "), text))
        )
    flagged_df = with_pinned_column(typed_df, IS_GOOD, is_complete)
    return flagged_df.select(
        *input_cols,
        IS_GOOD,
        *[when(col(IS_GOOD), col(name)).alias(name) for name in schema.names],
    )
