"""Conversions between epoch values, timestamps and date strings. All use UTC, regardless of the session time zone."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    day,
    floor,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_millis,
    timestamp_seconds,
    try_make_timestamp,
    unix_seconds,
    when,
    year,
)

from emberline.functions.numbers import floor_to

# Date formats used by exports. The first is the default and the second names hourly partitions.
DEFAULT_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_FORMAT = "yyyy-MM-dd--HH"
DATE_FORMATS = (DEFAULT_DATE_FORMAT, HOUR_FORMAT, "yyyy/MM/dd HH:mm", "yyyy-MM-dd")

# Supported format fields, from year to second. Any other character is a literal.
_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def to_timestamp(epoch: Column, unit: str) -> Column:
    """Convert epoch seconds (``"s"``) or milliseconds (``"ms"``) to a timestamp, or null outside years 1 to 9999."""
    if unit == "s":
        return when(
            epoch.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(epoch)
        )
    if unit == "ms":
        return when(
            epoch.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999),
            timestamp_millis(epoch),
        )
    raise ValueError(f"the unit must be 's' or 'ms', not {unit!r}")


def format_seconds(seconds: Column, fmt: str) -> Column:
    """Format epoch seconds as a date string using ``fmt``. Return null outside years 1 to 9999."""
    date = date_from_unix_date(
        (floor_to(seconds, _SECONDS_PER_DAY) / _SECONDS_PER_DAY).cast("int")
    )
    second_of_day = pmod(seconds, _SECONDS_PER_DAY)
    parts = (
        year(date),
        month(date),
        day(date),
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    fields = {
        field: lpad(part.cast("string"), len(field), "0")
        for field, part in zip(_FIELDS, parts)
    }
    text = concat(
        *[
            fields[token] if token in fields else lit(token)
            for token in _tokenize_format(fmt)
        ]
    )
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), text)


def parse_seconds(text: Column, fmt: str) -> Column:
    """Parse a date string to epoch seconds. Return null unless it matches ``fmt`` exactly and is a valid date."""
    pattern = "".join(
        f"[0-9]{{{len(token)}}}" if token in _FIELDS else re.escape(token)
        for token in _tokenize_format(fmt)
    )
    parts = [
        (
            substring(text, fmt.index(field) + 1, len(field)).try_cast("int")
            if field in fmt
            else lit(default)
        )
        for field, default in zip(_FIELDS, (1970, 1, 1, 0, 0, 0))
    ]
    timestamp = try_make_timestamp(*parts, lit("UTC"))
    # Spark would accept year 0 and second 60.
    return when(
        text.rlike(rf"\A{pattern}\z") & (parts[0] >= 1) & (parts[-1] < 60),
        unix_seconds(timestamp),
    )


def time_bucket(timestamp: Column, fmt: str = HOUR_FORMAT) -> Column:
    """Return the partition value for a timestamp, by default its UTC hour."""
    return format_seconds(unix_seconds(timestamp), fmt)


def epoch_text_to_date(
    epoch_text: Column, format_col: Column, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Convert an epoch-seconds string to a date in each row's format. A null or empty format uses ``formats[0]``.

    Missing values (null, empty or ``null``) yield an empty string. Malformed values and unknown formats yield null.
    """
    seconds = when(epoch_text.rlike(r"\A[+-]?[0-9]+\z"), epoch_text.try_cast("long"))
    resolved_format = when(format_col != "", format_col).otherwise(formats[0])
    formatted = _convert_by_format(
        resolved_format, formats, lambda fmt: format_seconds(seconds, fmt)
    )
    return when(epoch_text.isNull() | epoch_text.isin("", "null"), "").otherwise(
        formatted
    )


def date_to_epoch_text(
    date_text: Column, format_col: Column, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Convert a date in each row's format to an epoch-seconds string. Return an empty string if parsing fails."""
    seconds = _convert_by_format(
        format_col, formats, lambda fmt: parse_seconds(date_text, fmt)
    )
    return coalesce(seconds.cast("string"), lit(""))


def _tokenize_format(fmt: str) -> list[str]:
    return [token for token in re.split(f"({'|'.join(_FIELDS)})", fmt) if token]


def _convert_by_format(
    format_col: Column, formats: Sequence[str], convert: Callable[[str], Column]
) -> Column:
    return coalesce(*[when(format_col == fmt, convert(fmt)) for fmt in formats])
