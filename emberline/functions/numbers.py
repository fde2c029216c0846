"""Column expressions for parsing, comparing and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    isnan,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    when,
)

from emberline.functions.clocks import add_duration_clamped

# Casts are too permissive (NaN, hexadecimal, type suffixes), so strings are validated against these patterns first.
_INTEGER = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
_DECIMAL = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_above(value: Column, threshold: float) -> Column:
    """Check whether ``value`` exceeds ``threshold``. Return false for null and for NaN, which Spark sorts highest."""
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def differs_by_more_than(value: Column, other: Column, tolerance: float) -> Column:
    """Check whether the absolute difference exceeds ``tolerance``. Return null if either value is null."""
    return F.abs(value - other) > tolerance


def floor_to(value: Column, step: int | Column) -> Column:
    """Round the integer ``value`` towards negative infinity to a multiple of ``step``.

    Results that underflow are clamped to the 64-bit minimum.
    """
    return add_duration_clamped(value, -pmod(value, lit(step)))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with optional sign and padding. Return null for invalid input."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding. Return null for invalid input."""
    value = when(text.rlike(_DECIMAL), text.try_cast("double"))
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def decimal_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string: ``30.0``, or ``1.0E7`` outside [0.001, 10^7).

    Casting adds redundant digits to some very large and very small values, so those are formatted with increasing
    precision until the string round-trips.
    """
    cast_text = value.cast("string")
    digits_1, digits_15, digits_16, digits_17 = (
        format_string(f"%.{digits - 1}E", value) for digits in (1, 15, 16, 17)
    )
    # The formatter always rounds a trailing 5 up, even when the exact value is just below the midpoint.
    truncated_16 = regexp_replace(digits_17, r"\dE", "E")
    candidates = [
        replace(digits_1, lit("E"), lit(".0E")),
        digits_15,
        digits_16,
        truncated_16,
        digits_17,
    ]
    shortest = coalesce(
        *[
            when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ]
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    is_extreme = is_finite(value) & (value != 0) & ~F.abs(value).between(1e-3, 1e15)
    return when(is_extreme, coalesce(normalized, cast_text)).otherwise(cast_text)
