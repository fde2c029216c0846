"""Overflow-safe 64-bit time arithmetic. Handles any value a faulty sensor can report, with or without ANSI mode.

A deadline that overflows is null and never expires. A watermark that underflows is null and never reaches a deadline.
Bounds that must appear in the output are clamped to the 64-bit range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_add, try_subtract, when

FIRST_INSTANT, LAST_INSTANT = -(2**63), 2**63 - 1


def add_duration(instant: Column | str, duration: Column | int) -> Column:
    """Add ``duration``, which may be negative, to ``instant``. Return null on 64-bit overflow."""
    return try_add(instant, lit(duration).cast("long"))


def add_duration_clamped(instant: Column, duration: Column | int) -> Column:
    """Like :func:`add_duration`, but clamp the result to the 64-bit range."""
    return coalesce(add_duration(instant, duration), _nearest_time_bound(instant))


def elapsed(start: Column, end: Column) -> Column:
    """Return ``end - start``, clamped to the 64-bit range, or null if either is null."""
    return coalesce(
        try_subtract(end, start), when(start.isNotNull(), _nearest_time_bound(end))
    )


def has_reached(current_time: Column | int | None, deadline: Column) -> Column:
    """Check whether ``current_time`` is at or after ``deadline``. Return false, not null, if either is null."""
    return coalesce(lit(current_time) >= deadline, lit(False))


def _nearest_time_bound(instant: Column) -> Column:
    return when(instant < 0, FIRST_INSTANT).when(instant >= 0, LAST_INSTANT)
