"""Per-row watermarks that track event-time progress across all keys as each row arrives.

Spark's built-in watermark advances once per micro-batch, so which rows are late depends on batch boundaries. This
watermark depends only on the rows and their arrival order, which makes results deterministic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, try_subtract

from emberline.functions.clocks import FIRST_INSTANT, elapsed, has_reached, add_duration
from emberline.model import SENSOR, Fields
from emberline.plans.measures import before, max_value
from emberline.plans.running import with_running_measures
from emberline.plans.search import constant_array, with_rank
from emberline.plans.state import NO_STATE, State
from emberline.session import MAX_WATERMARK_STEPS, get_int_setting

WATERMARK = "watermark"

# Covers three days of distinct seconds, at a cost of 4 MB sent with each task.
_DEFAULT_MAX_STEPS = 262_144


class Watermarked(NamedTuple):
    """Rows with a ``watermark`` column, and the watermark after the last row (``None`` if no row has arrived)."""

    rows: DataFrame
    reached: int | None


def with_watermark(
    rows: DataFrame, delay: int, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> Watermarked:
    """Add a watermark column: the maximum event time of all earlier arrivals minus ``delay``, or null if none exist.

    That maximum is a step function of arrival order with at most one step per distinct time. If there are few enough
    steps, each row looks up its step without a shuffle; otherwise the rows are shuffled to compute a running maximum.
    """
    previous_max = state.recall_number()
    time = col(fields.time).cast("long")
    max_steps = get_int_setting(
        rows.sparkSession, MAX_WATERMARK_STEPS, _DEFAULT_MAX_STEPS
    )
    newer_rows = rows if previous_max is None else rows.filter(time > previous_max)
    first_arrivals = newer_rows.groupBy(time.alias("time")).agg(
        F.min(fields.order).alias("arrival")
    )
    candidates = first_arrivals.limit(max_steps + 1).toArrow()
    if candidates.num_rows <= max_steps:
        with_prior_max, batch_max = _lookup_prior_max_time(rows, candidates, fields)
    else:
        scanned = with_running_measures(
            rows, (), fields.by_arrival, {"_time": max_value(time)}
        )
        with_prior_max = scanned.select(
            *rows.columns, before("_time").alias("_highest")
        )
        batch_max = _get_max_time(rows, time)
    watermark = add_duration(greatest("_highest", _long_literal(previous_max)), -delay)
    max_time = _advance_clock(state, batch_max)
    current_watermark = (
        None
        if max_time is None or max_time - delay < FIRST_INSTANT
        else max_time - delay
    )
    return Watermarked(
        with_prior_max.withColumn(WATERMARK, watermark).drop("_highest"),
        current_watermark,
    )


def track_max_time(
    rows: DataFrame, time_col: str, state: State = NO_STATE
) -> int | None:
    """Update and return the maximum of ``time_col`` across this batch and all earlier ones."""
    return _advance_clock(state, _get_max_time(rows, col(time_col)))


def buffer_until_due(rows: DataFrame, is_due: Column, state: State) -> DataFrame:
    """Return the new and buffered rows that are due, and buffer the rest for a later micro-batch."""
    pending = state.with_recalled(rows)
    state.keep(pending.filter(~is_due))
    return pending.filter(is_due)


def release_in_event_time(
    rows: DataFrame,
    delay: int,
    due: Column,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Buffer each row until the watermark reaches its ``due`` time, and drop rows that are already due on arrival.

    Rows with the same due time are therefore emitted together, and never before rows with an earlier one.
    """
    watermarked, current_watermark = with_watermark(
        rows, delay, fields=fields, state=state["clock"]
    )
    on_time = watermarked.filter(~has_reached(col(WATERMARK), due)).drop(WATERMARK)
    return buffer_until_due(
        on_time,
        lit(state.closing) | has_reached(current_watermark, due),
        state["waiting"],
    )


def watermark_trace(
    readings: DataFrame, delay: int, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return each reading with the watermark at its arrival and how far it lags ``behind`` that watermark."""
    watermarked = with_watermark(readings, delay, fields=fields, state=state).rows
    lag = greatest(elapsed(col(fields.time), col(WATERMARK)), lit(0))
    return watermarked.select(
        fields.order, *fields.keys, fields.time, WATERMARK, lag.alias("behind")
    )


def find_out_of_order_rows(
    rows: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return rows whose event time is lower than that of an earlier arrival. Ties count as in order."""
    watermarked = with_watermark(rows, 1, fields=fields, state=state).rows
    return watermarked.filter(col(fields.time) <= col(WATERMARK)).select(
        fields.order, *fields.keys, fields.time, WATERMARK
    )


def _lookup_prior_max_time(
    rows: DataFrame, first_arrivals: pa.Table, fields: Fields
) -> tuple[DataFrame, int | None]:
    if first_arrivals.num_rows == 0:
        return rows.withColumn("_highest", _long_literal(None)), None
    first_arrivals = first_arrivals.sort_by("arrival")
    times = first_arrivals["time"].to_numpy()
    steps = first_arrivals.filter(times == np.maximum.accumulate(times))
    step_times = constant_array(rows.sparkSession, steps["time"].combine_chunks())
    previous_order = try_subtract(col(fields.order), lit(1))
    ranked = with_rank(
        rows, "_steps", previous_order, steps["arrival"].combine_chunks()
    )
    return ranked.withColumn("_highest", get(step_times, col("_steps") - 1)).drop(
        "_steps"
    ), int(times.max())


def _get_max_time(rows: DataFrame, time: Column) -> int | None:
    return rows.agg(F.max(time)).first()[0]


def _advance_clock(state: State, batch_max: int | None) -> int | None:
    max_time = max(
        (time for time in (state.recall_number(), batch_max) if time is not None),
        default=None,
    )
    state.keep_number(max_time)
    return max_time


def _long_literal(value: int | None) -> Column:
    return lit(value).cast("long")
