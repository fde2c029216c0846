"""Event-time windows with allowed lateness, and late data reports.

A row is *on time* if its watermark is before the window end, a *late update* from then until the window end plus
``lateness``, and *too late* after that.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from emberline.functions.clocks import elapsed, has_reached, add_duration
from emberline.functions.numbers import floor_to
from emberline.model import SENSOR, Fields
from emberline.operators.routing import split_by_condition
from emberline.operators.watermarks import WATERMARK, with_watermark
from emberline.operators.windowed_logic import accumulate_windows, is_user_logic
from emberline.operators.windows import (
    START,
    Summary,
    TimeWindows,
    merge_windows,
    publish_windows,
)
from emberline.plans.blocks import plan_blocks, get_min_block_rows
from emberline.plans.measures import count, max_value, merge_partials, with_partials
from emberline.plans.running import scan_blocks
from emberline.plans.state import NO_STATE, State
from emberline.storage import materialize

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class LatenessPolicy:
    """The watermark ``delay`` for out-of-order rows, and the allowed ``lateness`` for updates after a window fires."""

    delay: int
    lateness: int = 0

    def __post_init__(self):
        if self.delay < 0 or self.lateness < 0:
            raise ValueError("delay and lateness must not be negative")


class WindowedResult(NamedTuple):
    """Window results, plus a side output of the input rows that arrived too late to be included."""

    results: DataFrame
    too_late: DataFrame


def watermarked_windows(
    rows: DataFrame,
    windows: TimeWindows,
    summary: Summary,
    policy: LatenessPolicy,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> WindowedResult:
    """Aggregate event-time windows, emitting each when the watermark passes it and again on late updates.

    Batch input yields each window's final result. A row is too late only if all of its windows have expired.
    """
    watermarked, watermark = with_watermark(
        rows, policy.delay, fields=fields, state=state["clock"]
    )
    # A row whose last window has expired gets its own group, so that a single pass produces both outputs.
    is_too_late = _watermark_reached(
        add_duration(windows.last_end(fields.time), policy.lateness)
    )
    assigned = windows.assign(
        watermarked.withColumn("_lost", when(is_too_late, col(fields.order))),
        fields.time,
    )
    if windows.step < windows.size:
        is_last_window = col(START) == floor_to(col(fields.time), windows.step)
        assigned = assigned.filter(
            is_last_window
            | ~_watermark_reached(add_duration(windows.end, policy.lateness))
        )
    aliases = {
        name: f"_lost_{name}" for name in rows.columns if name not in fields.keys
    }
    passthrough = {
        alias: max_value(when(col("_lost").isNotNull(), col(name)))
        for name, alias in aliases.items()
    }
    is_accepted = col("_lost").isNull()
    if is_user_logic(summary.measures):
        # User-defined logic needs a separate pass. Count rows here to detect skewed windows that it must split.
        counts = merge_windows(
            assigned,
            {"_rows": count(), **passthrough},
            fields.keys,
            NO_STATE,
            ["_lost"],
        )
        is_skewed = col("_rows") > get_min_block_rows(rows.sparkSession)
        skewed, too_late = split_by_condition(
            state.reuse(counts.filter(is_skewed | ~is_accepted)), is_accepted
        )
        accepted_rows = assigned.filter(is_accepted)
        has_skew = not skewed.isEmpty()
        aggregated = state.reuse(
            accumulate_windows(
                accepted_rows, summary.measures, fields.keys, state["open"], has_skew
            )
        )
    else:
        merged = merge_windows(
            assigned,
            {**summary.measures, **passthrough},
            fields.keys,
            state["open"],
            ["_lost"],
        )
        aggregated, too_late = split_by_condition(state.reuse(merged), is_accepted)
    results = publish_windows(
        aggregated,
        windows,
        summary,
        watermark,
        policy.lateness,
        fields.keys,
        state["open"],
    )
    return WindowedResult(
        results,
        too_late.select(
            [col(aliases.get(name, name)).alias(name) for name in rows.columns]
        ),
    )


def classify_arrivals(
    rows: DataFrame,
    windows: TimeWindows,
    policy: LatenessPolicy,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Return each row once per window, with the ``watermark`` at its arrival and its ``status`` in that window."""
    watermarked = with_watermark(rows, policy.delay, fields=fields, state=state).rows
    expiry = add_duration(windows.end, policy.lateness)
    status = when(_watermark_reached(expiry), TOO_LATE).when(
        _watermark_reached(windows.end), LATE_UPDATE
    )
    return windows.assign(watermarked, fields.time).withColumn(
        "status", status.otherwise(ON_TIME)
    )


def window_firings(
    rows: DataFrame,
    windows: TimeWindows,
    summary: Summary,
    policy: LatenessPolicy,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Return each window's firings for a batch DataFrame: one for all on-time rows, then one per late update."""
    group_keys = [*fields.keys, START]
    accepted_rows = classify_arrivals(rows, windows, policy, fields=fields).filter(
        col("status") != TOO_LATE
    )
    is_late = col("status") == LATE_UPDATE
    # The watermark never decreases, so a window's late rows all arrive after its on-time rows.
    firings = merge_partials(
        with_partials(accepted_rows, summary.measures).withColumn(
            "_correction", when(is_late, col(fields.order))
        ),
        [*group_keys, "status", "_correction"],
        {**summary.measures, fields.order: max_value(fields.order)},
    )
    firings = materialize(firings)
    firing_counter = {"firing_no": count()}
    blocks = plan_blocks(firings.filter(is_late), group_keys, fields.by_arrival)
    running = scan_blocks(
        blocks.assign(with_partials(firings, firing_counter)),
        blocks,
        {**summary.measures, **firing_counter},
    )
    return running.select(
        *group_keys, "firing_no", col("status").alias("kind"), *summary.results
    )


def lateness_profile(
    rows: DataFrame,
    windows: TimeWindows,
    delays: Sequence[int],
    lateness_values: Sequence[int],
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Count rows by status for every combination of watermark delay and allowed lateness, in a single pass."""
    watermarked = with_watermark(rows, 0, fields=fields).rows
    row_lateness = watermarked.select(
        elapsed(windows.last_end(fields.time), col(WATERMARK)).alias("by")
    )

    def count_by_status(delay: int, lateness: int) -> Column:
        late_count = count_if(col("by") >= delay)
        too_late_count = count_if(col("by") >= delay + lateness)
        return struct(
            lit(delay).alias("delay_s"),
            lit(lateness).alias("lateness_s"),
            (F.count("*") - late_count).alias("on_time_cnt"),
            (late_count - too_late_count).alias("late_update_cnt"),
            too_late_count.alias("too_late_cnt"),
        )

    status_counts = array(
        *[
            count_by_status(delay, lateness)
            for delay, lateness in product(delays, lateness_values)
        ]
    )
    return row_lateness.agg(status_counts.alias("outcomes")).select(inline("outcomes"))


def compute_minimum_corrections(
    minima: DataFrame,
    too_late: DataFrame,
    windows: TimeWindows,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Recompute the minimum of each window that has too-late rows.

    Returns the window's stored columns (null if there are none), ``added_cnt``, ``old_min`` and ``new_min``.
    """
    group_keys = [*fields.keys, START]
    min_col = f"min_{fields.value}"
    late_stats = (
        windows.assign(too_late, fields.time)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("added_cnt"), F.min(fields.value).alias("_missed"))
    )
    joined = late_stats.join(minima, group_keys, "left").withColumnRenamed(
        min_col, "old_min"
    )
    return joined.withColumn("new_min", least("old_min", "_missed")).drop("_missed")


def _watermark_reached(timestamp: Column) -> Column:
    return has_reached(col(WATERMARK), timestamp)
