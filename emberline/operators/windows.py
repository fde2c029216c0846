"""Tumbling, sliding and count windows per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)

from emberline.functions.clocks import LAST_INSTANT, has_reached, add_duration
from emberline.functions.numbers import floor_divide, floor_to
from emberline.model import SENSOR, Fields
from emberline.operators.routing import union_streams
from emberline.operators.watermarks import track_max_time
from emberline.plans.measures import (
    Measures,
    value_at_max,
    count,
    max_value,
    min_value,
    merge_partials,
    total,
    with_partials,
)
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State, union_with_state

START, END = "start_s", "end_s"

WINDOW_MEANS_SQL = """
SELECT id, coalesce(try_add(epoch_s, :size - pmod(epoch_s, :size)), :last_instant) AS end_s,
       count(*) AS cnt, avg(temperature) AS avg_temperature
FROM {readings}
GROUP BY ALL
"""


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of length ``size`` starting at every multiple of ``slide``; tumbling if ``slide`` is omitted.

    Windows use integer time directly because a faulty sensor can report times outside the timestamp range.
    Among windows starting before the minimum 64-bit time, the latest has its start clamped to that minimum and the
    rest are dropped.
    """

    size: int
    slide: int | None = None

    def __post_init__(self):
        if not 0 < self.step <= self.size:
            raise ValueError(
                "windows need a positive size and a positive slide that does not exceed it"
            )

    @property
    def step(self) -> int:
        """The interval between consecutive window starts."""
        return self.size if self.slide is None else self.slide

    @property
    def end(self) -> Column:
        """The end of the row's assigned window, or null on overflow."""
        return self.last_end(START)

    @property
    def reported_end(self) -> Column:
        """:attr:`end` as an output column, clamped to ``LAST_INSTANT``."""
        return coalesce(self.end, lit(LAST_INSTANT)).alias(END)

    def last_end(self, time_col: str) -> Column:
        """Return the end of the latest window containing ``time_col``, or null on overflow."""
        return add_duration(time_col, self.size - pmod(time_col, lit(self.step)))

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return each row once per window that contains it, with the window start in ``start_s``."""
        if self.step == self.size:
            return df.withColumn(START, floor_to(F.col(time_col), self.step))
        offsets = sequence(lit(0), lit(self.size - 1), lit(self.step))
        offset = F.col("_back")
        exploded_df = df.withColumn("_back", explode(offsets)).filter(
            offset + pmod(time_col, lit(self.step)) < self.size
        )
        return (
            exploded_df.withColumn(
                START, floor_to(add_duration(time_col, -offset), self.step)
            )
            .dropna(subset=START)
            .drop("_back")
        )


@dataclass(frozen=True)
class Summary:
    """An aggregation spec for a window or session: mergeable measures and the output columns derived from them."""

    measures: Measures
    results: Sequence[Column | str]


def minimum_and_last_time(fields: Fields = SENSOR) -> Summary:
    """Build a summary of the minimum value and the event time of the last reading to arrive."""
    min_col = f"min_{fields.value}"
    last_time_col = f"last_{fields.time}"
    measures = {
        min_col: min_value(fields.value),
        "_last_arrival": max_value(fields.order),
        last_time_col: value_at_max(fields.time, "_last_arrival"),
    }
    return Summary(measures, [min_col, last_time_col])


def count_and_mean(fields: Fields = SENSOR) -> Summary:
    """Build a summary of the row count and mean value."""
    mean = (F.col("_sum") / F.col("cnt")).alias(f"avg_{fields.value}")
    return Summary({"cnt": count(), "_sum": total(fields.value)}, ["cnt", mean])


def coldest_record(fields: Fields = SENSOR) -> Summary:
    """Build a summary that selects the full reading with the minimum value, breaking ties by earliest arrival."""
    record = struct(fields.value, fields.order, fields.time)
    result_cols = [
        F.col("_coldest")[name].alias(name)
        for name in (fields.order, fields.time, fields.value)
    ]
    return Summary({"_coldest": min_value(record)}, result_cols)


def with_row_count(summary: Summary) -> Summary:
    """Return ``summary`` with a row count prepended."""
    return Summary({"cnt": count(), **summary.measures}, ["cnt", *summary.results])


def summarize_windows(
    df: DataFrame, windows: TimeWindows, summary: Summary, *, fields: Fields = SENSOR
) -> DataFrame:
    """Aggregate by key and non-empty window, treating no row as late. On a stream this is an updating aggregate."""
    partials_df = with_partials(windows.assign(df, fields.time), summary.measures)
    group_cols = [*fields.keys, START]
    return merge_partials(partials_df, group_cols, summary.measures).select(
        *group_cols, *summary.results
    )


def window_means_by_sql(readings_df: DataFrame, size: int) -> DataFrame:
    """Compute the count and mean of sensor readings per tumbling window in SQL. Windows are identified by end time."""
    params = {"size": size, "last_instant": LAST_INSTANT}
    return readings_df.sparkSession.sql(
        WINDOW_MEANS_SQL, args=params, readings=readings_df
    )


def merge_windows(
    windowed_df: DataFrame,
    measures: Measures,
    keys: Sequence[str],
    state: State,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge new rows with stored state into one row of partials per window, for :func:`publish_windows`."""
    group_cols = [*keys, START, *extra_group_cols]
    measures = {**measures, "_unpublished": max_value(lit(True))}
    partials_df = state.with_recalled(
        with_partials(windowed_df, measures).select(*group_cols, *measures)
    )
    return merge_partials(partials_df, group_cols, measures)


def publish_windows(
    merged_df: DataFrame,
    windows: TimeWindows,
    summary: Summary,
    watermark: int | None,
    allowed_lateness: int,
    keys: Sequence[str],
    state: State,
) -> DataFrame:
    """Emit the windows that end at or before ``watermark`` and have unpublished rows.

    Each window is retained in state, as one row of partials, until ``allowed_lateness`` after its end.
    """
    has_ended = lit(state.closing) | has_reached(watermark, windows.end)
    unexpired_df = merged_df.filter(
        ~has_reached(watermark, add_duration(windows.end, allowed_lateness))
    )
    state.keep(
        unexpired_df.select(
            *keys, START, *summary.measures, (~has_ended).alias("_unpublished")
        )
    )
    return merged_df.filter(has_ended & F.col("_unpublished")).select(
        *keys, START, *summary.results
    )


def aggregate_clock_windows(
    df: DataFrame,
    windows: TimeWindows,
    summary: Summary,
    timestamp_col: Column,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Aggregate windows over the epoch seconds of a non-decreasing timestamp, such as arrival or processing time.

    Rows cannot be late, so each window is emitted once, as soon as the timestamp reaches the window end.
    """
    timed_df = df.withColumn("_clock", unix_seconds(timestamp_col))
    watermark = track_max_time(timed_df, "_clock", state["clock"])
    merged_df = merge_windows(
        windows.assign(timed_df, "_clock"), summary.measures, fields.keys, state["open"]
    )
    return publish_windows(
        merged_df, windows, summary, watermark, 0, fields.keys, state["open"]
    )


def aggregate_count_windows(
    df: DataFrame,
    size: int,
    summary: Summary,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Emit one row per ``size`` consecutive arrivals of a key, numbered from 1. Incomplete windows are not emitted."""
    group_cols = [*fields.keys, "window_no"]
    measures = {**summary.measures, "_filled": count()}
    numbered_df = with_running_measures(
        df, fields.keys, fields.by_arrival, {"_place": count()}, state=state["places"]
    )
    windowed_df = numbered_df.withColumn(
        "window_no", floor_divide(F.col("_place") - 1, size) + 1
    )
    open_windows_df = state["open"].recall_keys(df, fields.keys)
    partials_df = union_with_state(
        with_partials(windowed_df, measures).select(*group_cols, *measures),
        open_windows_df,
    )
    merged_df = merge_partials(partials_df, group_cols, measures)
    if not state.closing:
        merged_df = state.reuse(merged_df)
        # A complete window produces an all-null tombstone, which deletes its key from state.
        state_cols = [
            when(F.col("_filled") < size, F.col(name))
            for name in ("window_no", *measures)
        ]
        updates_df = merged_df.groupBy(*fields.keys).agg(
            *(max_by(col, "window_no") for col in state_cols)
        )
        state["open"].keep_keys(updates_df.toDF(*group_cols, *measures), fields.keys)
    return merged_df.filter(F.col("_filled") == size).select(
        *group_cols, *summary.results
    )


def roll_up(
    readings_df: DataFrame,
    sizes: Sequence[int] = (10, 60, 3600),
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Compute count, min, max and mean per key at several window sizes, each rolled up from the next finer size."""
    if any(coarse % fine for fine, coarse in pairwise(sizes)):
        raise ValueError("each window size must be a multiple of the one before it")
    group_cols = [*fields.keys, START]
    min_max = {
        f"min_{fields.value}": min_value(fields.value),
        f"max_{fields.value}": max_value(fields.value),
    }
    measures = {"cnt": count(), "_sum": total(fields.value), **min_max}
    level_df = with_partials(readings_df, measures).withColumn(
        START, F.col(fields.time)
    )
    level_dfs = []
    for size in sizes:
        level_df = merge_partials(
            TimeWindows(size).assign(level_df, START), group_cols, measures
        )
        level_dfs.append(level_df.withColumn("size_s", lit(size)))
    mean = (F.col("_sum") / F.col("cnt")).alias(f"avg_{fields.value}")
    return union_streams(*level_dfs).select(
        "size_s", *group_cols, "cnt", *min_max, mean
    )
