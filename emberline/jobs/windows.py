"""Windowed jobs. Results are buffered until the watermark passes, so call :meth:`Job.finish` at the end of input."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_millis

from emberline.functions.clocks import add_duration
from emberline.functions.records import format_mean_label
from emberline.jobs.common import start_validated_stateful_stream, write_to_sinks
from emberline.model import MAX_CLOCK_LEAD
from emberline.operators.custom import Aggregate, Reducer
from emberline.operators.lateness import (
    LatenessPolicy,
    compute_minimum_corrections,
    watermarked_windows,
)
from emberline.operators.parsing import (
    full_readings,
    parse_lines,
    reject_future_records,
    filter_valid_readings,
)
from emberline.operators.recipes import MOST_FREQUENT_TEMPERATURE
from emberline.operators.reports import count_active_sensors
from emberline.operators.rolling import moving_average
from emberline.operators.session_changes import build_session_mean_changelog
from emberline.operators.sessions import sessionize_with_watermark
from emberline.operators.watermarks import release_in_event_time
from emberline.operators.windowed_logic import build_user_summary
from emberline.operators.windows import (
    START,
    TimeWindows,
    aggregate_clock_windows,
    count_and_mean,
    aggregate_count_windows,
    with_row_count,
    minimum_and_last_time,
    window_means_by_sql,
)
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.storage import materialize
from emberline.streaming.runner import Job, Run, start_stateful, start_updates


def keep_window_minima(
    readings: DataFrame,
    output: Sink,
    too_late: Sink,
    *,
    run: Run,
    size: int = 15,
    slide: int | None = None,
    delay: int = 3,
    lateness: int = 60,
) -> Job:
    """Maintain each sensor's minimum temperature per window, in a sink keyed by ``id`` and ``start_s``.

    Readings within the allowed lateness update their window; later ones go to ``too_late``.
    """
    windows = TimeWindows(size, slide)
    lateness_policy = LatenessPolicy(delay, lateness)

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        windowed = watermarked_windows(
            batch_df, windows, minimum_and_last_time(), lateness_policy, state=state
        )
        write_to_sinks(batch, (output, windowed.results), (too_late, windowed.too_late))

    return start_stateful(
        filter_valid_readings(readings), process_batch, run, holds_rows=True
    )


def keep_session_means(
    readings: DataFrame,
    output: Sink,
    too_late: Sink,
    *,
    run: Run,
    gap: int = 1,
    delay: int = 1,
    lateness: int = 60,
) -> Job:
    """Maintain each sensor's mean temperature per session, as a changelog keyed by ``id`` and ``end_s``.

    Readings within the allowed lateness are merged into sessions; later ones go to ``too_late``.
    """
    lateness_policy = LatenessPolicy(delay, lateness)

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        windowed = sessionize_with_watermark(
            batch_df, gap, count_and_mean(), lateness_policy, state=state
        )
        labelled = windowed.results.withColumn(
            "label", format_mean_label(col("id"), col("avg_temperature"))
        )
        write_to_sinks(batch, (output, labelled), (too_late, windowed.too_late))

    return start_stateful(
        filter_valid_readings(readings).drop("arrived_at"),
        process_batch,
        run,
        holds_rows=True,
    )


def keep_session_means_from_lines(
    lines: DataFrame,
    output: Sink,
    parsed: Sink,
    too_late: Sink,
    rejects: Sink,
    *,
    run: Run,
    gap: int = 1,
    delay: int = 1,
    lateness: int = 60,
    max_lead: int | None = MAX_CLOCK_LEAD,
) -> Job:
    """Maintain each sensor's mean per session from raw lines, and write the readings to ``parsed`` for downstream jobs.

    Invalid lines and those timestamped more than ``max_lead`` seconds after their arrival are rejected. The output is
    a changelog keyed by ``id`` and ``end_s``.
    """
    lateness_policy = LatenessPolicy(delay, lateness)

    def process_batch(valid_df: DataFrame, batch: Batch, state: State) -> None:
        readings = full_readings(valid_df)
        windowed = sessionize_with_watermark(
            readings, gap, count_and_mean(), lateness_policy, state=state
        )
        write_to_sinks(
            batch,
            (output, windowed.results),
            (parsed, readings),
            (too_late, windowed.too_late),
        )

    return start_validated_stateful_stream(
        reject_future_records(parse_lines(lines), max_lead),
        rejects,
        process_batch,
        run,
        holds_rows=True,
    )


def publish_session_changes(
    readings: DataFrame,
    output: Sink,
    too_late: Sink,
    *,
    run: Run,
    gap: int = 1,
    delay: int = 1,
    lateness: int = 60,
) -> Job:
    """Publish an append-only changelog of session means, with inserts and retractions as late readings merge sessions."""
    lateness_policy = LatenessPolicy(delay, lateness)

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        windowed = build_session_mean_changelog(
            batch_df, gap, lateness_policy, state=state
        )
        write_to_sinks(batch, (output, windowed.results), (too_late, windowed.too_late))

    return start_stateful(
        filter_valid_readings(readings).drop("arrived_at"),
        process_batch,
        run,
        holds_rows=True,
    )


def keep_window_aggregate(
    readings: DataFrame,
    output: Sink,
    too_late: Sink,
    *,
    run: Run,
    logic: Aggregate | Reducer = MOST_FREQUENT_TEMPERATURE,
    size: int = 15,
    slide: int | None = None,
    delay: int = 3,
    lateness: int = 60,
) -> Job:
    """Maintain a mergeable aggregate or reducer per tumbling or sliding window (default: most frequent temperature).

    Readings within the allowed lateness update their window; later ones go to ``too_late``. The output is keyed by
    ``id`` and ``start_s``.
    """
    windows = TimeWindows(size, slide)
    lateness_policy = LatenessPolicy(delay, lateness)
    summary = with_row_count(build_user_summary(logic, readings.schema))
    summary = replace(summary, results=[windows.reported_end, *summary.results])

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        windowed = watermarked_windows(
            batch_df, windows, summary, lateness_policy, state=state
        )
        write_to_sinks(batch, (output, windowed.results), (too_late, windowed.too_late))

    return start_stateful(
        filter_valid_readings(readings), process_batch, run, holds_rows=True
    )


def keep_session_aggregate(
    readings: DataFrame,
    output: Sink,
    too_late: Sink,
    *,
    run: Run,
    logic: Aggregate | Reducer = MOST_FREQUENT_TEMPERATURE,
    gap: int = 10,
    delay: int = 3,
    lateness: int = 60,
) -> Job:
    """Maintain a mergeable aggregate or reducer per session (default: most frequent temperature).

    Readings within the allowed lateness can merge sessions; later ones go to ``too_late``. The output is a changelog
    keyed by ``id`` and ``end_s``.
    """
    summary = with_row_count(build_user_summary(logic, readings.schema))
    lateness_policy = LatenessPolicy(delay, lateness)

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        windowed = sessionize_with_watermark(
            batch_df, gap, summary, lateness_policy, state=state
        )
        write_to_sinks(batch, (output, windowed.results), (too_late, windowed.too_late))

    return start_stateful(
        filter_valid_readings(readings), process_batch, run, holds_rows=True
    )


def publish_window_means(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    size: int = 10,
    delay: int = 1,
    by_sql: bool = False,
) -> Job:
    """Publish each sensor's count and mean once per window, when the watermark closes it. Late readings are dropped.

    The SQL variant produces the same rows, but buffers the readings of open windows instead of their partial sums.
    """
    windows = TimeWindows(size)

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        if by_sql:
            released = release_in_event_time(
                batch_df, delay, windows.last_end("epoch_s"), state=state
            )
            means = window_means_by_sql(released, size)
        else:
            closed_windows = watermarked_windows(
                batch_df, windows, count_and_mean(), LatenessPolicy(delay), state=state
            ).results
            means = closed_windows.select(
                "id", windows.reported_end, "cnt", "avg_temperature"
            )
        output.write(means, batch)

    return start_stateful(
        filter_valid_readings(readings), process_batch, run, holds_rows=True
    )


def publish_moving_average(
    readings: DataFrame, output: Sink, *, run: Run, length: int = 3, delay: int = 1
) -> Job:
    """Publish a moving average once per reading, in event-time order. Readings behind the watermark are dropped.

    A reading exactly at the watermark is not late, so readings are emitted only after the watermark passes their second.
    """

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        ordered = release_in_event_time(
            batch_df, delay, add_duration("epoch_s", 1), state=state["order"]
        )
        output.write(moving_average(ordered, length, state=state["recent"]), batch)

    return start_stateful(
        filter_valid_readings(readings).drop("arrived_at"),
        process_batch,
        run,
        holds_rows=True,
    )


def publish_clock_minima(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    size: int = 15,
    slide: int = 3,
    wall_clock: bool = False,
) -> Job:
    """Publish each sensor's minimum temperature per sliding window of arrival time (processing time if ``wall_clock``).

    A window is published once a reading from any sensor advances the clock past the window's end.
    """

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        closed_windows = aggregate_clock_windows(
            batch_df,
            TimeWindows(size, slide),
            minimum_and_last_time(),
            col("clock"),
            state=state,
        )
        output.write(closed_windows, batch)

    timestamped = filter_valid_readings(readings).withColumn(
        "clock", current_timestamp() if wall_clock else col("arrived_at")
    )
    timestamped = timestamped.withColumn("clock_ms", unix_millis("clock"))
    return start_stateful(
        timestamped, process_batch, run, order=("clock_ms", "seq"), holds_rows=True
    )


def publish_count_window_minima(
    readings: DataFrame, output: Sink, *, run: Run, size: int = 10
) -> Job:
    """Publish each sensor's minimum temperature per count window of ``size`` readings."""

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        output.write(
            aggregate_count_windows(
                batch_df, size, minimum_and_last_time(), state=state
            ),
            batch,
        )

    return start_stateful(filter_valid_readings(readings), process_batch, run)


def keep_active_sensor_counts(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """Upsert approximate active sensor counts per minute and hour into a sink keyed by ``size_s`` and ``start_s``."""
    return start_updates(count_active_sensors(readings), output.write, run)


def backfill_minima(
    spark: SparkSession, minima: KeyedTable, too_late: AppendTable, *, size: int = 15
) -> DataFrame:
    """Merge ``too_late`` readings into a table of window minima, and return each affected window's old and new minimum.

    Only windows whose minimum decreases are written, so the backfill is idempotent. A window's other columns are
    left unchanged.
    """
    existing_minima = minima.read(spark)
    corrections = materialize(
        compute_minimum_corrections(
            existing_minima, too_late.read(spark), TimeWindows(size)
        )
    )
    updates = corrections.filter(~col("new_min").eqNullSafe(col("old_min")))
    minima.write(
        updates.withColumn("min_temperature", col("new_min")).select(
            existing_minima.columns
        ),
        Batch.unique(),
    )
    return corrections.select("id", START, "added_cnt", "old_min", "new_min")
