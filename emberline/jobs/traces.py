"""Stateful jobs that emit output per reading: running aggregates and changelogs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.functions.records import format_mean_label
from emberline.jobs.common import run_operator, start_validated_stateful_stream
from emberline.model import ARRIVAL_CLOCK, HIGH_TEMPERATURE
from emberline.operators import changelog, custom, recipes, rolling, timed
from emberline.operators.latest import latest_by_subkey
from emberline.operators.parsing import parse_lines, filter_valid_readings
from emberline.operators.routing import with_arrival_clock
from emberline.plans.fold import Fold
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink
from emberline.streaming.runner import Job, Run, start_updates


def trace_coldest(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """For each reading, publish the timestamp and temperature of its sensor's coldest reading so far."""
    return run_operator(
        filter_valid_readings(readings), rolling.rolling_coldest, output, run=run
    )


def trace_minimum(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """For each reading, publish its own timestamp with its sensor's running minimum temperature."""
    return run_operator(
        filter_valid_readings(readings), rolling.rolling_minimum, output, run=run
    )


def trace_mean(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """For each reading, publish its sensor's running mean temperature and an ``id:mean`` label."""

    def compute_labelled_mean(batch_df: DataFrame, state: State) -> DataFrame:
        means = rolling.rolling_mean(batch_df, state=state)
        return means.withColumn(
            "label", format_mean_label(col("id"), col("avg_temperature"))
        )

    return run_operator(
        filter_valid_readings(readings), compute_labelled_mean, output, run=run
    )


def trace_previous(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """Publish each reading with the count of its sensor's earlier readings and the previous temperature."""
    return run_operator(
        filter_valid_readings(readings), rolling.with_previous, output, run=run
    )


def trace_history(
    readings: DataFrame, output: Sink, *, run: Run, length: int = 3
) -> Job:
    """Publish each reading with the list of its sensor's last ``length`` temperatures."""
    return run_operator(
        filter_valid_readings(readings),
        rolling.recent_history,
        output,
        run=run,
        length=length,
    )


def apply_rule(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    rule: Fold = recipes.ONE_DEGREE_DEADBAND
) -> Job:
    """Apply a stateful rule per sensor. The default emits only readings that changed by more than one degree."""
    return run_operator(
        filter_valid_readings(readings), custom.apply_rule, output, run=run, rule=rule
    )


def apply_timed_rule(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    rule: timed.TimedRule,
    delay: int = 0
) -> Job:
    """Apply a stateful rule per sensor, with support for event-time timers."""
    return run_operator(
        filter_valid_readings(readings),
        timed.apply_timed_rule,
        output,
        run=run,
        rule=rule,
        delay=delay,
    )


def apply_clocked_rule(
    lines: DataFrame,
    output: Sink,
    rejects: Sink,
    *,
    run: Run,
    rule: timed.TimedRule = recipes.TEN_READING_DIGEST_RULE
) -> Job:
    """Apply a rule with arrival-time timers to raw lines. The default emits a summary after 10 readings or 5 seconds."""

    def process_batch(readings: DataFrame, batch: Batch, state: State) -> None:
        output.write(
            timed.apply_clocked_rule(readings, rule, fields=ARRIVAL_CLOCK, state=state),
            batch,
        )

    parsed = with_arrival_clock(parse_lines(lines))
    return start_validated_stateful_stream(
        parsed, rejects, process_batch, run, order=ARRIVAL_CLOCK.by_time
    )


def apply_reducer(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    reducer: custom.Reducer = recipes.MIN_WITH_NEXT_TIME
) -> Job:
    """For each reading, publish the running result of ``reducer`` over its sensor's readings."""
    return run_operator(
        filter_valid_readings(readings),
        custom.rolling_reduce,
        output,
        run=run,
        reducer=reducer,
    )


def publish_count_changes(readings: DataFrame, output: Sink, *, run: Run) -> Job:
    """Publish each sensor's running row count as a changelog. Counts every row with a non-null id, valid or not."""
    readings_with_id = readings.filter(col("id").isNotNull()).select("seq", "id")
    return run_operator(readings_with_id, changelog.count_changelog, output, run=run)


def publish_aggregate_changes(
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    aggregate: custom.Aggregate = recipes.MEAN_TEMPERATURE
) -> Job:
    """Publish an aggregate or table aggregate of each sensor's temperatures as a changelog. Defaults to the mean."""
    return run_operator(
        filter_valid_readings(readings),
        custom.aggregate_changelog,
        output,
        run=run,
        aggregate=aggregate,
    )


def trace_hot_sensors(
    readings: DataFrame, output: Sink, *, run: Run, threshold: float = HIGH_TEMPERATURE
) -> Job:
    """Publish the count of sensors above the threshold whenever that count changes."""
    return run_operator(
        filter_valid_readings(readings),
        changelog.keys_above_trace,
        output,
        run=run,
        threshold=threshold,
    )


def keep_latest_by_type(events: DataFrame, output: Sink, *, run: Run) -> Job:
    """Upsert each user's latest value per event type into a sink keyed by ``user_id`` and ``event_type``."""
    return start_updates(
        latest_by_subkey(events, "user_id", "event_type", "value", "event_id"),
        output.write,
        run,
    )
