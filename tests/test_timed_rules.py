"""Test user-defined rules with event-time timers."""

from functools import partial

import pytest
from pyspark.errors import PythonException

from emberline.jobs import traces
from emberline.model import ARRIVAL_CLOCK
from emberline.operators.recipes import DigestRule
from emberline.operators.routing import with_arrival_clock
from emberline.operators.timed import (
    KeyContext,
    TimedRule,
    apply_clocked_rule,
    apply_timed_rule,
)
from emberline.plans.state import NO_STATE
from emberline.session import MIN_BLOCK_ROWS
from emberline.sinks.tables import AppendTable
from emberline.streaming.runner import Run
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows
from tests.helpers import StreamInputFolder, make_df, run_in_batches, make_readings


def make_rising_rule(interval: int) -> TimedRule:
    class RisingTemperatureRule(TimedRule):
        reads, emits = ("epoch_s", "temperature"), "fire_s BIGINT"

        def on_row(self, row, context):
            previous, context.state = context.state, row.temperature
            if (
                previous is not None
                and row.temperature > previous
                and not context.timers
            ):
                context.set_timer(row.epoch_s + interval)
            elif context.timers and row.temperature < previous:
                context.cancel_timer(context.timers[0])
            return ()

        def on_timer(self, timestamp, context):
            yield (timestamp,)

    return RisingTemperatureRule()


def make_event_log_rule() -> TimedRule:
    class EventLogRule(TimedRule):
        """Log each callback with a sequence number so tests can detect changes in call order."""

        reads, emits = ("id", "epoch_s", "watermark"), "call_no INT, entry STRING"

        def on_row(self, row, context):
            context.set_timer(row.epoch_s + 60)
            return self.note(context, f"{row.id} under {row.watermark}")

        def on_timer(self, timestamp, context):
            if timestamp % 2:
                context.set_timer(timestamp + 1)
            return self.note(context, f"timer {timestamp}")

        def note(self, context, entry):
            context.state = (context.state or 0) + 1
            return [(context.state, entry)]

    return EventLogRule()


def make_first_follow_up_rule() -> TimedRule:
    class FirstFollowUpRule(TimedRule):
        reads, emits = ("epoch_s",), "fire_s BIGINT"

        def on_row(self, row, context):
            if context.state is None:
                context.state = "seen"
                context.set_timer(row.epoch_s + 60)
            return ()

        def on_timer(self, timestamp, context):
            yield (timestamp,)

    return FirstFollowUpRule()


FIRST_FOLLOW_UP_RULE = make_first_follow_up_rule()


def digests(rows, rule, state=NO_STATE):
    digests_df = apply_clocked_rule(
        with_arrival_clock(rows), rule, fields=ARRIVAL_CLOCK, state=state
    )
    return digests_df.select("first_seq", *digests_df.drop("first_seq").columns)


@pytest.mark.parametrize("shortcut", [True, False], ids=["on arrays", "row by row"])
def test_digests_match_brute_force_for_split_keys_and_across_batches(
    any_blocks, shortcut
):
    rows = brute_force.filter_valid(odd_tables.readings(500))
    rule = DigestRule(4, 3000)
    if not shortcut:
        rule.on_many_rows = lambda rows: (0, ())
    outputs = run_in_batches(
        any_blocks, [rows[:201], rows[201:204], rows[204:]], partial(digests, rule=rule)
    )
    assert_same_rows(sum(outputs, []), brute_force.compute_digests(rows, 4, 3000))
    assert {"count", "timer"} == {reason for _, _, reason, *_ in outputs[0]}


def test_rule_fails_if_state_outlives_declared_limit(spark):
    spark.conf.set(MIN_BLOCK_ROWS, 10)
    rule = DigestRule(50, 10**9)
    rule.forgets_within = 2
    with pytest.raises(PythonException, match="forgets_within"):
        digests(make_df(spark, make_readings(*[(0, 0)] * 200)), rule).collect()


def test_key_has_one_timer_per_timestamp():
    context = KeyContext()
    for timestamp in (5, 3, 5, 9):
        context.set_timer(timestamp)
    context.cancel_timer(9)
    context.cancel_timer(4)
    assert context.timers == [3, 5]


def test_timers_fire_when_any_key_advances_watermark_and_can_set_new_timers(spark):
    rows = make_readings((1, 0), (64, 0, "b"), (2, 0))
    calls_df = (
        apply_timed_rule(make_df(spark, rows), make_event_log_rule(), delay=2)
        .filter("id = 'a'")
        .drop("id")
    )
    assert_same_rows(
        calls_df,
        enumerate(
            ["a under None", "timer 61", "timer 62", "a under 62", "timer 62"], 1
        ),
    )


def test_batch_boundaries_do_not_change_callback_order(spark):
    rows = brute_force.filter_valid(odd_tables.readings(300))
    apply_event_log_rule = partial(
        apply_timed_rule, rule=make_event_log_rule(), delay=3
    )
    outputs = run_in_batches(
        spark, [[], rows[:1], rows[1:170], [], rows[170:]], apply_event_log_rule
    )
    assert_same_rows(sum(outputs, []), apply_event_log_rule(make_df(spark, rows)))


def test_pending_timers_survive_restart_and_can_still_be_cancelled(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "in")
    output_table = AppendTable(str(tmp_path / "fired"))
    rows = make_readings(
        (0, 1), (1, 2), (1, 1, "b"), (2, 2, "b"), (3, 0, "b"), (20, 0, "c")
    )
    for batch in (rows[:4], rows[4:]):
        source.deliver(batch)
        traces.apply_timed_rule(
            source.stream,
            output_table,
            run=Run(str(tmp_path / "checkpoint")),
            rule=make_rising_rule(5),
        ).wait()
    assert_same_rows(output_table.read(spark), [("a", 6)])
