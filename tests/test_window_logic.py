"""Tests for session changelogs and user-defined aggregates and reducers over time and session windows."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from emberline.operators.custom import Aggregate, Reducer
from emberline.operators.lateness import LatenessPolicy, watermarked_windows
from emberline.operators.recipes import MIN_WITH_NEXT_TIME, MOST_FREQUENT_TEMPERATURE
from emberline.operators.session_changes import build_session_mean_changelog
from emberline.operators.sessions import sessionize_with_watermark
from emberline.operators.windowed_logic import build_user_summary
from emberline.operators.windows import TimeWindows, with_row_count
from emberline.session import MIN_BLOCK_ROWS
from emberline.storage import materialize
from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df, run_in_batches, make_readings, stage_totals

LATENESS_POLICY = LatenessPolicy(1, 4)
MIN_TEMP_MAX_SEQ_REDUCER = Reducer(
    lambda acc, row: (max(acc.seq, row.seq), min(acc.temperature, row.temperature)),
    ("seq", "temperature"),
    True,
)
# Concatenation is order-sensitive, so it exposes any reordering of the input values.
CONCAT_AGGREGATE = Aggregate(
    "", lambda acc, value: f"{acc} {value}", str.strip, "listed STRING", str.__add__
)


def make_out_of_order_readings(size=400):
    rng = random.Random(1)
    lags = [0] * 6 + list(range(1, 12))
    return make_readings(
        *[(n // 4 - rng.choice(lags), n / 10, rng.choice("aaaab")) for n in range(size)]
    )


def make_mostly_on_time_readings(size=6000):
    """Generate readings for one continuously active sensor and many with short sessions; about 2% are late."""
    rng = random.Random(3)
    lags = [0] * 98 + [2, 9]
    return make_readings(
        *[
            (n // 10 - rng.choice(lags), n % 7, f"s{n % 5 and rng.randrange(1, 30)}")
            for n in range(size)
        ]
    )


def count_and_mode(readings):
    counts = Counter(row.temperature for row in readings)
    return len(readings), *min(counts.items(), key=lambda entry: (-entry[1], entry[0]))


def test_extending_emitted_session_retracts_it_until_watermark_passes_new_end(spark):
    def process_batch(batch_df, state):
        changelog_df = build_session_mean_changelog(
            batch_df, 2, LatenessPolicy(1, 60), state=state
        ).results
        return changelog_df.filter("id = 'a'").select(
            "seq", "is_add", "start_s", "end_s", "avg_temperature"
        )

    rows = make_readings((10, 1), (13, 0, "b"), (12, 2), (15, 0, "b"))
    batch_outputs = run_in_batches(
        spark, [rows[:2], rows[2:3], rows[3:]], process_batch
    )
    assert batch_outputs == [
        [(1, True, 10, 12, 1.0)],
        [(3, False, 10, 12, 1.0)],
        [(3, True, 10, 14, 1.5)],
    ]


def test_session_changelog_matches_brute_force_on_out_of_order_input(any_blocks):
    def process_batch(batch_df, state):
        return build_session_mean_changelog(
            batch_df, 1, LATENESS_POLICY, state=state
        ).results

    rows = make_out_of_order_readings()
    batch_outputs = run_in_batches(
        any_blocks, [rows[:150], rows[150:157], rows[157:]], process_batch, close=True
    )
    assert_same_rows(sum(batch_outputs, []), brute_force.session_changes(rows, 1, 1, 4))
    current_sessions = set()
    for _, is_add, *session in sorted(sum(batch_outputs, [])):
        (current_sessions.add if is_add else current_sessions.remove)(tuple(session))


@pytest.mark.parametrize("block_rows", [100_000, 100], ids=["whole keys", "split keys"])
def test_session_changelog_rereads_sessions_unaffected_by_late_rows_only_once(
    spark, block_rows
):
    spark.conf.set(MIN_BLOCK_ROWS, block_rows)
    rows = make_mostly_on_time_readings()
    too_late_rows = []

    def process_batch(batch_df, state):
        changelog_df, too_late_df = build_session_mean_changelog(
            batch_df, 1, LATENESS_POLICY, state=state
        )
        too_late_rows.extend(rows_of(too_late_df))
        return changelog_df

    with stage_totals(spark) as metrics:
        batch_outputs = run_in_batches(
            spark, [rows[:3000], rows[3000:]], process_batch, close=True
        )
    assert_same_rows(sum(batch_outputs, []), brute_force.session_changes(rows, 1, 1, 4))
    assert_same_rows(too_late_rows, brute_force.replay_sessions(rows, 1, 1, 4)[1])
    assert metrics["read"] < 3.5 * len(rows)


def test_single_late_reading_triggers_session_replay_across_all_blocks(any_blocks):
    rows = make_readings(*[(n, n) for n in range(60) if n != 56], (56, 1))
    changelog_df = build_session_mean_changelog(
        make_df(any_blocks, rows), 1, LATENESS_POLICY
    ).results
    assert_same_rows(changelog_df, brute_force.session_changes(rows, 1, 1, 4))


def test_session_changelog_handles_null_keys_duplicates_and_empty_batches(spark):
    too_late_rows = []

    def process_batch(batch_df, state):
        changelog_df, too_late_df = build_session_mean_changelog(
            batch_df, 1, LATENESS_POLICY, state=state
        )
        too_late_rows.extend(rows_of(too_late_df.select("seq")))
        return changelog_df.drop("avg_temperature")

    rows = make_readings(
        (10, 1, None),
        (11, 1, None),
        (12, 1),
        (16, 1, "b"),
        (12, 1, None),
        (9, 1, None),
        (13, 1),
    )
    emitted_rows = sum(
        run_in_batches(spark, [[], [*rows, rows[2]], []], process_batch, close=True), []
    )
    # A session with a null key emits no intermediate versions and rejects expired readings.
    key_a_changes = [
        (3, True, "a", 12, 13, 2),
        (7, False, "a", 12, 13, 2),
        (7, True, "a", 12, 14, 3),
    ]
    assert_same_rows(
        emitted_rows,
        [*key_a_changes, (4, True, "b", 16, 17, 1), (5, True, None, 10, 13, 3)],
    )
    assert too_late_rows == [(6,)]


def test_sliding_window_aggregate_preserves_arrival_order(any_blocks):
    def process_batch(batch_df, state):
        summary = build_user_summary(CONCAT_AGGREGATE, batch_df.schema)
        return watermarked_windows(
            batch_df, TimeWindows(20, 10), summary, LATENESS_POLICY, state=state
        ).results

    rows = make_out_of_order_readings()
    emitted_rows = sum(
        run_in_batches(any_blocks, [rows[:170], rows[170:]], process_batch, close=True),
        [],
    )
    windows = brute_force.late_windows(rows, 20, 10, 1, 4)
    assert len(emitted_rows) > len(windows)
    expected = {
        window[:2]: " ".join(str(row.temperature) for row in window.readings)
        for window in windows
    }
    assert {row[:2]: row[2] for row in emitted_rows} == expected


def test_window_aggregate_scans_input_once_each_for_watermark_too_late_rows_and_results(
    spark,
):
    rows = make_readings(
        *[(100 + n // 20, n % 7, f"s{n % 5}") for n in range(4000)], (95, 0, "s0")
    )
    df = materialize(make_df(spark, rows))
    summary = with_row_count(build_user_summary(MOST_FREQUENT_TEMPERATURE, df.schema))
    with stage_totals(spark) as metrics:
        actual, too_late_rows = map(
            rows_of, watermarked_windows(df, TimeWindows(15), summary, LATENESS_POLICY)
        )
    windows = brute_force.late_windows(rows, 15, 15, 1, 4)
    assert_same_rows(
        actual, [(*window[:2], *count_and_mode(window.readings)) for window in windows]
    )
    assert_same_rows(too_late_rows, rows[-1:])
    assert metrics["read"] < 3.25 * len(rows)


def test_window_aggregate_includes_null_keys_null_values_and_duplicates(any_blocks):
    any_blocks.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    too_late_rows = []

    def process_batch(batch_df, state):
        summary = with_row_count(build_user_summary(CONCAT_AGGREGATE, batch_df.schema))
        windowed = watermarked_windows(
            batch_df, TimeWindows(15), summary, LATENESS_POLICY, state=state
        )
        too_late_rows.extend(rows_of(windowed.too_late))
        return windowed.results

    rows = make_readings(
        *[(5, n, None) for n in range(40)], (6, 1), (16, 2), (7, 3, None), (-20, 4)
    )
    rows[40] = rows[40]._replace(temperature=None)
    first, idle, second, on_close = run_in_batches(
        any_blocks, [rows[:42], [], rows[42:] * 2], process_batch, close=True
    )
    null_key_values = " ".join(str(float(n)) for n in range(40))
    assert_same_rows(first, [(None, 0, 40, null_key_values), ("a", 0, 1, "None")])
    assert (idle, second, on_close) == (
        [],
        [(None, 0, 42, f"{null_key_values} 3.0 3.0")],
        [("a", 15, 1, "2.0")],
    )
    assert_same_rows(too_late_rows, rows[-1:])


def test_reducer_supports_tumbling_and_session_windows(any_blocks):
    def reduce_window(window):
        return max(row.seq for row in window.readings), min(
            row.temperature for row in window.readings
        )

    rows = make_out_of_order_readings()
    df = make_df(any_blocks, rows)
    summary = build_user_summary(MIN_TEMP_MAX_SEQ_REDUCER, df.schema)
    expected_windows = [
        (*window[:2], *reduce_window(window))
        for window in brute_force.late_windows(rows, 15, 15, 1, 4)
    ]
    expected_sessions = [
        (*session[:3], *reduce_window(session), True)
        for session in brute_force.replay_sessions(rows, 1, 1, 4)[0]
    ]
    assert_same_rows(
        watermarked_windows(df, TimeWindows(15), summary, LATENESS_POLICY).results,
        expected_windows,
    )
    assert_same_rows(
        sessionize_with_watermark(df, 1, summary, LATENESS_POLICY).results,
        expected_sessions,
    )


@pytest.mark.parametrize("any_order", [False, True])
def test_open_session_aggregates_each_reading_once(any_blocks, any_order):
    update_count = any_blocks.sparkContext.accumulator(0)

    def update(total, value):
        update_count.add(1)
        return total + value

    def process_batch(batch_df, state):
        aggregate = Aggregate(0.0, update, float, "total DOUBLE", float.__add__)
        summary = build_user_summary(
            replace(aggregate, any_order=True) if any_order else aggregate,
            batch_df.schema,
        )
        return sessionize_with_watermark(
            batch_df, 10, summary, LATENESS_POLICY, state=state
        ).results

    rows = make_readings(*[(n, 1) for n in range(100)], (111, 1, "b"))
    assert run_in_batches(any_blocks, [rows], process_batch) == [
        [("a", 0, 109, 100.0, True)]
    ]
    assert update_count.value == len(rows)


def test_most_frequent_temperature_per_session_shuffles_each_reading_about_once(spark):
    rows = make_readings(
        *[(100 + n // 20, n % 7, f"s{n % 5}") for n in range(4000)], (95, 0, "s0")
    )
    df = make_df(spark, rows)
    summary = with_row_count(build_user_summary(MOST_FREQUENT_TEMPERATURE, df.schema))
    with stage_totals(spark) as metrics:
        actual = rows_of(
            sessionize_with_watermark(df, 10, summary, LATENESS_POLICY).results
        )
    sessions = brute_force.replay_sessions(rows, 10, 1, 4)[0]
    assert_same_rows(
        actual,
        [
            (*session[:3], *count_and_mode(session.readings), True)
            for session in sessions
        ],
    )
    assert metrics["shuffled"] < 1.25 * len(rows)


def test_order_independent_session_aggregate_matches_brute_force_on_out_of_order_input(
    any_blocks,
):
    any_blocks.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, too_late_rows = random.Random(2), []
    lags = [0] * 8 + list(range(1, 14))
    sensors = "a" * 10 + "bbbcdefghijk"
    rows = make_readings(
        *[
            (n // 8 - rng.choice(lags), rng.randrange(4), rng.choice(sensors))
            for n in range(2000)
        ]
    )

    def process_batch(batch_df, state):
        summary = with_row_count(
            build_user_summary(MOST_FREQUENT_TEMPERATURE, batch_df.schema)
        )
        sessions_df, too_late_df = sessionize_with_watermark(
            batch_df, 2, summary, LATENESS_POLICY, state=state
        )
        too_late_rows.extend(rows_of(too_late_df))
        return sessions_df

    emitted_rows = sum(
        run_in_batches(any_blocks, [rows[:900], rows[900:]], process_batch, close=True),
        [],
    )
    current_sessions = [
        row[:-1]
        for row in {(row[0], row[2]): row for row in emitted_rows}.values()
        if row[-1]
    ]
    expected_sessions, expected_too_late, _ = brute_force.replay_sessions(rows, 2, 1, 4)
    assert_same_rows(
        current_sessions,
        [
            (*session[:3], *count_and_mode(session.readings))
            for session in expected_sessions
        ],
    )
    assert_same_rows(too_late_rows, expected_too_late)


def test_session_aggregate_preserves_arrival_order_across_arrow_batches(any_blocks):
    any_blocks.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = make_out_of_order_readings()
    df = make_df(any_blocks, rows)
    expected = [
        (
            *session[:3],
            " ".join(str(row.temperature) for row in sorted(session.readings)),
            True,
        )
        for session in brute_force.replay_sessions(rows, 1, 1, 4)[0]
    ]
    assert_same_rows(
        sessionize_with_watermark(
            df, 1, build_user_summary(CONCAT_AGGREGATE, df.schema), LATENESS_POLICY
        ).results,
        expected,
    )


def test_reducer_receives_last_record_of_large_window_unmodified(any_blocks):
    df = make_df(any_blocks, make_readings(*[(n // 20, n + 5) for n in range(200)]))
    summary = build_user_summary(MIN_WITH_NEXT_TIME, df.schema)
    assert_same_rows(
        watermarked_windows(df, TimeWindows(15), summary, LATENESS_POLICY).results,
        [("a", 0, 10, 5.0)],
    )


def test_aggregate_supports_non_importable_accumulator_class(any_blocks):
    class Total(float):
        def plus(self, other):
            return Total(self + other)

    df = make_df(any_blocks, make_readings(*[(0, 2)] * 50))
    summary = build_user_summary(
        Aggregate(Total(), Total.plus, float, "total DOUBLE", Total.plus), df.schema
    )
    assert_same_rows(
        watermarked_windows(df, TimeWindows(15), summary, LATENESS_POLICY).results,
        [("a", 0, 100.0)],
    )


@pytest.mark.parametrize(
    "logic",
    [
        replace(CONCAT_AGGREGATE, merge=None),
        replace(MIN_TEMP_MAX_SEQ_REDUCER, regroupable=False),
    ],
)
def test_rejects_non_mergeable_aggregate_or_reducer(spark, logic):
    with pytest.raises(ValueError, match="needs a merge"):
        build_user_summary(logic, make_df(spark, []).schema)
