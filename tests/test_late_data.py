import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import unix_seconds, window

from emberline.jobs.windows import backfill_minima, keep_window_minima
from emberline.operators.lateness import (
    LatenessPolicy,
    classify_arrivals,
    watermarked_windows,
    window_firings,
)
from emberline.operators.routing import union_streams, with_event_time
from emberline.operators.sessions import sessionize_with_watermark
from emberline.operators.watermarks import watermark_trace
from emberline.operators.windows import (
    TimeWindows,
    count_and_mean,
    minimum_and_last_time,
    summarize_windows,
)
from emberline.session import MAX_WATERMARK_STEPS, MIN_BLOCK_ROWS
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.streaming.runner import Run, start_updates
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows, rows_of
from tests.helpers import (
    StreamInputFolder,
    make_df,
    run_in_batches,
    make_readings,
    stage_totals,
)

WINDOWS = TimeWindows(15)
PATIENCE = LatenessPolicy(delay=3, lateness=60)
# The window [90, 105) closes at the fourth reading and expires at the eighth.
READINGS = make_readings(
    (100, 20),
    (107, 25),
    (104, 18),
    (108, 30),
    (95, 15),
    (167, 40),
    (101, 19),
    (168, 41),
    (102, 1),
)


def minima(rows, state):
    return watermarked_windows(
        rows, WINDOWS, minimum_and_last_time(), PATIENCE, state=state
    ).results.drop("id")


@pytest.mark.parametrize("max_steps", [1000, 0], ids=["looked up", "shuffled"])
def test_lookup_and_shuffle_watermarks_match_across_batches(spark, max_steps):
    spark.conf.set(MAX_WATERMARK_STEPS, max_steps)
    spark.conf.set(MIN_BLOCK_ROWS, 5)
    rows = brute_force.filter_valid(odd_tables.readings(200))
    actual = sum(
        run_in_batches(
            spark, [rows[:90], [], rows[90:]], partial(watermark_trace, delay=3)
        ),
        [],
    )
    expected = [
        (row.seq, max((prev_row.epoch_s - 3 for prev_row in rows[:n]), default=None))
        for n, row in enumerate(rows)
    ]
    assert_same_rows([(row[0], row[3]) for row in actual], expected)


def test_readings_are_classified_by_watermark_at_arrival(spark):
    classified_df = classify_arrivals(
        make_df(spark, READINGS), WINDOWS, PATIENCE
    ).select("seq", "watermark", "status")
    _, watermarks, statuses = zip(*sorted(rows_of(classified_df)))
    assert watermarks == (None, 97, 104, 104, 105, 105, 164, 164, 165)
    assert statuses == ("on_time",) * 4 + (
        "late_update",
        "on_time",
        "late_update",
        "on_time",
        "too_late",
    )


def test_window_fires_once_on_time_and_once_per_late_reading(spark):
    firings_df = window_firings(
        make_df(spark, READINGS), WINDOWS, minimum_and_last_time(), PATIENCE
    )
    expected = [
        (1, "on_time", 18.0, 104),
        (2, "late_update", 15.0, 95),
        (3, "late_update", 15.0, 101),
    ]
    assert_same_rows(firings_df.filter("start_s = 90").drop("id", "start_s"), expected)


def test_stream_emits_window_on_close_and_updates_it_until_expiry(spark):
    outputs = run_in_batches(
        spark, [READINGS[:3]] + [[row] for row in READINGS[3:]], minima, close=True
    )
    first_window = [[(90, 18.0, 104)], [(90, 15.0, 95)]]
    assert outputs == [
        [],
        *first_window,
        [(105, 25.0, 108)],
        [(90, 15.0, 101)],
        [],
        [],
        [(165, 40.0, 168)],
    ]


def test_reading_is_too_late_only_if_all_its_sliding_windows_expired(spark):
    readings_df = make_df(spark, make_readings((76, 1), (10, 2), (9, 3)))
    windowed = watermarked_windows(
        readings_df, TimeWindows(10, 5), count_and_mean(), LatenessPolicy(1, 60)
    )
    assert_same_rows(windowed.results.select("start_s"), [(10,), (70,), (75,)])
    assert_same_rows(windowed.too_late, readings_df.filter("seq = 3"))


def test_window_size_need_not_be_multiple_of_slide(spark):
    assigned_df = TimeWindows(7, 3).assign(spark.range(-4, 5), "id")
    expected = [
        (time, start)
        for time in range(-4, 5)
        for start in range(-12, 6, 3)
        if start <= time < start + 7
    ]
    assert_same_rows(assigned_df, expected)


def test_late_reading_merges_and_replaces_emitted_sessions(spark):
    def compute_session_changes(rows, state):
        changes_df = sessionize_with_watermark(
            rows, 1, count_and_mean(), LatenessPolicy(1, 60), state=state
        ).results
        return changes_df.select("is_add", "start_s", "end_s", "cnt")

    rows = make_readings((10, 1), (12, 1), (20, 1), (11, 1))
    before, after, at_end = map(
        sorted,
        run_in_batches(
            spark, [rows[:3], rows[3:]], compute_session_changes, close=True
        ),
    )
    assert before == [(True, 10, 11, 1), (True, 12, 13, 1)]
    assert after == [(False, 10, 11, 1), (True, 10, 13, 3)]
    assert at_end == [(True, 20, 21, 1)]


@pytest.mark.parametrize(("gap", "lateness"), [(1, 2), (3, 0)])
def test_sessions_match_brute_force_for_out_of_order_readings(
    any_blocks, gap, lateness
):
    rng = random.Random(gap)
    lags = [0] * 6 + list(range(1, 6 * gap + 6))
    rows = make_readings(
        *[(n * gap // 5 - rng.choice(lags), n, rng.choice("aaaab")) for n in range(900)]
    )

    def union_session_outputs(batch_df, state):
        changes_df, too_late_df = sessionize_with_watermark(
            batch_df, gap, count_and_mean(), LatenessPolicy(1, lateness), state=state
        )
        return union_streams(changes_df, too_late_df.select("seq"))

    sessions_by_key, too_late_seqs = {}, []
    for output in run_in_batches(
        any_blocks,
        [rows[:333], rows[333:340], rows[340:]],
        union_session_outputs,
        close=True,
    ):
        too_late_seqs += [seq for *_, seq in output if seq is not None]
        changes = [row for row in output if row[-1] is None]
        assert set(
            Counter((sensor, end) for sensor, _, end, *_ in changes).values()
        ) <= {1}
        sessions_by_key |= {
            (row[0], row[2]): row[:5] if row[5] else None for row in changes
        }

    expected_sessions, expected_too_late_seqs = brute_force.late_sessions(
        rows, gap, 1, lateness
    )
    assert_same_rows(filter(None, sessions_by_key.values()), expected_sessions)
    assert sorted(too_late_seqs) == expected_too_late_seqs


def compute_session_means(spark, batches):
    """Return the final sessions after all ``batches`` and the sorted ``seq`` values of too-late readings."""
    too_late_seqs = []

    def compute_session_changes(batch_df, state):
        changes_df, too_late_df = sessionize_with_watermark(
            batch_df, 1, count_and_mean(), LatenessPolicy(1, 4), state=state
        )
        too_late_seqs.extend(seq for seq, *_ in rows_of(too_late_df))
        return changes_df

    latest_by_key = {
        (row[0], row[2]): row
        for row in sum(
            run_in_batches(spark, batches, compute_session_changes, close=True), []
        )
    }
    return [row[:-1] for row in latest_by_key.values() if row[-1]], sorted(
        too_late_seqs
    )


def test_session_means_limit_rows_read_and_shuffled(spark):
    rng, lags = random.Random(4), [0] * 98 + [2, 9]
    rows = make_readings(
        *[
            (n // 10 - rng.choice(lags), n % 7, f"s{rng.randrange(200)}")
            for n in range(6000)
        ]
    )
    with stage_totals(spark) as metrics:
        sessions, too_late_seqs = compute_session_means(
            spark, [rows[:3000], rows[3000:]]
        )
    expected_sessions, expected_too_late_seqs = brute_force.late_sessions(rows, 1, 1, 4)
    assert_same_rows(sessions, expected_sessions)
    assert too_late_seqs == expected_too_late_seqs
    assert metrics["read"] < 1.5 * len(rows)
    assert metrics["shuffled"] < 1.5 * len(rows)


def test_session_means_handle_nulls_duplicates_and_empty_batches(spark):
    rows = make_readings(
        (10, 1, None), (12, 2), (15, 0, "b"), (11, 3, None), (9, 5, None), (13, 5)
    )
    rows[2] = rows[2]._replace(temperature=None)
    sessions, too_late_seqs = compute_session_means(spark, [rows[:3], [], rows[3:] * 2])
    assert_same_rows(
        sessions,
        [(None, 10, 12, 3, 7 / 3), ("a", 12, 14, 3, 4.0), ("b", 15, 16, 1, None)],
    )
    # Duplicate too-late readings with the same seq count as a single arrival.
    assert too_late_seqs == [5]


def test_backfill_applies_too_late_readings_and_is_idempotent(spark, tmp_path):
    rows = brute_force.filter_valid(odd_tables.readings())
    minima_table = KeyedTable(str(tmp_path / "minima"), ["id", "start_s"])
    too_late_table = AppendTable(str(tmp_path / "late"))
    source = StreamInputFolder(spark, tmp_path / "in")
    source.deliver(rows)
    keep_window_minima(
        source.stream,
        minima_table,
        too_late_table,
        run=Run(str(tmp_path / "checkpoint")),
    ).finish()
    classified_df = classify_arrivals(make_df(spark, rows), WINDOWS, PATIENCE)
    assert_same_rows(
        too_late_table.read(spark),
        classified_df.filter("status = 'too_late'").select(*rows[0]._fields),
    )

    backfill_minima(spark, minima_table, too_late_table)
    backfilled_rows = rows_of(minima_table.read(spark))
    expected_df = summarize_windows(
        make_df(spark, rows), WINDOWS, minimum_and_last_time()
    )
    assert_same_rows(
        [row[:3] for row in backfilled_rows], expected_df.drop("last_epoch_s")
    )
    assert (
        backfill_minima(spark, minima_table, too_late_table)
        .filter("NOT old_min <=> new_min")
        .isEmpty()
    )
    assert_same_rows(minima_table.read(spark), backfilled_rows)


def test_event_time_works_with_native_spark_watermark(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "in")
    counts_table = AppendTable(str(tmp_path / "counts"))
    source.deliver(make_readings((1, 0), (9, 0), (30, 0)))
    watermarked_df = with_event_time(source.stream, "epoch_s", "s").withWatermark(
        "ts", "1 second"
    )
    counts_df = (
        watermarked_df.groupBy(window("ts", "10 seconds"))
        .count()
        .select(unix_seconds("window.end"), "count")
    )
    start_updates(
        counts_df, counts_table.write, Run(str(tmp_path / "checkpoint")), "append"
    ).wait()
    assert_same_rows(counts_table.read(spark), [(10, 2)])
