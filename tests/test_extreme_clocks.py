"""Timestamps near the int64 limits must not fail or stall a job, and representable results must be correct."""

from functools import partial

import pytest

from emberline.functions.clocks import FIRST_INSTANT, LAST_INSTANT, add_duration
from emberline.operators import alignment, lateness, sessions, watermarks, windows
from emberline.operators.lateness import LatenessPolicy
from emberline.operators.session_changes import build_session_mean_changelog
from emberline.operators.windows import TimeWindows, count_and_mean
from tests import brute_force
from tests.compare import assert_same_rows
from tests.helpers import make_df, run_in_batches
from tests.odd_tables import START, Reading

NEAR_MIN_TIMESTAMPS = [FIRST_INSTANT + n for n in (0, 1, 1, 7, 8, 30, 2, 200, 0)]
NEAR_MAX_TIMESTAMPS = [LAST_INSTANT - n for n in (90, 70, 9, 1, 0, 0, 30)]
ROWS = [
    Reading(n, "a", time, float(n), START)
    for n, time in enumerate(
        [
            *NEAR_MIN_TIMESTAMPS,
            5,
            *NEAR_MAX_TIMESTAMPS,
            *NEAR_MIN_TIMESTAMPS[:2],
            6,
            LAST_INSTANT,
        ]
    )
]
BATCHES = [ROWS[:2], ROWS[2:15], ROWS[15:]]
LATENESS_POLICY = LatenessPolicy(3, 60)


@pytest.fixture(params=["true", "false"], ids=["ansi", "wrapping"])
def spark(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    return spark


def compute_expected_watermarks(delay):
    return [
        max((row.epoch_s - delay for row in ROWS[:n]), default=-(2**64))
        for n in range(len(ROWS))
    ]


def collect_stream_output(spark, operator):
    return sum(run_in_batches(spark, BATCHES, operator, close=True), [])


@pytest.mark.parametrize("size, slide", [(15, 15), (10, 5)])
def test_windows(spark, size, slide):
    def aggregate_windows(df, state):
        return lateness.watermarked_windows(
            df, TimeWindows(size, slide), count_and_mean(), LATENESS_POLICY, state=state
        )[0]

    counts_by_start = {
        start: count
        for _, start, count, _ in collect_stream_output(spark, aggregate_windows)
    }
    expected = [
        w
        for w in brute_force.late_windows(ROWS, size, slide, 3, 60)
        if w.start + slide > FIRST_INSTANT
    ]
    assert counts_by_start == {
        max(w.start, FIRST_INSTANT): len(w.readings) for w in expected
    }


def test_sql_window_ends_are_clamped(spark):
    expected = [
        (min(w.end, LAST_INSTANT), len(w.readings))
        for w in brute_force.late_windows(ROWS, 10, 10, 0, 2**65)
    ]
    assert_same_rows(
        windows.window_means_by_sql(make_df(spark, ROWS), 10).select("end_s", "cnt"),
        expected,
    )


def test_lateness_reports(spark):
    df = make_df(spark, ROWS)
    window_spec = TimeWindows(15)
    window_lags = [
        watermark - (row.epoch_s // 15 * 15 + 15)
        for row, watermark in zip(ROWS, compute_expected_watermarks(3))
    ]
    statuses = [
        "too_late" if lag >= 60 else "late_update" if lag >= 0 else "on_time"
        for lag in window_lags
    ]
    assert_same_rows(
        lateness.classify_arrivals(df, window_spec, LATENESS_POLICY).select(
            "seq", "status"
        ),
        enumerate(statuses),
    )
    counts = map(statuses.count, ("on_time", "late_update", "too_late"))
    assert_same_rows(
        lateness.lateness_profile(df, window_spec, [3], [60]), [(3, 60, *counts)]
    )
    too_late_df = lateness.watermarked_windows(
        df, window_spec, count_and_mean(), LATENESS_POLICY
    ).too_late
    assert_same_rows(
        too_late_df,
        [row for row, status in zip(ROWS, statuses) if status == "too_late"],
    )
    firings_df = lateness.window_firings(
        df, window_spec, count_and_mean(), LATENESS_POLICY
    )
    assert firings_df.filter("kind = 'late_update'").count() == statuses.count(
        "late_update"
    )
    event_lags = [
        min(max(watermark - row.epoch_s, 0), LAST_INSTANT)
        for row, watermark in zip(ROWS, compute_expected_watermarks(3))
    ]
    assert_same_rows(
        watermarks.watermark_trace(df, 3).select("seq", "behind"), enumerate(event_lags)
    )


def test_sessions(spark):
    def clamp_session_ends(rows):
        return [
            (*leading_fields, min(end, LAST_INSTANT), count, mean)
            for *leading_fields, end, count, mean in rows
        ]

    df = make_df(spark, ROWS)
    expected_unbounded, expected_watermarked = (
        clamp_session_ends(brute_force.late_sessions(ROWS, 2, 3, allowed_lateness)[0])
        for allowed_lateness in (2**65, 60)
    )
    assert_same_rows(sessions.sessionize(df, 2, count_and_mean()), expected_unbounded)
    assert_same_rows(
        sessions.sessionize_with_watermark(
            df, 2, count_and_mean(), LATENESS_POLICY
        ).results.drop("is_add"),
        expected_watermarked,
    )
    changes = collect_stream_output(
        spark,
        lambda batch_df, state: build_session_mean_changelog(
            batch_df, 2, LATENESS_POLICY, state=state
        ).results,
    )
    assert_same_rows(
        changes, clamp_session_ends(brute_force.session_changes(ROWS, 2, 3, 60))
    )


def test_row_with_unreachable_release_time_is_flushed_at_end_of_stream(spark):
    emitted_rows = collect_stream_output(
        spark,
        partial(
            watermarks.release_in_event_time, delay=1, due=add_duration("epoch_s", 1)
        ),
    )
    assert_same_rows(
        emitted_rows,
        [
            row
            for row, watermark in zip(ROWS, compute_expected_watermarks(1))
            if row.epoch_s >= watermark
        ],
    )


def test_resampling(spark):
    grid = [FIRST_INSTANT + n for n in (8, 18, 28)] + [
        LAST_INSTANT - n for n in range(7, 90, 10)
    ]
    assert_same_rows(
        alignment.resample(make_df(spark, ROWS), 10, 60).select("grid"), zip(grid)
    )
