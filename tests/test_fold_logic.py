"""A splittable fold must reach the same state whether it applies a block's summary or processes each of its rows."""

from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.model import SENSOR
from emberline.operators.recipes import DeadbandFilter
from emberline.operators.rolling import ExponentialSmoothing
from emberline.operators.sessions import SessionStartTracker
from tests import brute_force
from tests.helpers import make_readings

thorough_settings = settings(max_examples=400, deadline=None, database=None)
cut_points = st.sets(st.integers(1, 59), max_size=6)
steps = st.lists(
    st.tuples(
        st.integers(0, 4), st.sampled_from([-2.5, -0.7, 0.0, 0.0, 0.1, 0.1, 0.5, 1.0])
    ),
    min_size=1,
    max_size=60,
)


def make_random_walk(deltas):
    time_deltas, temperature_deltas = zip(*deltas)
    return make_readings(*zip(accumulate(time_deltas), accumulate(temperature_deltas)))


def columns(readings):
    return {
        name: np.array([getattr(row, name) for row in readings])
        for name in ("seq", "epoch_s", "temperature")
    }


def run_in_blocks(fold, arrays, split_points, to_comparable=lambda state: state):
    row_count = len(next(iter(arrays.values())))
    state, output = None, []
    for start, end in pairwise(
        sorted({0, row_count} | {index for index in split_points if index < row_count})
    ):
        block = {name: values[start:end] for name, values in arrays.items()}
        state_from_summary = fold.advance(state, fold.summarize(block))
        state, emitted = fold.run(state, block)
        assert state_from_summary == to_comparable(state)
        output += zip(*emitted)
    return output + list(zip(*fold.close(state)[1]))


@thorough_settings
@given(steps, cut_points, st.sampled_from([0.0, 0.5, 1.0, 4.0]))
def test_deadband_matches_brute_force(deltas, split_points, threshold):
    readings = make_random_walk(deltas)
    emitted_rows = run_in_blocks(
        DeadbandFilter(threshold), columns(readings), split_points
    )
    assert emitted_rows == [
        (seq, value, suppressed_count)
        for seq, _, value, suppressed_count in brute_force.deadband(readings, threshold)
    ]


@thorough_settings
@given(steps, cut_points, st.sampled_from([0.01, 0.1, 1.0]))
def test_smoothing_matches_brute_force(deltas, split_points, weight):
    readings = make_random_walk(deltas)
    fold = ExponentialSmoothing(weight, SENSOR)
    means = run_in_blocks(
        fold,
        columns(readings),
        split_points,
        lambda mean: pytest.approx(mean, abs=1e-9),
    )
    expected = [mean for *_, mean in brute_force.smooth_readings(readings, weight)]
    assert [mean for _, mean in means] == pytest.approx(expected, abs=1e-9)


@thorough_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.sampled_from([True] + [False] * 7)),
        min_size=1,
        max_size=60,
    ),
    cut_points,
    st.integers(1, 3),
)
def test_session_start_tracking_is_independent_of_block_boundaries(
    arrivals, split_points, gap
):
    times, session_start_flags = map(np.array, zip(*arrivals))
    fold = SessionStartTracker(gap, "time", ["time"], "time BIGINT")
    arrays = {"time": times, "_founder": session_start_flags}
    assert run_in_blocks(fold, arrays, split_points) == run_in_blocks(fold, arrays, ())
