import random
from datetime import timedelta

import numpy as np
import pytest

from emberline.operators.baselines import compute_clipped_baselines
from emberline.operators.clusters import cluster_keys
from emberline.operators.tokens import frequent_words
from emberline.operators.trends import fit_linear_trend, forecast_held_out
from emberline.session import MIN_BLOCK_ROWS
from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df, run_in_batches, make_readings
from tests.odd_tables import START, Reading


@pytest.mark.parametrize(
    "block_rows", [10_000, 100, 2], ids=["gathered", "as a histogram", "by aggregation"]
)
def test_clipping_strategies_produce_same_baseline(spark, block_rows):
    spark.conf.set(MIN_BLOCK_ROWS, block_rows)
    rng = random.Random(0)
    values = [round(rng.gauss(20, 0.3), 1) for _ in range(2000)] + [
        1e12,
        1e6,
        85,
        -127,
        25,
    ]
    rows = make_readings(
        *[(0, value) for value in values], (0, 7, "alone"), *[(0, 0.1, "stuck")] * 300
    )
    expected = brute_force.clip_readings(rows)
    assert expected[0][3] >= 4
    assert_same_rows(compute_clipped_baselines(make_df(spark, rows)), expected)


def test_drift_is_precise_for_millisecond_intervals_across_hour_boundary(spark):
    hour_start = START.replace(minute=0)
    rows = [
        Reading(n, "steep", 0, 20.0 + n, hour_start + timedelta(milliseconds=n - 2))
        for n in range(5)
    ]
    rows += [Reading(5 + n, "at once", 0, 1.0 + n, hour_start) for n in range(2)]
    assert_same_rows(
        fit_linear_trend(make_df(spark, rows)),
        [("steep", 5, 3_600_000.0, 20.0), ("at once", 2, None, 1.5)],
    )


def test_drift_is_precise_for_burst_with_spike_late_in_hour(spark):
    burst_start = START.replace(minute=36, second=44, microsecond=889_000)
    points = [(0, 26.3), (1, 54.6), (1, 25.7), (1, 25.9), (2, 25.6)]
    rows = [
        Reading(n, "a", 0, value, burst_start + timedelta(milliseconds=ms))
        for n, (ms, value) in enumerate(points)
    ]
    assert_same_rows(
        fit_linear_trend(make_df(spark, rows).coalesce(1)),
        [("a", 5, -1_260_000.0, 31.97)],
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [([5] * 9, 1), ([5] * 30 + [6], 2), ([5] * 30 + [6, 7, 8, 90], 4)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, levels, clusters
):
    rows = make_readings(*[(0, level, f"sensor_{n}") for n, level in enumerate(levels)])
    cluster_ids_df = cluster_keys(make_df(spark, rows)).select("cluster_no").distinct()
    assert_same_rows(cluster_ids_df, [(index + 1,) for index in range(clusters)])


def test_forecast_beats_naive_baseline_without_data_leakage(spark):
    rng = random.Random(0)
    rows = make_readings(
        *[(n, 20 + rng.gauss(0, 1) + 50 * (rng.random() < 0.02)) for n in range(1000)]
    )
    forecasts = sorted(rows_of(forecast_held_out(make_df(spark, rows))))
    seqs, _, actual, previous, predicted = map(np.array, zip(*forecasts))
    assert list(seqs) == list(range(801, 1001))
    assert np.mean((predicted - actual) ** 2) < 0.7 * np.mean((previous - actual) ** 2)

    perturbed_rows = [
        row._replace(temperature=-40.0) if row.seq >= 900 else row for row in rows
    ]
    perturbed_forecasts = sorted(
        rows_of(forecast_held_out(make_df(spark, perturbed_rows)))
    )
    assert [row[-1] for row in perturbed_forecasts[:100]] == pytest.approx(
        list(predicted[:100])
    )


def test_frequent_words_error_bounds_hold_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 1000 = 0 THEN 'borderline' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    [(word, estimate, total)] = rows_of(
        frequent_words(spark.range(400_000).selectExpr(f"{word_expr} AS line"))
    )
    assert (word, total) == ("borderline", 400_000)
    assert 400 <= estimate <= 500


def test_frequent_words_error_bounds_hold_across_empty_and_nonempty_batches(spark):
    word_expr = "CASE WHEN id % 1000 = 0 THEN 'borderline' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    id_ranges = iter([(0, 0), (0, 300_000), (0, 0), (300_000, 400_000)])

    def process_next_batch(_, state):
        return frequent_words(
            spark.range(*next(id_ranges)).selectExpr(f"{word_expr} AS line"),
            state=state,
        )

    first_output, second_output, third_output, [(word, estimate, total)] = (
        run_in_batches(spark, [[]] * 4, process_next_batch)
    )
    assert first_output == [] and second_output == third_output
    assert (word, total) == ("borderline", 400_000)
    assert 400 <= estimate <= 500
