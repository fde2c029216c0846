"""Test operators against hand-calculated results for eight sample readings."""

import pytest

from emberline.operators import changelog, recipes, rolling
from emberline.operators.custom import aggregate_by_key, rolling_reduce
from emberline.operators.latest import count_by_key, last_by_key
from emberline.operators.ranking import get_top_values
from emberline.operators.routing import (
    union_streams,
    filter_by_tags,
    select_sensor_temperatures,
    tag_high_low,
    filter_by_id_prefix,
)
from emberline.operators.sessions import sessionize
from emberline.operators.windows import (
    TimeWindows,
    coldest_record,
    count_and_mean,
    aggregate_count_windows,
    minimum_and_last_time,
    summarize_windows,
)
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df, make_readings

READINGS = make_readings(
    (199, 35.8),
    (201, 15.4, "sensor_6"),
    (202, 6.7, "sensor_7"),
    (205, 38.1, "sensor_10"),
    (206, 32.2),
    (208, 16.2),
    (210, 29.7),
    (213, 30.9),
    sensor="sensor_1",
)


@pytest.fixture
def readings(spark):
    return make_df(spark, READINGS)


def filter_first_sensor(df):
    return df.filter("id = 'sensor_1'").drop("id")


def collect_sorted_seqs(df):
    return sorted(seq for (seq,) in rows_of(df.select("seq")))


def test_filtering_and_routing(readings):
    tagged_df = tag_high_low(readings)
    high_df = filter_by_tags(tagged_df, "high")
    low_df = filter_by_tags(tagged_df, "low")
    assert select_sensor_temperatures(readings, "sensor_1").count() == 5
    assert collect_sorted_seqs(filter_by_id_prefix(readings, "sensor_1")) == [
        1,
        4,
        5,
        6,
        7,
        8,
    ]
    assert (collect_sorted_seqs(high_df), collect_sorted_seqs(low_df)) == (
        [1, 4, 5, 8],
        [2, 3, 6, 7],
    )
    assert (
        union_streams(high_df, low_df, filter_by_tags(tagged_df, "high", "low")).count()
        == 16
    )


@pytest.mark.parametrize(
    ("operator", "times"),
    [
        (rolling.rolling_coldest, [199, 206, 208, 208, 208]),
        (rolling.rolling_minimum, [199, 206, 208, 210, 213]),
        (
            lambda df: rolling_reduce(df, recipes.MIN_WITH_NEXT_TIME),
            [199, 207, 209, 211, 214],
        ),
    ],
)
def test_rolling_minimum_variants_report_different_timestamps(
    readings, operator, times
):
    assert_same_rows(
        filter_first_sensor(operator(readings)),
        zip([1, 5, 6, 7, 8], times, [35.8, 32.2, 16.2, 16.2, 16.2]),
    )


def test_running_and_moving_means(readings):
    expected_running = [(1, 35.8), (5, 34.0), (6, 28.066667), (7, 28.475), (8, 28.96)]
    expected_moving = [
        (1, 1, 35.8),
        (5, 2, 34.0),
        (6, 3, 28.066667),
        (7, 3, 26.033333),
        (8, 3, 25.6),
    ]
    assert_same_rows(
        filter_first_sensor(rolling.rolling_mean(readings)), expected_running, 1e-6
    )
    assert_same_rows(
        filter_first_sensor(rolling.moving_average(readings)).drop("epoch_s"),
        expected_moving,
        1e-6,
    )


def test_applied_count_changelog_matches_count_by_key(readings):
    changelog_df = changelog.count_changelog(readings)
    assert changelog_df.count() == 12
    assert_same_rows(
        changelog.apply_changelog(changelog_df), count_by_key(readings, "id")
    )


def test_top_two_matches_across_ranking_aggregate_and_changelog(readings):
    expected = [("sensor_1", 1, 35.8), ("sensor_1", 2, 32.2)]
    expected += [("sensor_6", 1, 15.4), ("sensor_7", 1, 6.7), ("sensor_10", 1, 38.1)]
    assert_same_rows(get_top_values(readings), expected)
    assert_same_rows(aggregate_by_key(readings, recipes.TOP_TWO_TEMPERATURES), expected)
    snapshot_df = changelog.apply_changelog(changelog.top_changelog(readings))
    assert_same_rows(snapshot_df.select("id", "rank_no", "temperature"), expected)


def test_latest_temperature_per_sensor(readings):
    expected = [
        ("sensor_1", 30.9),
        ("sensor_6", 15.4),
        ("sensor_7", 6.7),
        ("sensor_10", 38.1),
    ]
    assert_same_rows(last_by_key(readings, ["id"], "seq", ["temperature"]), expected)


@pytest.mark.parametrize(
    ("windows", "summary", "total", "expected"),
    [
        (
            TimeWindows(15),
            minimum_and_last_time,
            5,
            [(195, 16.2, 208), (210, 29.7, 213)],
        ),
        (
            TimeWindows(15),
            coldest_record,
            5,
            [(195, 6, 208, 16.2), (210, 7, 210, 29.7)],
        ),
        (
            TimeWindows(10),
            count_and_mean,
            6,
            [(190, 1, 35.8), (200, 2, 24.2), (210, 2, 30.3)],
        ),
        (
            TimeWindows(10, 5),
            minimum_and_last_time,
            11,
            [
                (190, 35.8, 199),
                (195, 35.8, 199),
                (200, 16.2, 208),
                (205, 16.2, 213),
                (210, 29.7, 213),
            ],
        ),
    ],
)
def test_time_windows(readings, windows, summary, total, expected):
    result_df = summarize_windows(readings, windows, summary())
    assert result_df.count() == total
    assert_same_rows(filter_first_sensor(result_df), expected)


@pytest.mark.parametrize(
    ("gap", "expected"),
    [
        (
            1,
            [(199, 200, 1), (206, 207, 1), (208, 209, 1), (210, 211, 1), (213, 214, 1)],
        ),
        (2, [(199, 201, 1), (206, 212, 3), (213, 215, 1)]),
        (10, [(199, 223, 5)]),
    ],
)
def test_sessions(readings, gap, expected):
    assert_same_rows(
        filter_first_sensor(sessionize(readings, gap, count_and_mean())).drop(
            "avg_temperature"
        ),
        expected,
    )


def test_count_windows_exclude_incomplete_final_window(readings):
    expected = [("sensor_1", 1, 32.2, 206), ("sensor_1", 2, 16.2, 210)]
    assert_same_rows(
        aggregate_count_windows(readings, 2, minimum_and_last_time()), expected
    )
