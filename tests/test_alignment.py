"""Tests for stream-stream joins and resampling."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from emberline.jobs.alignment import cross_check_feed
from emberline.model import FEED_READINGS
from emberline.operators.alignment import resample
from tests.compare import assert_same_rows
from tests.helpers import StreamInputFolder, make_df, make_readings

READINGS = make_readings((10, 1), (10, 2), (20, 30), (25, math.nan), (40, 5, "b"))
FEED = make_readings(
    (9, 0), (10, 12), (19, 12.5), (30, math.inf), (30, 0, "b"), first_seq=3
)
EXPECTED_ROWS = [
    (3, "a", 0.0, None, None, None, None),
    (4, "a", 12.0, 2, 2.0, 0, False),
    (5, "a", 12.5, 2, 2.0, 9000, True),
    (6, "a", math.inf, 3, 30.0, 10_000, None),
    (7, "b", 0.0, None, None, None, None),
]
ARRIVAL_SCENARIOS = {
    "feed ahead": [(FEED, READINGS[:1]), ([], READINGS[1:])],
    "readings ahead": [([], READINGS), (FEED[:2], []), (FEED[2:], [])],
}


@pytest.fixture
def deliver(spark, tmp_path, run, table):
    feed = StreamInputFolder(spark, tmp_path / "feed", FEED_READINGS)
    readings = StreamInputFolder(spark, tmp_path / "readings")

    def deliver_and_run(feed_rows, reading_rows):
        feed.deliver(feed_rows)
        readings.deliver(reading_rows)
        job = cross_check_feed(feed.stream, readings.stream, table("checked"), run=run)
        job.wait()
        return job

    return deliver_and_run


@pytest.mark.parametrize("name", ARRIVAL_SCENARIOS)
def test_join_handles_either_stream_running_ahead(spark, table, deliver, name):
    jobs = [deliver(*rows) for rows in ARRIVAL_SCENARIOS[name]]
    assert_same_rows(table("checked").read(spark), EXPECTED_ROWS[:3])
    jobs[-1].finish()
    assert_same_rows(table("checked").read(spark), EXPECTED_ROWS)


def test_join_fails_on_out_of_order_batches(deliver):
    deliver(FEED, READINGS[2:])
    with pytest.raises(StreamingQueryException, match="has been processed"):
        deliver([], READINGS[:2])


def test_resample_interpolates_short_gaps_and_keeps_last_arrival_per_second(any_blocks):
    rows = make_readings(
        (-15, 0), (5, 99), (5, 20), (20, 5), (41, 1), (61, 1), (83, 7), (3, 1, "b")
    )
    expected = [
        (-10, 5.0, True),
        (0, 15.0, True),
        (10, 15.0, True),
        (20, 5.0, False),
        (50, 1.0, True),
        (60, 1.0, True),
    ]
    assert_same_rows(
        resample(make_df(any_blocks, rows), step=10, max_gap=20).drop("id"), expected
    )
