"""Validate each stored-table query against its SQL, falling back to a brute-force reference, then to invariants."""

import json
import math
import statistics
import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from emberline.queries import alerts, traces, windows, words
from emberline.queries.shared_sql import VALID_LINES_SQL
from tests import brute_force
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.odd_tables import Reading

Check = Callable[[pa.Table, str], None]

# Queries that reuse the reference SQL of an equivalent query.
_SHARED_SQL = {
    "moving_average_named_window": traces.MOVING_AVERAGE_HISTORY_SQL,
    "top_two_changelog_history": traces.TOP_TWO_CHANGELOG_SQL,
    "tumbling_count_average_by_sql": windows.TUMBLING_COUNT_AVERAGE_STREAM_SQL,
}
_EXTRA_CHECKS: dict[str, Check] = {}


def _check(function: Check) -> Check:
    _EXTRA_CHECKS[function.__name__] = function
    return function


def _load_valid_readings(folder: str) -> list:
    return brute_force.filter_valid(brute_force.load_readings(folder))


def _assert_labels_round_trip(result: pa.Table) -> None:
    for sensor, mean, label in rows_of(
        result.select(["id", "avg_temperature", "label"])
    ):
        label_sensor, _, label_mean = label.rpartition(":")
        assert (label_sensor, float(label_mean)) == (sensor, mean)


@_check
def running_average_state(result, folder):
    _assert_labels_round_trip(result)


@_check
def average_changelog(result, folder):
    current_means = {}
    for _, is_add, sensor, mean in sorted(rows_of(result)):
        if is_add:
            assert sensor not in current_means
            current_means[sensor] = mean
        else:
            assert current_means.pop(sensor) == mean


@_check
def rolling_text_files(result, folder):
    assert all(name.startswith("part-") for name in result["file_name"].to_pylist())


@_check
def index_reading_documents(result, folder):
    for row in result.to_pylist():
        assert json.loads(row["doc"]) == {
            name: row[name] for name in ("id", "temperature", "ts")
        }


@_check
def index_count_documents(result, folder):
    for sensor, count, doc in rows_of(result):
        assert json.loads(doc) == {"id": sensor, "count": count}


@_check
def processing_time_column(result, folder):
    assert_same_rows(
        result.drop_columns(["pt", "pt_text"]),
        [row[:4] for row in brute_force.load_readings(folder)],
    )
    for processing_time, epoch_text in set(rows_of(result.select(["pt", "pt_text"]))):
        assert timedelta(0) <= datetime.now(UTC) - processing_time < timedelta(hours=1)
        assert epoch_text == str(int(processing_time.timestamp()))


@_check
def keyed_fold_deadband(result, folder):
    assert_same_rows(result, brute_force.deadband(_load_valid_readings(folder)))


@_check
def smoothed_temperature(result, folder):
    assert_same_rows(result, brute_force.smooth_readings(_load_valid_readings(folder)))


@_check
def rising_alert_history(result, folder):
    assert_same_rows(
        result, brute_force.rising_alerts(_load_valid_readings(folder), 10)
    )


@_check
def rising_alert_stream(result, folder):
    expected_alerts = brute_force.rising_alerts(
        _load_valid_readings(folder), 5000, brute_force.arrival_ms
    )
    assert_same_rows(
        result,
        [
            (sensor, fire_ms, f"传感器{sensor}的温度连续5秒连续上升")
            for sensor, fire_ms in expected_alerts
        ],
    )


@_check
def session_average_late_stream(result, folder):
    assert_same_rows(
        result.drop_columns("label"),
        brute_force.late_sessions(_load_valid_readings(folder), 1, 1, 60)[0],
    )
    _assert_labels_round_trip(result)


@_check
def session_too_late_side_output(result, folder):
    assert_same_rows(
        result,
        [
            row[:4]
            for row in brute_force.replay_sessions(
                _load_valid_readings(folder), 1, 1, 60
            )[1]
        ],
    )


def _load_line_readings(folder: str) -> list[Reading]:
    sql = f"SELECT seq, id, epoch_s, temperature, arrived_at FROM {VALID_LINES_SQL}"
    return [Reading(*row) for row in rows_of(run_sql(sql, folder))]


@_check
def lines_to_session_means(result, folder):
    readings = [
        row
        for row in _load_line_readings(folder)
        if row.epoch_s <= row.arrived_at.timestamp() + 60
    ]
    assert_same_rows(result, brute_force.late_sessions(readings, 1, 1, 60)[0])


@_check
def session_changelog(result, folder):
    assert_same_rows(
        result, brute_force.session_changes(_load_valid_readings(folder), 1, 1, 60)
    )
    current_sessions = set()
    for _, is_add, *session in sorted(rows_of(result)):
        (current_sessions.add if is_add else current_sessions.remove)(tuple(session))
    assert_same_rows(
        current_sessions,
        brute_force.late_sessions(_load_valid_readings(folder), 1, 1, 60)[0],
    )


@_check
def windowed_user_aggregate(result, folder):
    def summarize_window(window_type, window):
        counts = Counter(row.temperature for row in window.readings)
        return (
            window_type,
            *window[:3],
            counts.total(),
            *max(sorted(counts.items()), key=lambda entry: entry[1]),
        )

    rows = _load_valid_readings(folder)
    tumbling = [
        summarize_window("tumbling", window)
        for window in brute_force.late_windows(rows, 15, 15, 3, 60)
    ]
    sessions = [
        summarize_window("session", session)
        for session in brute_force.replay_sessions(rows, 10, 3, 60)[0]
    ]
    assert_same_rows(result, tumbling + sessions)


@_check
def timed_rule_digests(result, folder):
    assert_same_rows(
        result, brute_force.compute_digests(_load_line_readings(folder), 10, 5000)
    )


@_check
def clipped_baseline(result, folder):
    assert_same_rows(result, brute_force.clip_readings(_load_valid_readings(folder)))


@_check
def wall_clock_timers(result, folder):
    expected = []
    for sensor, series in brute_force.group_by_sensor(
        _load_valid_readings(folder)
    ).items():
        rising_flags = [
            b.temperature > a.temperature
            for a, b in zip(series, series[1:])
            if a.temperature != b.temperature
        ]
        expected += [(sensor, "follow_up")] + [(sensor, "rising")] * (
            rising_flags[-1:] == [True]
        )
    assert_same_rows(result.select(["id", "kind"]), expected)
    assert all(
        scheduled_ms <= fired_at_ms
        for scheduled_ms, fired_at_ms in rows_of(
            result.select(["fire_ms", "fired_at_ms"])
        )
    )


@_check
def approx_frequent_words(result, folder):
    counts = Counter(dict(rows_of(run_sql(words.STREAM_WORD_COUNT_SQL, folder))))
    total = counts.total()
    assert {word for word, count in counts.items() if count * 1000 >= total} <= set(
        result["word"].to_pylist()
    )
    for word, estimate, reported_total in rows_of(result):
        assert reported_total == total
        assert counts[word] * 2000 >= total
        assert 0 <= estimate - counts[word] <= total / 4000


@_check
def approx_active_sensors(result, folder):
    ids_by_window = defaultdict(list)
    for row in brute_force.load_readings(folder):
        for size in (60, 3600) if row.id is not None else ():
            ids_by_window[
                size, brute_force.arrival_ms(row) // (1000 * size) * size
            ].append(row.id)
    assert_same_rows(
        result.drop_columns("sensors"),
        [(*window, len(ids)) for window, ids in ids_by_window.items()],
    )
    for size, start, _, estimate in rows_of(result):
        exact = len(set(ids_by_window[size, start]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


@_check
def approx_temperature_quantiles(result, folder):
    readings_by_sensor = brute_force.group_by_sensor(_load_valid_readings(folder))
    assert_same_rows(
        result.select(["id", "cnt"]),
        [(sensor, len(rows)) for sensor, rows in readings_by_sensor.items()],
    )
    for sensor, count, *estimates in rows_of(result):
        values = sorted(row.temperature for row in readings_by_sensor[sensor])
        rank_tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(values, estimate) + rank_tolerance
            )


@_check
def sensor_clusters(result, folder):
    temperatures_by_sensor = {
        sensor: [r.temperature for r in rows]
        for sensor, rows in brute_force.group_by_sensor(
            _load_valid_readings(folder)
        ).items()
    }
    points = [
        (sensor, statistics.fmean(values), statistics.pstdev(values))
        for sensor, values in temperatures_by_sensor.items()
    ]
    assert_same_rows(result.select(["id", "avg_temperature", "sd_temperature"]), points)

    points_by_cluster = defaultdict(list)
    for _, x, y, cluster_id, *centroid in rows_of(result):
        points_by_cluster[cluster_id, tuple(centroid)].append((x, y))
    centroids = [centroid for _, centroid in sorted(points_by_cluster)]
    assert [cluster_id for cluster_id, _ in sorted(points_by_cluster)] == list(
        range(1, min(4, len({p[1:] for p in points})) + 1)
    )
    assert centroids == sorted(centroids)
    cost = 0.0
    for (_, centroid), cluster in points_by_cluster.items():
        assert math.dist(centroid, np.mean(cluster, axis=0)) <= 0.1
        for point in cluster:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, other) for other in centroids) + 1e-9
            )
            cost += math.dist(point, centroid) ** 2
    baseline_clusters = [
        part
        for part in np.array_split(np.array(sorted(point[1:] for point in points)), 4)
        if len(part)
    ]
    assert (
        cost
        <= 2
        * sum(((part - part.mean(axis=0)) ** 2).sum() for part in baseline_clusters)
        + 1e-9
    )


@_check
def next_temperature_forecast(result, folder):
    holdout_rows = [
        (
            series[index].seq,
            sensor,
            series[index].temperature,
            series[index - 1].temperature,
        )
        for sensor, series in brute_force.group_by_sensor(
            _load_valid_readings(folder)
        ).items()
        for index in range(len(series) - len(series) // 5, len(series))
    ]
    assert_same_rows(result.drop_columns("forecast"), holdout_rows)
    actual, previous, forecast = map(
        np.array, result.select(["temperature", "previous_temperature", "forecast"])
    )
    assert np.isfinite(forecast).all()
    if len(holdout_rows) >= 5000:
        assert np.mean((forecast - actual) ** 2) <= 0.9 * np.mean(
            (previous - actual) ** 2
        )
