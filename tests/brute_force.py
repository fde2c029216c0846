"""Row-by-row reference implementations of operators that SQL cannot express. They favour clarity over speed."""

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from operator import attrgetter
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.odd_tables import Reading

by_arrival = attrgetter("seq")
event_second = attrgetter("epoch_s")


def arrival_ms(row: Reading) -> int:
    return round(row.arrived_at.timestamp() * 1000)


def load_readings(data_dir: str) -> list[Reading]:
    return sorted(
        (
            Reading(**row)
            for row in pq.read_table(f"{data_dir}/readings.parquet").to_pylist()
        ),
        key=by_arrival,
    )


def filter_valid(rows: Iterable[Reading]) -> list[Reading]:
    return [row for row in rows if None not in row and math.isfinite(row.temperature)]


def group_by_sensor(
    rows: Iterable[Reading], time_key: Callable[[Reading], int] = by_arrival
) -> dict[str, list[Reading]]:
    rows_by_sensor = defaultdict(list)
    for row in sorted(rows, key=lambda row: (time_key(row), row.seq)):
        rows_by_sensor[row.id].append(row)
    return rows_by_sensor


def rising_alerts(
    rows: list[Reading],
    interval: int,
    time_key: Callable[[Reading], int] = event_second,
) -> list[tuple]:
    alerts = []
    max_time = max(map(time_key, rows), default=None)
    for sensor_id, series in group_by_sensor(rows, time_key).items():
        deadline = None
        for previous, row in zip(series, series[1:]):
            if deadline is not None and deadline <= time_key(row):
                alerts.append((sensor_id, deadline))
                deadline = None
            if row.temperature < previous.temperature:
                deadline = None
            elif row.temperature > previous.temperature and deadline is None:
                deadline = time_key(row) + interval
        if deadline is not None and deadline <= max_time:
            alerts.append((sensor_id, deadline))
    return alerts


def deadband(rows: list[Reading], threshold: float = 1.0) -> list[tuple]:
    emitted = []
    for sensor_id, series in group_by_sensor(rows).items():
        last_idx = None
        for idx, row in enumerate(series):
            if (
                last_idx is None
                or abs(row.temperature - series[last_idx].temperature) > threshold
            ):
                emitted.append(
                    (
                        row.seq,
                        sensor_id,
                        row.temperature,
                        0 if last_idx is None else idx - last_idx - 1,
                    )
                )
                last_idx = idx
    return emitted


def smooth_readings(rows: list[Reading], alpha: float = 0.1) -> list[tuple]:
    result = []
    for sensor_id, series in group_by_sensor(rows, event_second).items():
        ewma = None
        for row in series:
            ewma = (
                row.temperature
                if ewma is None
                else (1 - alpha) * ewma + alpha * row.temperature
            )
            result.append((row.seq, sensor_id, ewma))
    return result


class Session(NamedTuple):
    id: str
    start: int
    end: int
    readings: tuple[Reading, ...]

    def summary(self) -> tuple:
        return (
            *self[:3],
            len(self.readings),
            statistics.fmean(row.temperature for row in self.readings),
        )


def replay_sessions(
    rows: list[Reading], gap: int, delay: int, lateness: int
) -> tuple[list, list, list]:
    """Return the final sessions, the readings dropped as late, and the changelog of (seq, is_add, session)."""
    sessions, dropped_rows, changelog, pending, watermark = (
        defaultdict(list),
        [],
        [],
        [],
        -math.inf,
    )
    for row in sorted(rows, key=by_arrival):
        candidate = Session(row.id, row.epoch_s, row.epoch_s + gap, (row,))
        active = [
            session
            for session in sessions[row.id]
            if watermark < session.end + lateness
        ]
        overlapping = [
            session
            for session in active
            if session.start <= candidate.end and candidate.start <= session.end
        ]
        _, starts, ends, reading_groups = zip(*overlapping, candidate)
        if watermark >= max(ends) + lateness:
            dropped_rows.append(row)
        else:
            merged = Session(row.id, min(starts), max(ends), sum(reading_groups, ()))
            sessions[row.id] = [
                *(
                    session
                    for session in sessions[row.id]
                    if session not in overlapping
                ),
                merged,
            ]
            changelog += [
                (row.seq, False, session)
                for session in overlapping
                if session not in pending
            ]
            pending = [
                *(session for session in pending if session not in overlapping),
                merged,
            ]
        watermark = max(watermark, row.epoch_s - delay)
        changelog += [
            (session.readings[-1].seq, True, session)
            for session in pending
            if session.end <= watermark
        ]
        pending = [session for session in pending if session.end > watermark]
    changelog += [(session.readings[-1].seq, True, session) for session in pending]
    return sum(sessions.values(), []), dropped_rows, changelog


def late_sessions(
    rows: list[Reading], gap: int, delay: int, lateness: int
) -> tuple[list[tuple], list[int]]:
    """Return the final sessions as (id, start, end, count, mean), and the ``seq`` of each reading dropped as late."""
    final_sessions, dropped_rows, _ = replay_sessions(rows, gap, delay, lateness)
    return [session.summary() for session in final_sessions], [
        row.seq for row in dropped_rows
    ]


def session_changes(
    rows: list[Reading], gap: int, delay: int, lateness: int
) -> list[tuple]:
    _, _, changelog = replay_sessions(rows, gap, delay, lateness)
    return [(seq, is_add, *session.summary()) for seq, is_add, session in changelog]


def late_windows(
    rows: list[Reading], size: int, slide: int, delay: int, lateness: int
) -> list[Session]:
    """Return each time window with the readings accepted within the allowed lateness, in arrival order."""
    readings_by_window = defaultdict(tuple)
    watermark = -math.inf
    for row in sorted(rows, key=by_arrival):
        for start in range(row.epoch_s // slide * slide, row.epoch_s - size, -slide):
            if watermark < start + size + lateness:
                readings_by_window[row.id, start, start + size] += (row,)
        watermark = max(watermark, row.epoch_s - delay)
    return [
        Session(*window, readings) for window, readings in readings_by_window.items()
    ]


def compute_digests(rows: list[Reading], size: int, timeout_ms: int) -> list[tuple]:
    digests = []
    max_arrival_ms = max(map(arrival_ms, rows), default=None)
    for sensor_id, series in group_by_sensor(rows, arrival_ms).items():
        while series:
            deadline = arrival_ms(series[0]) + timeout_ms
            buffer = [row for row in series[:size] if arrival_ms(row) < deadline]
            series = series[len(buffer) :]
            if len(buffer) == size or deadline <= max_arrival_ms:
                trigger = (
                    ("count", arrival_ms(buffer[-1]))
                    if len(buffer) == size
                    else ("timer", deadline)
                )
                digests.append(
                    (
                        buffer[0].seq,
                        sensor_id,
                        *trigger,
                        len(buffer),
                        max(row.temperature for row in buffer),
                    )
                )
    return digests


def clip_readings(rows: list[Reading]) -> list[tuple]:
    result = []
    for sensor_id, series in group_by_sensor(rows).items():
        values, iterations = [row.temperature for row in series], 0
        while True:
            mean, stddev = statistics.fmean(values), statistics.pstdev(values)
            inliers = [
                value for value in values if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if len(inliers) == len(values):
                break
            values, iterations = inliers, iterations + 1
        result.append(
            (
                sensor_id,
                len(values),
                len(series) - len(values),
                iterations,
                mean,
                stddev,
            )
        )
    return result
