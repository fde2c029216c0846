"""Built-in implementations of the extension points in :mod:`emberline.operators.custom`, also useful as examples."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, get, lit, struct

from emberline.functions.clocks import LAST_INSTANT, add_duration_clamped
from emberline.operators.custom import (
    Aggregate,
    Mapper,
    NativeForm,
    Reducer,
    Rule,
    TableAggregate,
)
from emberline.operators.timed import TimedRule
from emberline.plans.measures import ExactSum, count, top_n, last_value, min_value

# The mean uses a fixed-point sum with this many fractional bits, so the result is independent of summation order.
_FRACTION_BITS = 80
_SUM = ExactSum("_sum")
# The deadband filter compares each reading with this many successors in one pass, and scans further only if needed.
_LOOK_AHEAD = 16


class TemperatureLabel(Mapper):
    """Labels each row with its id and the word ``temperature``."""

    reads = ("seq", "id")
    emits = "seq BIGINT, label STRING"

    def open(self):
        self._word = pa.scalar("temperature")

    def map_batch(self, batch, schema):
        return pa.record_batch(
            [batch["seq"], pc.binary_join_element_wise(batch["id"], self._word, " ")],
            schema,
        )


def _reduce_min_with_next_time(acc, row):
    return min(row.epoch_s + 1, LAST_INSTANT), min(acc.temperature, row.temperature)


def _min_with_next_time_native(measure):
    time = add_duration_clamped(measure("_time"), (measure("_rows") > 1).cast("int"))
    return struct(time.alias("epoch_s"), measure("_low").alias("temperature"))


# Regrouping is safe: it only affects the accumulator's timestamp, which the next reduce step never reads.
MIN_WITH_NEXT_TIME = Reducer(
    _reduce_min_with_next_time,
    ("epoch_s", "temperature"),
    regroupable=True,
    native=NativeForm(
        lambda record: {
            "_rows": count(),
            "_time": last_value(record["epoch_s"]),
            "_low": min_value(record["temperature"]),
        },
        _min_with_next_time_native,
    ),
)


def _update_mean(acc, value):
    numerator, denominator = value.as_integer_ratio()
    return acc[0] + (numerator << _FRACTION_BITS) // denominator, acc[1] + 1


MEAN_TEMPERATURE = Aggregate(
    start=(0, 0),
    update=_update_mean,
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    result=lambda acc: acc[0] / (acc[1] << _FRACTION_BITS),
    emits="avg_temperature DOUBLE",
    native=NativeForm(
        lambda value: {"_rows": count(), **_SUM.measures(value)},
        lambda measure: _SUM.value(measure) / measure("_rows"),
    ),
)


def top_n_temperatures(size: int = 2) -> TableAggregate:
    """Build an aggregate that emits the ``size`` highest values as ``(rank_no, temp)``. Ties get distinct ranks."""

    def merge(left, right):
        return tuple(sorted(left + right, reverse=True)[:size])

    def update(acc, value):
        return acc if len(acc) == size and value <= acc[-1] else merge(acc, (value,))

    def build_ranked_array(measure):
        entries = array(
            *(struct(lit(i + 1), get(measure("_best"), i)) for i in range(size))
        )
        return F.slice(entries, 1, array_size(measure("_best")))

    native = NativeForm(lambda value: {"_best": top_n(value, size)}, build_ranked_array)
    return TableAggregate(
        (),
        update,
        lambda acc: enumerate(acc, 1),
        "rank_no INT, temp DOUBLE",
        merge,
        native,
    )


def _update_counts(counts, value, times=1):
    counts[value] = counts.get(value, 0) + times
    return counts


# A high count indicates a stuck sensor. The accumulator has one entry per distinct value; ties go to the lowest value.
MOST_FREQUENT_TEMPERATURE = TableAggregate(
    start={},
    update=_update_counts,
    merge=lambda left, right: reduce(
        lambda counts, entry: _update_counts(counts, *entry), right.items(), left
    ),
    result=lambda counts: [
        min(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    ],
    emits="mode_temperature DOUBLE, mode_cnt BIGINT",
    any_order=True,
)


class DigestRule(TimedRule):
    """Emits a per-sensor digest after ``size`` readings or ``timeout_ms`` of arrival time, whichever comes first.

    The state holds the open digest's first ``seq``, row count and maximum temperature.
    """

    reads = ("seq", "arrived_ms", "temperature")
    emits = "first_seq BIGINT, reason STRING, closed_ms BIGINT, cnt BIGINT, max_temperature DOUBLE"

    def __init__(self, size: int = 10, timeout_ms: int = 5000):
        if size < 1 or timeout_ms < 1:
            raise ValueError("a digest needs a positive size and timeout")
        self.size = self.forgets_within = size
        self.timeout_ms = timeout_ms

    def on_row(self, row, context):
        if context.state is None:
            context.set_timer(row.arrived_ms + self.timeout_ms)
        first_seq, row_count, peak = context.state or (row.seq, 0, row.temperature)
        context.state = first_seq, row_count + 1, max(peak, row.temperature)
        if row_count + 1 < self.size:
            return ()
        context.cancel_timer(context.timers[0])
        return self._close(context, "count", row.arrived_ms)

    def on_timer(self, timestamp, context):
        return self._close(context, "timer", timestamp)

    def on_many_rows(self, rows):
        """Return the number of rows consumed and all digests except the last, which may still be open."""
        arrival_times = rows["arrived_ms"]
        timeout_indices = arrival_times.searchsorted(arrival_times + self.timeout_ms)
        next_start = np.minimum(
            np.arange(len(arrival_times)) + self.size, timeout_indices
        ).tolist()
        boundaries = [0]
        while next_start[boundaries[-1]] < len(arrival_times):
            boundaries.append(next_start[boundaries[-1]])
        if len(boundaries) == 1:
            return 0, ()
        starts = np.array(boundaries[:-1])
        counts = np.diff(boundaries)
        is_full = counts == self.size
        close_times = np.where(
            is_full,
            arrival_times[starts + counts - 1],
            arrival_times[starts] + self.timeout_ms,
        )
        peaks = np.maximum.reduceat(rows["temperature"], boundaries)[:-1]
        columns = (
            rows["seq"][starts],
            np.where(is_full, "count", "timer"),
            close_times,
            counts,
            peaks,
        )
        return boundaries[-1], zip(*(column.tolist() for column in columns))

    @staticmethod
    def _close(context, reason: str, closed_ms: int) -> list[tuple]:
        (first_seq, row_count, peak), context.state = context.state, None
        return [(first_seq, reason, closed_ms, row_count, peak)]


class DeadbandFilter(Rule):
    """Emits a sensor's first reading, then only readings that differ from the last emitted one by more than ``band``.

    The state holds the last emitted temperature (the *baseline*) and the number of readings suppressed since.
    ``step`` defines the rule for a single row; :meth:`run` is its vectorized equivalent.
    """

    splittable = True

    def __init__(self, band: float = 1.0):
        def step(row, state):
            baseline, num_suppressed = state or (None, 0)
            if baseline is None or abs(row.temperature - baseline) > band:
                return [(row.seq, row.temperature, num_suppressed)], (
                    row.temperature,
                    0,
                )
            return (), (baseline, num_suppressed + 1)

        super().__init__(
            step,
            ("seq", "temperature"),
            "seq BIGINT, temperature DOUBLE, held_back BIGINT",
        )
        self.band = band

    def run(self, state, rows):
        values = rows["temperature"]
        baseline, num_suppressed = state or (np.inf, 0)
        # Index 0 is the baseline. Padding with the last value is safe because it cannot cause an extra emission.
        series = np.concatenate([[baseline], values, np.full(_LOOK_AHEAD, values[-1])])
        indices = np.arange(len(values) + 1)
        is_outside = (
            np.abs(
                series[indices[:, None] + np.arange(1, _LOOK_AHEAD + 1)]
                - series[indices, None]
            )
            > self.band
        )
        next_indices = np.where(
            is_outside.any(axis=1), is_outside.argmax(axis=1) + 1 + indices, 0
        ).tolist()
        emitted = [0]
        while next_index := next_indices[emitted[-1]] or self._next_to_pass(
            series, emitted[-1]
        ):
            emitted.append(next_index)
        if len(emitted) == 1:
            return (baseline, num_suppressed + len(values)), ()
        selected = np.array(emitted[1:]) - 1
        gaps = np.diff(emitted) - 1
        gaps[0] += num_suppressed
        return (float(values[selected[-1]]), len(values) - emitted[-1]), (
            rows["seq"][selected],
            values[selected],
            gaps,
        )

    def summarize(self, rows):
        """Return the block's length and its final state for each reading that could be emitted first.

        For any baseline, the first reading emitted is a new running maximum or minimum, and all readings before it
        fit within a single deadband.
        """
        values = rows["temperature"]
        highs = np.maximum.accumulate(values)[:-1]
        lows = np.minimum.accumulate(values)[:-1]
        is_candidate = ((values[1:] > highs) | (values[1:] < lows)) & (
            highs - lows <= 2.001 * self.band
        )
        last_emitted_cache: dict[int, int] = {}
        transitions = []
        for first in np.flatnonzero(np.append(True, is_candidate)).tolist():
            last = self._follow(values, first, last_emitted_cache)
            transitions.append(
                (float(values[first]), (float(values[last]), len(values) - 1 - last))
            )
        return len(values), transitions

    def advance(self, state, summary):
        length, transitions = summary
        for value, final_state in transitions:
            if state is None or abs(value - state[0]) > self.band:
                return final_state
        return state[0], state[1] + length

    def _follow(
        self, values: np.ndarray, index: int, last_emitted_cache: dict[int, int]
    ) -> int:
        """Return the last index emitted, given that ``index`` is emitted. Memoized because paths converge quickly."""
        path = []
        while index is not None and index not in last_emitted_cache:
            path.append(index)
            index = self._next_to_pass(values, index)
        last = path[-1] if index is None else last_emitted_cache[index]
        last_emitted_cache.update(dict.fromkeys(path, last))
        return last

    def _next_to_pass(self, values: np.ndarray, index: int) -> int | None:
        start, chunk_size = index + 1, 32
        while start < len(values):
            is_outside = (
                np.abs(values[start : start + chunk_size] - values[index]) > self.band
            )
            if is_outside[offset := int(is_outside.argmax())]:
                return start + offset
            start = start + chunk_size
            chunk_size = 4 * chunk_size
        return None


TOP_TWO_TEMPERATURES = top_n_temperatures(2)
ONE_DEGREE_DEADBAND = DeadbandFilter(1.0)
TEN_READING_DIGEST_RULE = DigestRule(10, 5000)
