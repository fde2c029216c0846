"""Rolling aggregations: one output row per reading, computed over its key's history up to that reading."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, get, lit, struct

from emberline.model import SENSOR, Fields
from emberline.plans.blocks import BLOCK, plan_blocks
from emberline.plans.fold import Fold, fold
from emberline.plans.measures import before, count, last_value, min_value, last_n, total
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State

_MAX_UNROLLED_TERMS = 16

# ``block`` splits a skewed sensor's readings into contiguous ranges. Each block is padded with the two preceding
# readings, so no window partition has to hold all of that sensor's rows.
MOVING_AVERAGE_SQL = """
WITH last_two AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, block ORDER BY epoch_s DESC, seq DESC) AS from_end
    FROM {readings} WHERE is_split)
  WHERE from_end <= 2),
lent AS (
  SELECT *, array_distinct(array(lead(block, 1) OVER later, lead(block, 2) OVER later)) AS borrowers
  FROM last_two
  WINDOW later AS (PARTITION BY id ORDER BY epoch_s, seq)),
padded AS (
  SELECT seq, id, epoch_s, temperature, block, true AS is_own FROM {readings}
  UNION ALL
  SELECT seq, id, epoch_s, temperature, borrower, false
  FROM lent LATERAL VIEW explode(borrowers) AS borrower WHERE borrower > block),
averaged AS (
  SELECT seq, id, epoch_s, is_own, count(*) OVER three AS cnt, avg(temperature) OVER three AS avg_temperature
  FROM padded
  WINDOW three AS (PARTITION BY id, block ORDER BY epoch_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT seq, id, epoch_s, cnt, avg_temperature FROM averaged WHERE is_own
"""


def rolling_sum(
    readings: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return the running sum per key, in arrival order."""
    output_col = f"sum_{fields.value}"
    running_df = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {output_col: total(fields.value)},
        state=state,
    )
    return running_df.select(fields.order, *fields.keys, output_col)


def rolling_mean(
    readings: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return the running mean per key, in arrival order."""
    measures = {"_cnt": count(), "_sum": total(fields.value)}
    running_df = with_running_measures(
        readings, fields.keys, fields.by_arrival, measures, state=state
    )
    return running_df.select(
        fields.order,
        *fields.keys,
        (col("_sum") / col("_cnt")).alias(f"avg_{fields.value}"),
    )


def rolling_minimum(
    readings: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return the running minimum per key, with the event time of the most recently arrived reading."""
    output_col = f"min_{fields.value}"
    running_df = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {output_col: min_value(fields.value)},
        state=state,
    )
    return running_df.select(
        fields.order,
        *fields.keys,
        col(fields.time).alias(f"last_{fields.time}"),
        output_col,
    )


def rolling_coldest(
    readings: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return the event time and value of each key's lowest reading so far. Ties go to the earliest arrival."""
    record = struct(fields.value, fields.order, fields.time)
    running_df = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {"_coldest": min_value(record)},
        state=state,
    )
    coldest_cols = [
        col("_coldest")[name].alias(f"coldest_{name}")
        for name in (fields.time, fields.value)
    ]
    return running_df.select(fields.order, *fields.keys, *coldest_cols)


def with_previous(
    readings: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return each reading with the count of earlier readings and the previous value for its key."""
    measures = {"_cnt": count(), "_last": last_value(fields.value)}
    return with_running_measures(
        readings, fields.keys, fields.by_arrival, measures, state=state
    ).select(
        fields.order,
        *fields.keys,
        fields.value,
        (col("_cnt") - 1).alias("earlier_cnt"),
        before("_last").alias(f"previous_{fields.value}"),
    )


def recent_history(
    readings: DataFrame,
    length: int = 3,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Return the last ``length`` values per key in arrival order, up to and including the current reading."""
    running_df = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {"history": last_n(fields.value, length)},
        state=state,
    )
    return running_df.select(fields.order, *fields.keys, "history")


def moving_average(
    readings: DataFrame,
    length: int = 3,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Return the count and mean of the last ``length`` readings per key, in event-time order.

    Streaming input must already be ordered by event time.
    """
    running_df = with_running_measures(
        readings,
        fields.keys,
        fields.by_time,
        {"_recent": last_n(fields.value, length)},
        state=state,
    )
    size = F.size("_recent")
    mean = _sum_array(col("_recent"), length) / size
    return running_df.select(
        fields.order,
        *fields.keys,
        fields.time,
        size.cast("long").alias("cnt"),
        mean.alias(f"avg_{fields.value}"),
    )


def moving_average_by_sql(readings: DataFrame) -> DataFrame:
    """Compute a three-row :func:`moving_average` over batch sensor readings using a named SQL window."""
    blocks = plan_blocks(readings, SENSOR.keys, SENSOR.by_time)
    is_split = blocks.is_heavy if blocks.split else lit(False)
    assigned_df = blocks.assign(readings).withColumns(
        {"block": col(BLOCK), "is_split": is_split}
    )
    return readings.sparkSession.sql(MOVING_AVERAGE_SQL, readings=assigned_df)


def exponential_moving_average(
    readings: DataFrame,
    weight: float = 0.1,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Return the exponential moving average per key in event-time order, seeded with the key's first value.

    ``weight`` is the smoothing factor applied to each new value.
    """
    smoothed_df = fold(
        readings,
        fields.keys,
        fields.by_time,
        ExponentialSmoothing(weight, fields),
        state=state,
    )
    return smoothed_df.select(fields.order, *fields.keys, "smoothed")


def _sum_array(values: Column, max_size: int) -> Column:
    """Sum an array column. Short sums are unrolled because Spark has no codegen for higher-order functions."""
    if max_size > _MAX_UNROLLED_TERMS:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return sum((coalesce(get(values, i), lit(0.0)) for i in range(max_size)), lit(0.0))


@dataclass
class ExponentialSmoothing(Fold):
    """Fold whose state is the current exponential moving average.

    Each block applies an affine transform to the state, so it can be summarized by a scale and an offset.
    """

    weight: float
    fields: Fields
    splittable = True

    def __post_init__(self):
        self.reads = (self.fields.order, self.fields.value)
        self.emits = f"`{self.fields.order}` BIGINT, smoothed DOUBLE"

    def run(self, state, rows):
        values = rows[self.fields.value]
        decay = 1 - self.weight
        means = values * self.weight
        means[0] = values[0] if state is None else decay * state + means[0]
        # Prefix scan: each pass doubles the number of terms included in every mean.
        stride = 1
        while stride < len(means) and decay > 0:
            means[stride:] += decay * means[:-stride]
            stride, decay = 2 * stride, decay * decay
        return float(means[-1]), (rows[self.fields.order], means)

    def summarize(self, rows):
        values = rows[self.fields.value]
        return (
            float(values[0]),
            (1 - self.weight) ** len(values),
            self.run(0.0, rows)[0],
        )

    def advance(self, state, summary):
        first_value, scale, offset = summary
        return scale * (first_value if state is None else state) + offset
