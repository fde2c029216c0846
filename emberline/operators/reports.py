"""Fleet reports: sensor health, temperature quantiles and active sensor counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    max_by,
    percentile_approx,
    unix_seconds,
    when,
    xxhash64,
)

from emberline.functions.numbers import differs_by_more_than, floor_to
from emberline.model import HIGH_TEMPERATURE, JUMP_DEGREES, SENSOR, Fields
from emberline.operators.parsing import is_valid
from emberline.operators.windows import START
from emberline.plans.measures import before, max_value, last_value
from emberline.plans.running import with_running_measures

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent and near-exact counts at low cardinality.
_DISTINCT_SKETCH_BITS = 14


def build_health_report(
    readings: DataFrame,
    high_threshold: float = HIGH_TEMPERATURE,
    jump_threshold: float = JUMP_DEGREES,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Return total, invalid, out-of-order, high and jump counts and value stats per key. Accepts unvalidated rows."""
    is_valid_row = is_valid(fields)
    # Null out invalid rows instead of dropping them: measures skip nulls, so the same pass can also count them.
    masked_df = readings.dropna(subset=list(fields.keys)).select(
        *fields.keys,
        fields.order,
        *[
            when(is_valid_row, col(name)).alias(name)
            for name in (fields.time, fields.value)
        ],
    )
    time = col(fields.time)
    value = col(fields.value)
    running_df = with_running_measures(
        masked_df,
        fields.keys,
        fields.by_arrival,
        {"_newest": max_value(time), "_last": last_value(value)},
    )
    return running_df.groupBy(*fields.keys).agg(
        count("*").alias("cnt"),
        count_if(value.isNull()).alias("invalid_cnt"),
        count_if(time < before("_newest")).alias("out_of_order_cnt"),
        count_if(value > high_threshold).alias("high_cnt"),
        count_if(differs_by_more_than(value, before("_last"), jump_threshold)).alias(
            "jump_cnt"
        ),
        F.min(value).alias(f"min_{fields.value}"),
        F.max(value).alias(f"max_{fields.value}"),
        avg(value).alias(f"avg_{fields.value}"),
        max_by(value, when(value.isNotNull(), col(fields.order))).alias(
            f"last_{fields.value}"
        ),
    )


def compute_approx_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Return the row count and named approximate quantiles per key.

    Each quantile is an observed value, with a relative rank error of at most about ``1 / accuracy``.
    """
    estimates = percentile_approx(fields.value, list(quantiles.values()), accuracy)
    summary_df = readings.groupBy(*fields.keys).agg(
        count("*").alias("cnt"), estimates.alias("_estimates")
    )
    quantile_cols = [
        col("_estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return summary_df.select(*fields.keys, "cnt", *quantile_cols)


def count_active_sensors(
    readings: DataFrame, window_sizes: Sequence[int] = (60, 3600)
) -> DataFrame:
    """Count rows and approximate distinct ids per ``arrived_at`` window of each size. Accepts unvalidated rows.

    On a stream, this is an updating aggregation that never drops late rows; its state is one sketch per window.
    """
    exploded_df = readings.filter(col("id").isNotNull()).withColumn(
        "size_s", explode(lit(list(window_sizes)))
    )
    window_start = floor_to(unix_seconds("arrived_at"), col("size_s"))
    # Ids are hashed first because the sketch ignores the empty string.
    sensor_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("id"), _DISTINCT_SKETCH_BITS)
    )
    return exploded_df.groupBy("size_s", window_start.alias(START)).agg(
        count("*").alias("cnt"), sensor_count.alias("sensors")
    )
