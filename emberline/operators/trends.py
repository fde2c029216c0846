"""Linear models for estimating each sensor's drift and forecasting its next value."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    get,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    shiftright,
    sort_array,
    try_divide,
    unix_micros,
    when,
)

from emberline.functions.numbers import floor_divide, floor_to
from emberline.model import SENSOR, Fields
from emberline.plans.measures import before, count, last_n
from emberline.plans.running import with_running_measures
from emberline.storage import materialize

_MINUTE_MICROS = 60_000_000
_HOUR_MICROS = 60 * _MINUTE_MICROS


def fit_linear_trend(
    readings: DataFrame, time_col: str = "arrived_at", *, fields: Fields = SENSOR
) -> DataFrame:
    """Fit a least-squares line per key of value against hours since the key's first timestamp in ``time_col``.

    Sums are aggregated per minute, relative to the start of the minute, and then shifted to the key's origin. This
    takes one pass and no join, and avoids the precision loss from squaring epoch-sized numbers. ``slope`` is null if
    all of a key's readings have the same timestamp.
    """
    micros = unix_micros(time_col)
    value = col(fields.value)
    offset = pmod(micros, _MINUTE_MICROS)
    minute_stats = readings.groupBy(
        *fields.keys, floor_to(micros, _MINUTE_MICROS).alias("_minute")
    ).agg(
        F.count("*").alias("_n"),
        F.min(micros).alias("_first"),
        F.max(micros).alias("_last"),
        avg(offset).alias("_x"),
        avg(value).alias("_y"),
        regr_sxx(value, offset).alias("_sxx"),
        regr_sxy(value, offset).alias("_sxy"),
    )
    window = Window.partitionBy(*fields.keys)
    n = col("_n")
    shifted = minute_stats.withColumn(
        "_x", col("_minute") - F.min("_first").over(window) + col("_x")
    )
    centred = shifted.withColumns(
        {
            f"{axis}_mean": F.sum(n * col(axis)).over(window) / F.sum(n).over(window)
            for axis in ("_x", "_y")
        }
    )
    dx = col("_x") - col("_x_mean")
    dy = col("_y") - col("_y_mean")
    raw_slope = try_divide(
        F.sum(col("_sxy") + n * dx * dy), F.sum(col("_sxx") + n * dx * dx)
    )
    slope_per_micro = when(F.min("_first") < F.max("_last"), raw_slope)
    return centred.groupBy(*fields.keys).agg(
        F.sum(n).alias("cnt"),
        (slope_per_micro * _HOUR_MICROS).alias("slope"),
        (
            first("_y_mean") - coalesce(slope_per_micro, lit(0.0)) * first("_x_mean")
        ).alias("intercept"),
    )


def forecast_held_out(
    readings: DataFrame,
    lags: int = 5,
    hold_out_one_in: int = 5,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Hold out each key's latest arrivals, train a one-step-ahead model on the rest, and forecast the held-out rows.

    The forecast is the median of the previous ``lags`` values, which is robust to spikes, plus a linear correction
    based on each value's deviation from that median. A single model is shared by all keys.
    """
    with_history = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {"_recent": last_n(fields.value, lags), "_past_training": count()},
        initial=materialize(
            _compute_training_offsets(readings, hold_out_one_in, fields)
        ),
    )
    history = before("_recent")
    sorted_history = sort_array(history)
    size = F.size(history)
    rolling_median = (
        get(sorted_history, shiftright(size - 1, 1)) / 2
        + get(sorted_history, shiftright(size, 1)) / 2
    )
    examples = materialize(
        with_history.filter(history.isNotNull()).select(
            fields.order,
            *fields.keys,
            fields.value,
            (col("_past_training") > 0).alias("_held_out"),
            rolling_median.alias("_median"),
            *[
                get(history, size - lag).alias(f"_lag_{lag}")
                for lag in range(1, lags + 1)
            ],
        )
    )
    median = col("_median")
    features = [
        coalesce(col(f"_lag_{lag}") - median, lit(0.0)) for lag in range(1, lags + 1)
    ]
    weights = _solve_least_squares(
        examples.filter(~col("_held_out")), features, col(fields.value) - median
    )
    prediction = sum(
        (feature * weight for feature, weight in zip(features, weights)), median
    )
    return examples.filter("_held_out").select(
        fields.order,
        *fields.keys,
        fields.value,
        col("_lag_1").alias(f"previous_{fields.value}"),
        when(F.abs(prediction) < np.inf, prediction)
        .otherwise(median)
        .alias("forecast"),
    )


def _compute_training_offsets(
    readings: DataFrame, hold_out_one_in: int, fields: Fields
) -> DataFrame:
    """Return each key's negated training row count. A running count seeded with it is positive on held-out rows."""
    row_count = F.count("*")
    holdout_count = floor_divide(row_count, hold_out_one_in)
    return readings.groupBy(*fields.keys).agg(
        (holdout_count - row_count).alias("_past_training")
    )


def _solve_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Solve the normal equations using one aggregation. Return zero weights for empty input or non-finite sums."""
    terms = [*features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    if not np.isfinite(gram_matrix).all():
        return [0.0] * len(features)
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-10)[
        0
    ].tolist()
