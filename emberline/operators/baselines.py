"""Per-sensor baseline statistics and z-score anomaly detection."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from emberline.functions.numbers import is_finite
from emberline.model import SENSOR, Fields
from emberline.plans.blocks import get_min_block_rows
from emberline.plans.lookup import skew_aware_lookup_join
from emberline.storage import materialize

_MAX_COLLECTED_BLOCKS = 3
_CLIPPED_SCHEMA = (
    "kept_cnt BIGINT, dropped_cnt BIGINT, rounds INT, _mean DOUBLE, _sd DOUBLE"
)
# Added to the clipping distance so that floating-point noise never discards a value.
_CLIP_TOLERANCE = 1e-6


def compute_baselines(readings: DataFrame, *, fields: Fields = SENSOR) -> DataFrame:
    """Compute the ``mean`` and population standard ``deviation`` of each key with at least two distinct values."""
    value = col(fields.value)
    stats = readings.groupBy(*fields.keys).agg(
        avg(value).alias("mean"),
        stddev_pop(value).alias("deviation"),
        (F.min(value) < F.max(value)).alias("_varies"),
    )
    return stats.filter("_varies").drop("_varies")


def anomaly_scores(
    readings: DataFrame,
    baselines: DataFrame,
    threshold: float = 3.0,
    *,
    fields: Fields = SENSOR,
) -> DataFrame:
    """Compute each row's z-score and anomaly flag; both are null if the baseline is missing or the value not finite."""
    value = col(fields.value)
    joined = skew_aware_lookup_join(
        readings.select(fields.order, *fields.keys, value), baselines, fields.keys
    )
    score = when(is_finite(value), try_divide(value - col("mean"), col("deviation")))
    return joined.select(
        fields.order,
        *fields.keys,
        score.alias("score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
    )


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, *, fields: Fields = SENSOR
) -> DataFrame:
    """Compute each key's mean and standard deviation after iterative sigma clipping at ``num_stddevs``.

    Small keys are collected and clipped within a task. Skewed keys are first reduced to a histogram, and
    fall back to iterative aggregation if the histogram is still too large.
    """
    if num_stddevs < 1:
        raise ValueError("clipping within one deviation can discard every value")
    keys = list(fields.keys)
    rows = readings.select(
        *keys, col(fields.value).alias("_value"), lit(1).cast("long").alias("_weight")
    )
    non_skewed, skewed = _split_skewed_keys(rows, keys)
    if skewed is not None:
        histogram = materialize(
            skewed.groupBy(*keys, "_value").agg(count("*").alias("_weight"))
        )
        small_histograms, skewed = _split_skewed_keys(histogram, keys)
        non_skewed = non_skewed.unionByName(small_histograms)
    clipped = _clip_in_tasks(non_skewed, keys, num_stddevs)
    if skewed is not None:
        clipped = clipped.unionByName(_clip_by_aggregation(skewed, keys, num_stddevs))
    return clipped.withColumnsRenamed(
        {"_mean": f"avg_{fields.value}", "_sd": f"sd_{fields.value}"}
    )


def _split_skewed_keys(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows, by exact count, into keys small enough to collect and skewed keys (``None`` if there are none)."""
    max_rows = _MAX_COLLECTED_BLOCKS * get_min_block_rows(rows.sparkSession)
    skewed_keys = materialize(
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_rows)
    )
    if skewed_keys.isEmpty():
        return rows, None
    return rows.join(skewed_keys, keys, "anti"), rows.join(skewed_keys, keys, "semi")


def _clip_in_tasks(rows: DataFrame, keys: list[str], num_stddevs: float) -> DataFrame:
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(_CLIPPED_SCHEMA)]
    )

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = np.repeat(
                np.arange(len(batch)), batch["_entries"].value_lengths().to_numpy()
            )
            values, weights = (
                column.to_numpy() for column in batch["_entries"].flatten().flatten()
            )
            results = _sigma_clip(group_ids, values, weights, num_stddevs)
            yield pa.record_batch(
                [*batch.select(keys).columns, *results], names=schema.names
            )

    grouped = rows.groupBy(*keys).agg(
        collect_list(struct("_value", "_weight")).alias("_entries")
    )
    return grouped.mapInArrow(clip_partition, schema)


def _sigma_clip(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray, num_stddevs: float
) -> list[np.ndarray]:
    """Run vectorized sigma clipping over many keys; ``group_ids`` holds the key index of each value."""
    total_counts = np.bincount(group_ids, weights).astype(np.int64)
    iterations = np.zeros(len(total_counts), np.int32)
    while True:
        inlier_counts = np.bincount(group_ids, weights).astype(np.int64)
        mean = np.bincount(group_ids, weights * values) / inlier_counts
        distance = np.abs(values - mean[group_ids])
        stddev = np.sqrt(np.bincount(group_ids, weights * distance**2) / inlier_counts)
        is_outlier = distance > num_stddevs * stddev[group_ids] + _CLIP_TOLERANCE
        if not is_outlier.any():
            return [
                inlier_counts,
                total_counts - inlier_counts,
                iterations,
                mean,
                stddev,
            ]
        iterations[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _clip_by_aggregation(
    histogram: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    """Sigma-clip a histogram using iterative Spark aggregations.

    The inliers always form an interval, so each iteration only narrows one pair of bounds per key. Bounds and means
    are materialized before the joins, so Spark broadcasts them only if their measured size is small.
    """
    value, weight = col("_value"), col("_weight")
    totals = materialize(
        histogram.groupBy(*keys).agg(
            F.sum(weight).alias("_all"), F.sum(weight).alias("kept_cnt")
        )
    )
    clip_state = totals.withColumns(
        {"_low": lit(-math.inf), "_high": lit(math.inf), "rounds": lit(0)}
    )
    max_distance = num_stddevs * col("_sd") + _CLIP_TOLERANCE
    while True:
        bounds = clip_state.select(
            *keys,
            "_all",
            "_low",
            "_high",
            "rounds",
            col("kept_cnt").alias("_kept_before"),
        )
        inliers = histogram.join(bounds, keys).filter(
            value.between(col("_low"), col("_high"))
        )
        means = inliers.groupBy(*keys).agg(
            (F.sum(weight * value) / F.sum(weight)).alias("_mean")
        )
        variance = F.sum(weight * (value - col("_mean")) ** 2) / F.sum(weight)
        stats = (
            inliers.join(materialize(means), keys)
            .groupBy(*bounds.columns, "_mean")
            .agg(
                F.sum(weight).alias("kept_cnt"),
                sqrt(variance).alias("_sd"),
                F.min(value).alias("_min"),
                F.max(value).alias("_max"),
            )
        )
        low = col("_mean") - max_distance
        high = col("_mean") + max_distance
        updates = {
            "rounds": col("rounds")
            + (col("kept_cnt") < col("_kept_before")).cast("int"),
            "_low": greatest("_low", low),
            "_high": least("_high", high),
            "_unsettled": ~isnan(max_distance)
            & ((col("_min") < low) | (col("_max") > high)),
        }
        clip_state = materialize(stats.withColumns(updates))
        if clip_state.filter("_unsettled").isEmpty():
            dropped_count = (col("_all") - col("kept_cnt")).alias("dropped_cnt")
            return clip_state.select(
                *keys, "kept_cnt", dropped_count, "rounds", "_mean", "_sd"
            )
