"""Per-key counts, deduplication and latest values, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, max_by, struct

from emberline.functions.numbers import is_finite
from emberline.plans.lookup import skew_aware_lookup_join


def count_by_key(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key. Keys can be column names or expressions."""
    return rows.groupBy(*keys).agg(count("*").alias("cnt"))


def last_by_key(
    rows: DataFrame, keys: Sequence[str], order: str | Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``order``, which must be unique within the key."""
    return rows.groupBy(*keys).agg(
        *[max_by(name, order).alias(name) for name in columns]
    )


def first_occurrences(
    rows: DataFrame, dedup_keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Deduplicate on ``dedup_keys``, returning the ``order`` and key columns of each first occurrence.

    This uses an aggregation because ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. The
    aggregation also combines duplicates before the shuffle. Run streaming queries in update mode, so that each row is
    emitted once, in the micro-batch where it first appears. Spark's state store keeps one entry per distinct key.
    """
    if not rows.isStreaming:
        return (
            rows.groupBy(*dedup_keys)
            .agg(F.min(order).alias(order))
            .select(order, *dedup_keys)
        )
    timestamped = rows.withColumn("_batch_time", current_timestamp())
    deduplicated = timestamped.groupBy(*dedup_keys).agg(
        F.min(order).alias(order),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return deduplicated.filter("_is_new").select(order, *dedup_keys)


def latest_by_subkey(
    rows: DataFrame, key: str, subkey: str, value: str, order: str
) -> DataFrame:
    """Return the latest finite value by ``order`` per key and subkey as ``latest_value``; ties take the highest value.

    Each key's map is stored as one row per entry, so that a key with many subkeys is still spread across partitions.
    """
    valid_rows = rows.filter(
        col(key).isNotNull() & col(subkey).isNotNull() & is_finite(col(value))
    )
    return valid_rows.groupBy(key, subkey).agg(
        F.max(struct(order, value))[value].alias("latest_value")
    )


def with_map_sizes(entries: DataFrame, key: str) -> DataFrame:
    """Add an ``entries`` column with each key's entry count to a batch DataFrame."""
    return skew_aware_lookup_join(
        entries,
        entries.groupBy(key).agg(count("*").cast("int").alias("entries")),
        [key],
        "inner",
    )
