"""Lookup joins for data with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from emberline.plans.blocks import plan_blocks


def skew_aware_lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key and may be too large to broadcast.

    Hot keys use a broadcast join to avoid shuffling their rows; the number of broadcast rows is bounded by the maximum
    block count. For the remaining keys, Spark chooses the join strategy from the measured data size.
    """
    blocks = plan_blocks(df, join_keys, ())
    if not blocks.split:
        return df.join(table, list(join_keys), how)
    is_hot_key = blocks.is_heavy
    hot_joined_df = df.filter(is_hot_key).join(
        broadcast(table.filter(is_hot_key)), list(join_keys), how
    )
    return hot_joined_df.unionByName(
        df.filter(~is_hot_key).join(table, list(join_keys), how)
    )
