"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def leaders(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles only each task's top rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)
