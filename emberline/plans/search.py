"""Per-row binary search over a small sorted array, run in generated code without a join or a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit


def with_pinned_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a column's expression into every filter on it, which multiplies the cost of parsing or searching.
    A generator acts as an optimization barrier, so the value is produced by exploding a one-element array.
    """
    return df.withColumn(name, explode(array(value)))


def constant_array(spark: SparkSession, values: pa.Array) -> Column:
    """Return ``values`` as an array column that is shipped with each task. The caller must limit its size."""
    return spark.createDataFrame(
        pa.table({"items": pa.ListArray.from_arrays([0, len(values)], values)})
    ).scalar()


def with_rank(
    df: DataFrame, name: str, probe: Column, sorted_values: pa.Array
) -> DataFrame:
    """Add the count of ascending ``sorted_values`` that are at most ``probe``. A null probe short-circuits to 0."""
    if len(sorted_values) == 0:
        return with_pinned_column(df, name, lit(0))
    entries = constant_array(df.sparkSession, sorted_values)
    search_df = df.withColumns({"_entries": entries, "_probe": probe, "_found": lit(0)})
    for bit in reversed(range(len(sorted_values).bit_length())):
        step = 1 << bit
        search_df = search_df.withColumn(
            "_found",
            expr(
                f"_found | if(_probe >= get(_entries, _found | {step - 1}), {step}, 0)"
            ),
        )
    return with_pinned_column(search_df, name, col("_found")).drop(
        "_entries", "_probe", "_found"
    )
