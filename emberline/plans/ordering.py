"""Ordering checks that fail on null sort keys or out-of-order rows, which would otherwise produce wrong results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    raise_error,
    struct,
)

from emberline.plans.state import State


class OutOfOrderError(ValueError):
    """Raised when a micro-batch contains a row that has a null sort key or sorts before rows already processed."""


def require_non_null_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy check that fails on evaluating a row whose first ``order`` column is null."""
    return df.withColumn(
        order[0],
        coalesce(order[0], raise_error(f"a row has no {order[0]} to be ordered by")),
    )


def validate_batch_order(
    df: DataFrame, order: Sequence[str], state: State, ties: bool = False
) -> tuple[int, ...] | None:
    """Raise unless ``df`` follows all previous batches in the integer columns ``order``; return the last sort key."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    *bounds, row_count, non_null_counts = df.agg(
        F.min(sort_key), F.max(sort_key), count("*"), array(*map(count, order))
    ).first()
    if min(non_null_counts) < row_count:
        raise OutOfOrderError(
            f"{row_count - min(non_null_counts)} rows have no {' and '.join(order)} to be ordered by"
        )
    last_key = tuple(state[name].recall_number() for name in order)
    if row_count:
        min_key, max_key = (
            tuple(bound) if len(order) > 1 else (bound,) for bound in bounds
        )
        if None not in last_key and (
            min_key < last_key or (min_key == last_key and not ties)
        ):
            raise OutOfOrderError(
                f"a micro-batch starts at {dict(zip(order, min_key))}, but {dict(zip(order, last_key))} has been processed; "
                "each input file must hold later rows than all older files"
            )
        last_key = max_key
    for name, value in zip(order, last_key):
        state[name].keep_number(value)
    return None if None in last_key else last_key


def validate_batch_order_per_partition(
    df: DataFrame, partition_col: str, order_col: str, state: State
) -> None:
    """Like :func:`validate_batch_order`, for an order that holds only within each partition, such as offsets."""
    bounds = state.with_recalled(
        df.select(partition_col, col(order_col).alias("_new"))
    ).groupBy(partition_col)
    previous_max = lit(None).cast("long") if state.recall() is None else F.max("_last")
    bounds = state.reuse(
        bounds.agg(
            F.min("_new").alias("low"),
            F.max("_new").alias("high"),
            previous_max.alias("last"),
        )
    )
    if violation := bounds.filter("low <= last").first():
        raise OutOfOrderError(
            f"a micro-batch starts at {order_col} {violation['low']} of {partition_col} {violation[partition_col]}, "
            f"but {violation['last']} has been processed"
        )
    state.keep(bounds.select(partition_col, greatest("high", "last").alias("_last")))
