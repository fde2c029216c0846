"""Changelogs (retract streams) for updating results.

Each input row retracts its key's previous result (``is_add`` false) and adds the new one. Applying the changes in
arrival order, retractions first, yields the current result. A retraction carries exactly the values that were added.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, stack, when

from emberline.model import HIGH_TEMPERATURE, SENSOR, Fields
from emberline.plans.measures import before, count, top_n, last_value, total
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State

IS_ADD = "is_add"


def count_changelog(
    rows: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Return the changelog of each key's row count, ``cnt``."""
    running = with_running_measures(
        rows, fields.keys, fields.by_arrival, {"_cnt": count()}, state=state
    )
    return to_changelog(running, before("_cnt"), col("_cnt"), "cnt", fields)


def top_changelog(
    readings: DataFrame,
    size: int = 2,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE
) -> DataFrame:
    """Return the changelog of each key's top ``size`` values, ranked from 1. Every reading replaces the whole list."""
    running = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {"_top": top_n(fields.value, size)},
        state=state,
    )
    changes = to_changelog(running, before("_top"), col("_top"), "_list", fields)
    exploded = changes.select("*", posexplode("_list").alias("_index", fields.value))
    return exploded.select(
        fields.order,
        IS_ADD,
        (col("_index") + 1).alias("rank_no"),
        *fields.keys,
        fields.value
    )


def to_changelog(
    rows: DataFrame, old: Column, new: Column, output_col: str, fields: Fields = SENSOR
) -> DataFrame:
    """Expand each row into a retraction of ``old`` (skipped if null) and an addition of ``new``."""
    stacked = stack(lit(2), lit(False), old, lit(True), new).alias(IS_ADD, output_col)
    changes = rows.select(fields.order, *fields.keys, stacked).filter(
        col(IS_ADD) | col(output_col).isNotNull()
    )
    return changes.select(fields.order, IS_ADD, *fields.keys, output_col)


def apply_changelog(changes: DataFrame, order: str = "seq") -> DataFrame:
    """Collapse a changelog into its current snapshot: the rows with more additions than retractions."""
    columns = [name for name in changes.columns if name not in (order, IS_ADD)]
    net_count = F.sum(when(col(IS_ADD), 1).otherwise(-1))
    return (
        changes.groupBy(*columns)
        .agg(net_count.alias("_balance"))
        .filter(col("_balance") > 0)
        .drop("_balance")
    )


def keys_above_trace(
    readings: DataFrame,
    threshold: float = HIGH_TEMPERATURE,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE
) -> DataFrame:
    """Compute a running count of the keys whose latest reading is above ``threshold``.

    Emits one row per threshold crossing, with ``delta`` (1 or -1) and the updated ``keys_above`` count.
    """
    above = (col(fields.value) > threshold).cast("int")
    running = with_running_measures(
        readings,
        fields.keys,
        fields.by_arrival,
        {"_above": last_value(above)},
        state=state["keys"],
    )
    delta = (above - coalesce(before("_above"), lit(0))).alias("delta")
    crossings = state.reuse(
        running.select(fields.order, *fields.keys, delta).filter(col("delta") != 0)
    )
    totals = with_running_measures(
        crossings,
        (),
        fields.by_arrival,
        {"keys_above": total("delta")},
        state=state["total"],
    )
    return totals.select(*crossings.columns, "keys_above")
