"""Time series alignment: as-of joins of two streams and resampling to a regular grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_subtract,
    when,
)

from emberline.model import SENSOR, Fields
from emberline.operators.latest import last_by_key
from emberline.operators.watermarks import buffer_until_due
from emberline.plans.measures import before, last_value
from emberline.plans.ordering import validate_batch_order
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State
from emberline.storage import materialize

_IS_PROBE = "_is_probe"


def union_as_of_inputs(
    probes: DataFrame, partners: DataFrame, fields: Fields = SENSOR
) -> DataFrame:
    """Union two batch or two streaming DataFrames, tagging each row with its side for :func:`as_of_join`."""
    columns = [fields.order, *fields.keys, fields.time, fields.value]
    return probes.select(*columns, lit(True).alias(_IS_PROBE)).union(
        partners.select(*columns, lit(False))
    )


def as_of_join(
    unioned: DataFrame, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Join each probe row to the latest partner row with the same key at or before its timestamp.

    The match is returned in a ``partner`` struct, or null if there is none. The lookback is unbounded, and the highest
    order breaks timestamp ties. Each side must arrive in time order, but either may be far ahead of the other: rows
    are buffered until both sides have advanced past them. The join is a running measure, so skewed keys are split.
    """
    is_due = lit(True)
    if not state.closing:
        max_times = [
            validate_batch_order(
                unioned.filter(col(_IS_PROBE) == is_probe),
                [fields.time],
                state[name],
                ties=True,
            )
            for name, is_probe in (("probes", True), ("partners", False))
        ]
        is_due = (
            lit(False) if None in max_times else col(fields.time) < min(max_times)[0]
        )
    due_rows = buffer_until_due(unioned, is_due, state["waiting"])
    partner = last_value(
        when(~col(_IS_PROBE), struct(fields.order, fields.time, fields.value))
    )
    order = [fields.time, _IS_PROBE, fields.order]
    joined = with_running_measures(
        due_rows, fields.keys, order, {"partner": partner}, state=state["partner"]
    )
    return joined.filter(_IS_PROBE).select(*unioned.drop(_IS_PROBE).columns, "partner")


def resample(
    readings: DataFrame, step: int, max_gap: int, *, fields: Fields = SENSOR
) -> DataFrame:
    """Resample each key at multiples of ``step``, returning the ``grid`` time, the value and ``is_interpolated``.

    Readings are deduplicated by key and timestamp, keeping the last to arrive. Values are linearly interpolated
    between points at most ``max_gap`` apart. Longer gaps are not filled.
    """
    if step <= 0:
        raise ValueError("the step must be positive")
    time = col(fields.time)
    value = col(fields.value)
    points = materialize(
        last_by_key(readings, [*fields.keys, fields.time], fields.order, [fields.value])
    )
    running = with_running_measures(
        points,
        fields.keys,
        [fields.time],
        {"_time": last_value(time), "_value": last_value(value)},
    )

    # Each point generates the grid times in (previous time, time]. After a long gap, only its own time is eligible.
    gap = try_subtract(time, before("_time"))
    span = when(gap <= max_gap, gap).otherwise(1)
    min_offset = pmod(time, lit(step))
    offset = col("_back")
    exploded = running.filter(min_offset < span).withColumn(
        "_back", explode(sequence(min_offset, span - 1, lit(step)))
    )
    interpolated = value * (1 - offset / span) + before("_value") * (offset / span)
    # Clamp to the endpoints so that rounding error cannot push a sensor stuck at a threshold across it.
    clamped = greatest(
        least(interpolated, greatest(value, before("_value"))),
        least(value, before("_value")),
    )
    return exploded.select(
        *fields.keys,
        (time - offset).alias("grid"),
        when(offset > 0, clamped).otherwise(value).alias(fields.value),
        (offset > 0).alias("is_interpolated"),
    )
