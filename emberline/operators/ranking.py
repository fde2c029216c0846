"""Top-N rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, struct

from emberline.model import SENSOR, Fields
from emberline.operators.windows import START, TimeWindows
from emberline.plans.leaders import leaders


def get_top_values(
    readings: DataFrame, size: int = 2, *, fields: Fields = SENSOR
) -> DataFrame:
    """Return the ``size`` highest values per key with their ``rank_no``. Tied values get distinct ranks."""
    ranked_df = leaders(readings, fields.keys, [desc(fields.value)], size, "rank_no")
    return ranked_df.select(*fields.keys, "rank_no", fields.value)


def get_top_keys_per_window(
    readings: DataFrame, windows: TimeWindows, size: int = 2, *, fields: Fields = SENSOR
) -> DataFrame:
    """Return the ``size`` keys with the highest ``peak`` per window. Ties go to the key whose peak arrived first."""
    peak_agg = F.max(
        struct(
            col(fields.value).alias("peak"),
            bitwise_not(fields.order).alias("earliness"),
        )
    )
    peaks_df = (
        windows.assign(readings, fields.time)
        .groupBy(START, *fields.keys)
        .agg(peak_agg.alias("_best"))
    )
    ranked_df = leaders(peaks_df, [START], [desc("_best")], size, "rank_no")
    return ranked_df.select(START, "rank_no", *fields.keys, "_best.peak")
