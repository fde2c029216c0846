"""Token and word counts over the ``line`` column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    inline,
    lit,
    posexplode,
    spark_partition_id,
)

from emberline.functions.text import split_tokens, split_words
from emberline.plans.measures import count
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total.
_SKETCH_ERROR = 3.5
# Per-task sketches are first merged into this many buckets so that no single task has to merge them all.
_MERGE_LANES = 256


def count_tokens(
    lines: DataFrame, separator: str, token_col: str = "token"
) -> DataFrame:
    """Count occurrences of each token. Leading and interior empty tokens are counted; trailing ones are not."""
    tokens = lines.select(
        explode(split_tokens(col("line"), separator)).alias(token_col)
    )
    return tokens.groupBy(token_col).agg(F.count("*").alias("cnt"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count occurrences of each non-empty, space-separated word. On a stream this is an updating aggregate."""
    return _words(lines).groupBy("word").agg(F.count("*").alias("cnt"))


def running_token_counts(
    lines: DataFrame, separator: str, *, state: State = NO_STATE
) -> DataFrame:
    """Return each token occurrence with its 1-based position in the line and the token's running count."""
    tokens = lines.select(
        "seq", posexplode(split_tokens(col("line"), separator)).alias("pos", "token")
    )
    tokens = tokens.withColumn("pos", col("pos") + 1)
    running_counts = with_running_measures(
        tokens, ["token"], ["seq", "pos"], {"cnt": count()}, state=state
    )
    return running_counts.select("seq", "pos", "token", "cnt")


def frequent_words(
    lines: DataFrame, support: float = 0.001, *, state: State = NO_STATE
) -> DataFrame:
    """Return every word whose relative frequency so far is at least ``support``, and none below half of that.

    Estimates never undercount, and overcount by at most ``support / 4`` of the total. The sketch has a fixed size, so
    neither the shuffle nor the streaming state grows with the vocabulary.
    """
    num_counters = lit(math.ceil(4 * _SKETCH_ERROR / support))
    top_k = lit(math.ceil(2 / support))
    sketch = call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
        "sketch"
    )
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), num_counters
    ).alias("sketch")
    top_words = call_function("approx_top_k_estimate", col("sketch"), top_k)

    words = _words(lines).withColumn("_lane", spark_partition_id() % _MERGE_LANES)
    per_bucket = (
        words.groupBy("_lane").agg(sketch, F.count("*").alias("total")).drop("_lane")
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch.
    merged = (
        state.with_recalled(per_bucket)
        .groupBy(lit(True))
        .agg(combined_sketch, F.sum("total").alias("total"))
    )
    merged = state.reuse(merged.select("sketch", "total"))
    state.keep(merged)
    estimates = merged.select(inline(top_words).alias("word", "estimate"), "total")
    return estimates.filter(col("estimate") >= col("total") * support * (1 - 1e-9))


def _words(lines: DataFrame) -> DataFrame:
    return lines.select(explode(split_words(col("line"))).alias("word"))
