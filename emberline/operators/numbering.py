"""Assign sequence numbers (``seq``) to lines from sources that provide no arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from emberline.operators.watermarks import track_max_time
from emberline.plans.measures import total
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State

# Columns that identify a file split, the byte range read by a single task.
_FILE_SPLIT_KEYS = ["file", "split_start"]


def number_lines(lines: DataFrame, *, state: State = NO_STATE) -> DataFrame:
    """Add a ``seq`` column that increases within each partition and exceeds all previously assigned values."""
    start_seq = (state.recall_number() or 0) + 1
    numbered = state.reuse(
        lines.select((monotonically_increasing_id() + start_seq).alias("seq"), "*")
    )
    track_max_time(numbered, "seq", state)
    return numbered


def number_file_lines(lines: DataFrame, *, state: State = NO_STATE) -> DataFrame:
    """Number lines consecutively from 1, by file name and then position in the file, continuing across micro-batches.

    ``lines`` must come directly from :func:`emberline.sources.files.stream_file_lines`. Each task numbers its own
    splits, and only one row per split is sorted to compute that split's sequence offset.
    """
    indexed = state.reuse(lines.withColumn("_place", monotonically_increasing_id()))
    splits = state.reuse(
        indexed.groupBy(*_FILE_SPLIT_KEYS).agg(
            count("*").alias("_lines"), F.max("_place").alias("_last")
        )
    )
    running = with_running_measures(
        splits, (), _FILE_SPLIT_KEYS, {"_lines_so_far": total("_lines")}, state=state
    )
    offsets = running.select(
        *_FILE_SPLIT_KEYS, (col("_lines_so_far") - col("_last")).alias("_shift")
    )
    seq = (col("_place") + col("_shift")).alias("seq")
    return indexed.join(offsets, _FILE_SPLIT_KEYS).select(
        seq, *lines.drop(*_FILE_SPLIT_KEYS).columns
    )
