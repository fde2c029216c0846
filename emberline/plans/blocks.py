"""Detect hot keys with too many rows for one task and range-partition them into consecutive blocks."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, when, xxhash64

from emberline.plans.search import with_rank
from emberline.session import MIN_BLOCK_ROWS, get_int_setting, get_shuffle_partitions
from emberline.storage import cached

BLOCK = "_block"

_DEFAULT_MIN_BLOCK_ROWS = 32_768
_SAMPLES_PER_BLOCK = 32
# Splitting adds stages, which cost more than they save unless a key fills this many minimum-size blocks.
_MIN_HEAVY_BLOCKS = 3
# Use several blocks per partition so that one extra block causes little imbalance.
_BLOCKS_PER_PARTITION = 8
# Beyond one partition per core, add partitions only if each gets at least this many rows.
_MIN_PARTITION_ROWS = 500_000
# If there are too few partitions for the data, add blocks rather than let them exceed this size.
_LARGE_BLOCK_ROWS = 1_000_000
# Caps the number of split points and, with _SAMPLES_PER_BLOCK, the sample size, regardless of input size.
_MAX_BLOCKS = 65_536


@dataclass(frozen=True)
class BlockPartitioning:
    """Split points for hot keys, as (key hash, order columns) in ascending order; ``None`` if there are no hot keys.

    Split points affect only load balancing, never results. They are fixed before the plan is built, so a retried task
    assigns every row to the same block.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.StructArray | None = None
    partitions: int | None = None

    @property
    def split(self) -> bool:
        """Whether there are any hot keys to split."""
        return self.cuts is not None

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that identify a block. A key that is not hot forms a single block."""
        return (BLOCK, *self.keys)

    @property
    def window(self) -> WindowSpec:
        """A window spec partitioned by block and sorted by the order columns."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @cached_property
    def is_heavy(self) -> Column:
        """True for rows that belong to a hot key."""
        if not self.keys:
            return lit(True)
        return _key_hash(self.keys).isin(self.cuts.field(0).unique().to_pylist())

    @property
    def is_seed(self) -> Column:
        """True for a seed row, which holds its block's initial state. Its order column is null, so it sorts first."""
        return col(self.order[0]).isNull()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a block ID in ``BLOCK`` that increases with the sort order. Seed rows go to their key's first block.

        A key's block IDs start at its hash. Where possible, Spark sorts on an eight-byte prefix of the first column,
        which distinguishes hashes but not keys such as ``sensor_10`` and ``sensor_11``.
        """
        base_block_id = (
            shiftrightunsigned(F.hash(*self.keys), 2) if self.keys else lit(0)
        )
        if not self.split:
            return df.withColumn(BLOCK, base_block_id)
        sort_key = struct(_key_hash(self.keys).alias("_key"), *self.order)
        ranked_df = with_rank(df, BLOCK, when(self.is_heavy, sort_key), self.cuts)
        return ranked_df.withColumn(BLOCK, base_block_id + col(BLOCK))

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by block. A hot key's blocks are assigned round-robin, as hashing would spread them unevenly."""
        return (
            df.repartitionById(self.partitions, BLOCK)
            if self.split
            else df.repartition(*self.group)
        )


def plan_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> BlockPartitioning:
    """Choose split points from a sample of the key and order columns. With no keys, all rows form one group."""
    unsplit = BlockPartitioning(tuple(keys), tuple(order_cols))
    sample = _take_bounded_sample(df.select(_key_hash(keys).alias("_key"), *order_cols))
    if sample is None:
        return unsplit
    sorted_sample = sample.rows.sort_by(
        [(name, "ascending") for name in sample.rows.column_names]
    )
    hashes = sorted_sample["_key"].to_numpy()
    key_start = np.searchsorted(hashes, hashes)
    key_end = np.searchsorted(hashes, hashes, side="right")
    offset_in_key = np.arange(len(hashes)) - key_start
    is_block_start = (offset_in_key > 0) & (offset_in_key % sample.per_block == 0)
    split_points = sorted_sample.filter(
        is_block_start & (key_end - key_start > sample.per_heavy_key)
    )
    if split_points.num_rows == 0:
        return unsplit
    return replace(
        unsplit,
        cuts=split_points.to_struct_array().combine_chunks(),
        partitions=sample.partitions,
    )


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per block."""
    return get_int_setting(spark, MIN_BLOCK_ROWS, _DEFAULT_MIN_BLOCK_ROWS)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


class _Sample(NamedTuple):
    """Sampled rows, with the samples per block, the hot-key threshold in samples, and the target partition count."""

    rows: pa.Table
    per_block: int
    per_heavy_key: float
    partitions: int


def _take_bounded_sample(df: DataFrame) -> _Sample | None:
    """Take a uniform sample in one scan, or return ``None`` if the input is too small to be worth splitting."""
    spark = df.sparkSession
    min_rows = get_min_block_rows(spark)
    samples_per_block = min(_SAMPLES_PER_BLOCK, min_rows)
    with cached(df.sample(fraction=samples_per_block / min_rows, seed=1)) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= _MIN_HEAVY_BLOCKS * samples_per_block:
            return None
        estimated_rows = sample_size * min_rows // samples_per_block
        target_partitions = max(
            spark.sparkContext.defaultParallelism, estimated_rows // _MIN_PARTITION_ROWS
        )
        num_partitions = min(get_shuffle_partitions(spark), target_partitions)
        num_blocks = min(
            max(
                _BLOCKS_PER_PARTITION * num_partitions,
                estimated_rows // _LARGE_BLOCK_ROWS,
            ),
            _MAX_BLOCKS,
        )
        fraction = min(1.0, num_blocks * samples_per_block / sample_size)
        subsample = sample_df.sample(fraction=fraction, seed=1 << 40).toArrow()
        return _Sample(
            subsample,
            samples_per_block,
            _MIN_HEAVY_BLOCKS * samples_per_block * fraction,
            num_partitions,
        )
