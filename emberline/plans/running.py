"""Running measures per key: the cumulative value at every row, computed with a single shuffle of the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from emberline.plans.blocks import BLOCK, BlockPartitioning, plan_blocks
from emberline.plans.measures import (
    Measures,
    merge_partials,
    scan_partials,
    with_partials,
)
from emberline.plans.ordering import require_non_null_order
from emberline.plans.state import NO_STATE, State, union_with_state


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    initial: DataFrame | None = None,
    state: State = NO_STATE,
) -> DataFrame:
    """Add each measure's running value per key, up to and including the current row.

    Use :func:`emberline.plans.measures.before` for the value as of the previous row. ``order`` must be non-null and
    unique within a key. ``initial`` provides starting values: one row per key, with a column per measure. A stream
    reads it only in the first micro-batch and then maintains one state row per key. Each micro-batch shuffles and
    writes state only for the keys it contains.
    """
    rows = require_non_null_order(rows, order)
    seeds = state.recall_keys(rows, keys)
    partials = union_with_state(
        with_partials(rows, measures), initial if seeds is None else seeds
    )
    if not state.closing:
        state.keep_keys(merge_partials(partials, keys, measures, order), keys)
    blocks = plan_blocks(rows, keys, order)
    return scan_blocks(blocks.assign(partials), blocks, measures).drop(BLOCK)


def scan_blocks(
    partials: DataFrame, blocks: BlockPartitioning, measures: Measures
) -> DataFrame:
    """Compute running measures over partials already assigned to ``blocks``. The result is partitioned by block."""
    if blocks.split:
        seeds = _compute_block_seeds(partials, blocks, measures)
        partials = blocks.distribute(
            partials.unionByName(seeds, allowMissingColumns=True)
        )
    return scan_partials(partials, blocks.window, measures).filter(~blocks.is_seed)


def _compute_block_seeds(
    partials: DataFrame, blocks: BlockPartitioning, measures: Measures
) -> DataFrame:
    """Seed each block after a key's first by merging all preceding blocks. The window processes one row per block."""
    block_partials = merge_partials(
        partials.filter(blocks.is_heavy), blocks.group, measures, blocks.order
    )
    key_window = Window.partitionBy(*blocks.keys).orderBy(BLOCK)
    return (
        scan_partials(block_partials, key_window, measures)
        .select(*blocks.keys, lead(BLOCK).over(key_window).alias(BLOCK), *measures)
        .filter(col(BLOCK).isNotNull())
    )
