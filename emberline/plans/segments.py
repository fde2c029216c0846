"""Split each key's ordered rows into consecutive segments, such as sessions or streaks, and aggregate each one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, when

from emberline.plans.blocks import BLOCK, BlockPartitioning, plan_blocks
from emberline.plans.measures import Measures, merge_partials, with_partials
from emberline.plans.ordering import require_non_null_order
from emberline.plans.running import scan_blocks
from emberline.plans.state import State


def aggregate_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running_measures: Measures,
    is_start: Column,
    measures: Measures,
) -> DataFrame:
    """Return one row per segment with the keys and ``measures``, which must be order-independent.

    A segment begins at a key's first row and wherever ``is_start`` is true. ``is_start`` and ``measures`` may
    reference ``running_measures``, for example to compare a row with the previous one.
    """
    df = require_non_null_order(df, order)
    blocks = plan_blocks(df, keys, order)
    running_df = scan_blocks(
        blocks.assign(with_partials(df, running_measures)), blocks, running_measures
    )
    numbered_df = running_df.withColumn(
        "_piece", _cumulative_start_count(is_start, blocks.window)
    )
    partial_segments = merge_partials(
        with_partials(numbered_df, measures), [*blocks.group, "_piece"], measures
    )
    segments = (
        _merge_across_blocks(partial_segments, blocks, measures)
        if blocks.split
        else partial_segments
    )
    return segments.select(*keys, *measures)


def fill_from_earlier_blocks(
    df: DataFrame,
    blocks: BlockPartitioning,
    label_col: str,
    latest_agg: Callable[[Column], Column],
    state: State,
    *,
    flags: Sequence[str],
    labels_in: str,
) -> DataFrame:
    """Forward-fill the null ``label_col`` of rows that continue a segment from an earlier block.

    Labels must be monotonic within a key, and ``latest_agg`` is the aggregate that selects the latest label. The
    broadcast table has one row per block of a hot key. The input is materialized and partitioned by ``flags``, so the
    result is cheap to read repeatedly. The flag named by ``labels_in`` must be true for at least one row of the last
    segment in each block of a hot key.
    """
    df = state.reuse_apart(df, flags)
    if not blocks.split:
        return df.drop(BLOCK)
    preceding_window = (
        Window.partitionBy(*blocks.keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_labels = (
        df.filter(blocks.is_heavy & col(labels_in))
        .groupBy(*blocks.group)
        .agg(latest_agg(col(label_col)).alias(label_col))
    )
    inherited_labels = block_labels.select(
        *blocks.group,
        latest_agg(col(label_col)).over(preceding_window).alias("_inherited"),
    )
    joined_df = df.join(
        broadcast(state.reuse(inherited_labels)), list(blocks.group), "left"
    )
    return joined_df.withColumn(label_col, coalesce(label_col, "_inherited")).drop(
        BLOCK, "_inherited"
    )


def any_in_segment(match_col: str, start_col: str, window: WindowSpec) -> Column:
    """Return whether any row in the current segment matches, or null if the block boundary is reached without a match.

    ``match_col`` and ``start_col`` name boolean columns. The result depends on the nearest match or segment boundary
    in each direction, which reuses the sort that identified the segments.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward_match = expr(
        f"last(CASE WHEN {match_col} THEN true WHEN {start_col} THEN false END) IGNORE NULLS"
    ).over(running_window)
    forward_match = expr(
        f"lead(CASE WHEN {start_col} THEN false WHEN {match_col} THEN true END) IGNORE NULLS"
    ).over(window)
    return backward_match | forward_match


def _cumulative_start_count(is_start: Column, window: WindowSpec) -> Column:
    return count(when(is_start, 1)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _merge_across_blocks(
    partial_segments: DataFrame, blocks: BlockPartitioning, measures: Measures
) -> DataFrame:
    """Merge each block's partial segment 0, which continues an earlier segment, into the preceding partial segment.

    Only a block's first and last partial segments can cross a block boundary. These share a dedicated window partition
    per key, while the rest stay partitioned by block.
    """
    segment_index = col("_piece")
    is_boundary = (segment_index == 0) | (
        segment_index == F.max(segment_index).over(Window.partitionBy(*blocks.group))
    )
    merge_window = Window.partitionBy(*blocks.keys, "_lane").orderBy(
        BLOCK, segment_index
    )
    numbered_df = partial_segments.withColumn(
        "_lane", when(is_boundary, -1).otherwise(col(BLOCK))
    ).withColumn("_segment", _cumulative_start_count(segment_index > 0, merge_window))
    return merge_partials(numbered_df, [*blocks.keys, "_lane", "_segment"], measures)
