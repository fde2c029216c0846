"""Ordered per-key folds, for stateful logic where each step depends on the previous result.

Spark partitions and sorts the rows, and each task processes them one Arrow batch at a time, so memory use does not
depend on the number of rows per key. If a fold can *summarize* a range of rows, its hot keys are also split.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    StructField,
    StructType,
)

from emberline.plans.blocks import BLOCK, BlockPartitioning, plan_blocks
from emberline.plans.ordering import require_non_null_order
from emberline.plans.state import NO_STATE, State, union_with_state

Rows = Mapping[str, np.ndarray]
Columns = Sequence[Sequence]

_STATE = "_state"
_WAKES_AT = "_wakes_at"
_SUMMARIES = "_summaries"
_MORE_BLOCKS = "_more_blocks"
# Larger blocks are summarized in chunks, so a task never buffers much more than this many rows.
_SUMMARY_ROWS = 500_000


class Fold(ABC):
    """Stateful logic that processes one key's rows in order. It must be deterministic because tasks may be retried.

    State can be any picklable value and is ``None`` before a key's first row. Output is either empty or a sequence of
    equal-length columns matching ``emits``.
    """

    # Input columns, passed as numpy arrays, and the output schema.
    reads: Sequence[str]
    emits: str
    # Whether ``summarize`` and ``advance`` are implemented.
    splittable = False

    @abstractmethod
    def run(self, state: Any, rows: Rows) -> tuple[Any, Columns]:
        """Process the next one or more rows of a key; return the new state and the output."""

    def close(self, state: Any) -> tuple[Any, Columns]:
        """Called at the end of a table or micro-batch for each key that received rows or whose timer is due."""
        return state, ()

    def clock(self) -> int | None:
        """Return the current time of this table or micro-batch, for logic that uses timers."""
        return None

    def wakes_at(self, state: Any) -> int | None:
        """Return the timer deadline, later than :meth:`clock`, at which to call ``close`` again even without new rows."""
        return None

    def summarize(self, rows: Rows) -> Any:
        """Return a compact summary of a block of rows, independent of the block's initial state."""
        raise NotImplementedError

    def advance(self, state: Any, summary: Any) -> Any:
        """Return the state that ``run`` would produce from ``state`` over the summarized rows."""
        raise NotImplementedError


def fold(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    logic: Fold,
    *,
    state: State = NO_STATE,
) -> DataFrame:
    """Run ``logic`` over each key's rows sorted by ``order_cols``; return the keys and the emitted columns."""
    df = require_non_null_order(df, order_cols).select(
        *dict.fromkeys([*keys, *order_cols, *logic.reads])
    )
    blocks = (
        plan_blocks(df, keys, order_cols)
        if logic.splittable
        else BlockPartitioning(tuple(keys), tuple(order_cols))
    )
    state_df = state.recall_keys(df, keys, _is_timer_due(logic.clock(), state["woken"]))
    input_df = union_with_state(
        df.withColumn(_STATE, lit(None).cast("binary")), state_df
    ).drop(_WAKES_AT)
    input_df = blocks.assign(input_df.withColumn(_MORE_BLOCKS, lit(False)))
    if blocks.split:
        seeds_df = _compute_block_seeds(input_df.where(blocks.is_heavy), blocks, logic)
        input_df = input_df.where(~(blocks.is_heavy & blocks.is_seed)).unionByName(
            seeds_df, allowMissingColumns=True
        )

    state_fields = (
        StructField(_STATE, BinaryType()),
        StructField(_WAKES_AT, LongType()),
    )
    schema = _build_schema(df, keys, *StructType.fromDDL(logic.emits), *state_fields)
    runner = _PartitionFold(
        logic, blocks.keys, order_cols[0], to_arrow_schema(schema), not state.closing
    )
    output_df = (
        blocks.distribute(input_df)
        .sortWithinPartitions(*blocks.group, *order_cols)
        .mapInArrow(runner.over, schema)
    )
    if state.closing:
        return output_df.drop(_STATE, _WAKES_AT)
    output_df = state.reuse(output_df)
    state_col = nullif(_STATE, lit(b"")).alias(_STATE)
    state.keep_keys(
        output_df.where(col(_STATE).isNotNull()).select(*keys, state_col, _WAKES_AT),
        keys,
    )
    return output_df.where(col(_STATE).isNull()).drop(_STATE, _WAKES_AT)


def iter_row_tuples(rows: Rows, names: Sequence[str]) -> Iterator[tuple]:
    """Iterate over the named columns as row tuples of plain Python values."""
    return zip(*(rows[name].tolist() for name in names))


def to_column_arrays(
    batch: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Convert columns to numpy arrays, using object dtype where a typed array would lose nulls or change values."""
    arrays = {}
    for name in names:
        column = batch[name]
        use_native_dtype = (
            pa.types.is_primitive(column.type)
            and not pa.types.is_temporal(column.type)
            and not column.null_count
        )
        if use_native_dtype or pa.types.is_string(column.type):
            arrays[name] = column.to_numpy(zero_copy_only=False)
        else:
            arrays[name] = np.fromiter(column.to_pylist(), object, len(column))
    return arrays


def mark_group_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose ``group_cols`` differ from the previous row's."""
    codes = [
        batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for name in group_cols
    ]
    return np.diff(codes, prepend=-1).any(axis=0)


def _is_timer_due(now: int | None, state: State) -> Column | None:
    """Store ``now`` and return a predicate for timers that have become due since the previous micro-batch."""
    previous_time = state.recall_number()
    state.keep_number(now)
    if now is None:
        return None
    is_due = col(_WAKES_AT) <= now
    return (
        is_due if previous_time is None else is_due & (col(_WAKES_AT) > previous_time)
    )


def _serialize_state(state: Any) -> bytes | None:
    return None if state is None else cloudpickle.dumps(state)


def _deserialize_state(packed: bytes | None) -> Any:
    return None if packed is None else pickle.loads(packed)


def _build_schema(
    df: DataFrame, names: Sequence[str], *extra_fields: StructField
) -> StructType:
    return StructType(
        [*(df.schema[name] for name in names), *extra_fields]
    ).toNullable()


def _compute_block_seeds(
    df: DataFrame, blocks: BlockPartitioning, logic: Fold
) -> DataFrame:
    """Compute each block's initial state by summarizing blocks in parallel, then running a prefix scan per key."""
    group_cols = [*blocks.keys, BLOCK]
    state_field = StructField(_STATE, BinaryType())
    summaries_schema = _build_schema(
        df, group_cols, state_field, StructField(_SUMMARIES, ArrayType(BinaryType()))
    )
    runner = _PartitionFold(
        logic,
        blocks.keys,
        blocks.order[0],
        to_arrow_schema(summaries_schema),
        keep_state=False,
    )

    def propagate_state(block_summaries: pa.Table) -> pa.Table:
        block_summaries = block_summaries.sort_by(BLOCK)
        states = [block_summaries[_STATE][0].as_py()]
        for summaries in block_summaries[_SUMMARIES].to_pylist()[:-1]:
            states.append(
                _serialize_state(
                    reduce(
                        logic.advance,
                        map(_deserialize_state, summaries),
                        _deserialize_state(states[-1]),
                    )
                )
            )
        seeds = block_summaries.select(group_cols).append_column(
            _STATE, pa.array(states, pa.binary())
        )
        return seeds.append_column(
            _MORE_BLOCKS, pa.array([True] * (len(states) - 1) + [False])
        )

    return (
        blocks.distribute(df)
        .sortWithinPartitions(*blocks.group, *blocks.order)
        .mapInArrow(runner.summarize, summaries_schema)
        .groupBy(*blocks.keys)
        .applyInArrow(
            propagate_state,
            _build_schema(
                df, group_cols, state_field, StructField(_MORE_BLOCKS, BooleanType())
            ),
        )
    )


class _PartitionFold:
    """Runs a fold over a partition's sorted blocks. A block starts with an optional seed and may span Arrow batches."""

    def __init__(
        self,
        logic: Fold,
        keys: Sequence[str],
        order_col: str,
        schema: pa.Schema,
        keep_state: bool,
    ):
        self.logic = logic
        self.key_count = len(keys)
        self.group = [*keys, BLOCK]
        self.place = order_col
        self.schema = schema
        self.keep_state = keep_state

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = _Output(self.schema, self.key_count)
        current_block = None
        state = None
        has_more_blocks = True
        for batch in batches:
            for block, seed, rows in self._stretches(batch):
                if block != current_block:
                    if not has_more_blocks:
                        self._close(current_block, state, output)
                    current_block = block
                    state = _deserialize_state(seed[_STATE])
                    has_more_blocks = seed[_MORE_BLOCKS]
                if rows is not None:
                    state, columns = self.logic.run(state, rows)
                    output.add_rows(current_block, columns)
            yield from output.drain()
        if not has_more_blocks:
            self._close(current_block, state, output)
        yield from output.drain()

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's restored state, if any, and the ordered summaries of its rows."""
        for block, runs in groupby(
            chain.from_iterable(map(self._stretches, batches)), itemgetter(0)
        ):
            _, seed, rows = next(runs)
            chunks = filter(None, chain([rows], map(itemgetter(2), runs)))
            summaries = [
                _serialize_state(self.logic.summarize(rows))
                for rows in _coalesce_batches(chunks, _SUMMARY_ROWS)
            ]
            yield pa.record_batch(
                [[value] for value in (*block, seed[_STATE], summaries)],
                schema=self.schema,
            )

    def _close(self, block: tuple, state: Any, output: "_Output") -> None:
        state, columns = self.logic.close(state)
        output.add_rows(block, columns)
        if self.keep_state:
            output.add_state(
                block,
                _serialize_state(state) or b"",
                None if state is None else self.logic.wakes_at(state),
            )

    def _stretches(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[tuple, dict, Rows | None]]:
        """Yield (block key, first entry, data rows or ``None``) for each block in the batch."""
        starts = np.flatnonzero(mark_group_starts(batch, self.group))
        is_data_row = batch[self.place].is_valid()
        arrays = to_column_arrays(batch.filter(is_data_row), self.logic.reads)
        row_offsets = np.concatenate(
            ([0], np.cumsum(is_data_row.to_numpy(zero_copy_only=False)))
        )
        bounds = pairwise(row_offsets[np.append(starts, len(batch))].tolist())
        first_entries = (
            batch.select([*self.group, _STATE, _MORE_BLOCKS]).take(starts).to_pylist()
        )
        for first_entry, (start, end) in zip(first_entries, bounds):
            rows = (
                {name: array[start:end] for name, array in arrays.items()}
                if end > start
                else None
            )
            yield tuple(first_entry[name] for name in self.group), first_entry, rows


class _Output:
    """Buffers emitted rows and one state row per key, combining many small keys into a few Arrow batches."""

    def __init__(self, schema: pa.Schema, key_count: int):
        self.schema = schema
        self.key_types = schema.types[:key_count]
        self.emitted_types = schema.types[key_count:-2]
        self.emitted: list[tuple[tuple, Columns]] = []
        self.states: list[tuple[tuple, bytes, int | None]] = []

    def add_rows(self, block: tuple, columns: Columns) -> None:
        if len(columns) and len(columns[0]):
            self.emitted.append((block, columns))

    def add_state(self, block: tuple, packed: bytes, deadline: int | None) -> None:
        self.states.append((block, packed, deadline))

    def drain(self) -> Iterator[pa.RecordBatch]:
        if self.emitted:
            blocks, outputs = zip(*self.emitted)
            block_indices = np.repeat(
                np.arange(len(blocks)), [len(columns[0]) for columns in outputs]
            )
            keys = [column.take(block_indices) for column in self._keys(blocks)]
            values = [
                _concatenate(chunks, dtype)
                for chunks, dtype in zip(zip(*outputs), self.emitted_types, strict=True)
            ]
            null_arrays = [
                pa.nulls(len(block_indices), dtype) for dtype in self.schema.types[-2:]
            ]
            yield pa.record_batch([*keys, *values, *null_arrays], schema=self.schema)
        if self.states:
            blocks, serialized_states, deadlines = zip(*self.states)
            null_arrays = [pa.nulls(len(blocks), dtype) for dtype in self.emitted_types]
            state_arrays = [
                pa.array(serialized_states, pa.binary()),
                pa.array(deadlines, pa.int64()),
            ]
            yield pa.record_batch(
                [*self._keys(blocks), *null_arrays, *state_arrays], schema=self.schema
            )
        self.emitted, self.states = [], []

    def _keys(self, blocks: Sequence[tuple]) -> list[pa.Array]:
        return [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*blocks), self.key_types)
        ]


def _coalesce_batches(chunks: Iterator[Rows], min_rows: int) -> Iterator[Rows]:
    """Concatenate consecutive ``chunks`` into batches of at least ``min_rows`` rows; the last may be smaller."""
    while True:
        buffered, num_rows = [], 0
        while num_rows < min_rows and (chunk := next(chunks, None)):
            buffered.append(chunk)
            num_rows += len(next(iter(chunk.values())))
        if not buffered:
            return
        yield {
            name: np.concatenate([chunk[name] for chunk in buffered])
            for name in buffered[0]
        }


def _concatenate(chunks: Sequence[Sequence], dtype: pa.DataType) -> pa.Array:
    if all(isinstance(chunk, np.ndarray) for chunk in chunks):
        return pa.array(np.concatenate(chunks), dtype)
    return pa.array(list(chain.from_iterable(chunks)), dtype)
