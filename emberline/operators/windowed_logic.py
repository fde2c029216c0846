"""Apply a user-defined aggregate or reducer to time windows and sessions.

Rows are processed in arrival order. When a late row bridges two sessions, their accumulators are merged in order of
last arrival, so session logic must return the same result regardless of how rows are grouped. Aggregates with
``any_order`` set skip the sort by arrival in sessions.
"""

import copy
import pickle
from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from emberline.model import SENSOR, Fields
from emberline.operators.custom import Aggregate, Reducer, TableAggregate
from emberline.operators.windows import START, Summary
from emberline.plans.blocks import BlockPartitioning, plan_blocks
from emberline.plans.fold import mark_group_starts, to_column_arrays, iter_row_tuples
from emberline.plans.measures import Measures, RowCount, with_partials
from emberline.plans.ordering import require_non_null_order
from emberline.plans.state import State

# For each run of consecutive rows in a batch: a representative row, its start offset, and how many rows to aggregate.
RowRuns = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

_BY_ARRIVAL = ("_arrival",)


def build_user_summary(
    logic: Aggregate | Reducer, schema: StructType, fields: Fields = SENSOR
) -> Summary:
    """Build a summary for rows of ``schema``. ``logic`` must be mergeable, as skewed windows are split across tasks."""
    if isinstance(logic, Reducer):
        measure = _AccumulatorMeasure(
            _as_aggregate(logic, schema), logic.columns, True, fields.order
        )
    else:
        measure = _AccumulatorMeasure(logic, (fields.value,), False, fields.order)
    if measure.aggregate.merge is None:
        raise ValueError(
            "in windows, an aggregate needs a merge and a reducer must be regroupable"
        )
    return Summary({"_accumulated": measure}, [inline("_accumulated.result")])


def is_user_logic(measures: Measures) -> bool:
    """Return whether ``measures`` is a single user-defined aggregate or reducer, ignoring row counts."""
    non_count_measures = [
        measure for measure in measures.values() if not isinstance(measure, RowCount)
    ]
    return len(non_count_measures) == 1 and isinstance(
        non_count_measures[0], _AccumulatorMeasure
    )


def accumulate_windows(
    windowed_df: DataFrame,
    measures: Measures,
    keys: Sequence[str],
    state: State,
    has_skew: bool,
) -> DataFrame:
    """Return one row of partials per new or stored window, computing user logic and row counts in a single pass."""
    group_cols = [*keys, START]
    measure_name = _get_user_measure_name(measures)
    new_df = with_partials(windowed_df, measures).select(
        *group_cols, *measures, lit(True).alias("_unpublished")
    )
    partials_df = state.with_recalled(new_df).withColumn(
        "_unpublished", F.col("_unpublished").cast("long")
    )
    count_cols = [name for name in (*measures, "_unpublished") if name != measure_name]
    merged_df = measures[measure_name].summarize(
        partials_df, measure_name, group_cols, (), count_cols, has_skew
    )
    return merged_df.withColumn("_unpublished", F.col("_unpublished") > 0)


def can_preaggregate(measures: Measures) -> bool:
    """Return whether ``measures`` is a single order-independent user-defined aggregate, ignoring row counts."""
    return (
        is_user_logic(measures)
        and measures[_get_user_measure_name(measures)].aggregate.any_order
    )


def preaggregate_runs(
    sorted_df: DataFrame,
    measures: Measures,
    find_runs: Callable[[pa.RecordBatch], RowRuns],
) -> tuple[DataFrame, dict[str, Column]]:
    """Aggregate each run of consecutive rows into one row; return the result and the expressions for its partials."""
    (measure,) = (
        measure
        for measure in measures.values()
        if isinstance(measure, _AccumulatorMeasure)
    )
    aggregate, (value_col,) = measure.aggregate, measure.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_rows, starts, sizes = find_runs(batch)
            values = to_column_arrays(batch, [value_col])[value_col].tolist()
            serialized = [
                _serialize_accumulator(
                    reduce(
                        aggregate.update,
                        values[start : start + size],
                        copy.deepcopy(aggregate.start),
                    )
                )
                for start, size in zip(starts.tolist(), sizes.tolist())
            ]
            columns = [
                *run_rows.columns,
                pa.array(sizes, pa.int64()),
                pa.array(serialized, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=[*run_rows.schema.names, "_size", "_packed"]
            )

    schema = sorted_df.schema.toNullable().add("_size", "long").add("_packed", "binary")
    runs_df = sorted_df.mapInArrow(aggregate_batches, schema)
    null_input = lit(None).cast(runs_df.select(value_col).schema)
    null_result = lit(None).cast(measure.result_type)
    partial = _build_partial_struct(
        F.col(measure.order), null_input, F.col("_packed"), null_result
    )
    return runs_df, {
        name: partial if other is measure else F.col("_size")
        for name, other in measures.items()
    }


def _get_user_measure_name(measures: Measures) -> str:
    return next(
        name
        for name, measure in measures.items()
        if isinstance(measure, _AccumulatorMeasure)
    )


def _as_aggregate(reducer: Reducer, schema: StructType) -> Aggregate:
    make_record = namedtuple("Record", reducer.columns)._make
    reduce_fn = reducer.reduce

    def combine(acc: tuple | None, row: tuple) -> tuple:
        return (
            row if acc is None else tuple(reduce_fn(make_record(acc), make_record(row)))
        )

    output_ddl = (
        StructType([schema[name] for name in reducer.columns]).toNullable().toDDL()
    )
    return TableAggregate(
        None,
        combine,
        lambda acc: [acc],
        output_ddl,
        combine if reducer.regroupable else None,
    )


@dataclass(frozen=True, eq=False)
class _AccumulatorMeasure:
    """A measure whose partial holds one row's ``input``, or a serialized accumulator (``packed``) and its ``result``."""

    aggregate: Aggregate
    columns: Sequence[str]
    takes_records: bool
    order: str

    @property
    def inputs(self) -> list[str]:
        return [f"_input_{index}" for index in range(len(self.columns))]

    @property
    def result_type(self) -> str:
        return ArrayType(StructType.fromDDL(self.aggregate.emits)).simpleString()

    @property
    def partial(self) -> Column:
        null = lit(None)
        return _build_partial_struct(
            F.col(self.order),
            struct(*self.columns),
            null.cast("binary"),
            null.cast(self.result_type),
        )

    def summarize(
        self,
        partials_df: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        count_cols: Sequence[str] = (),
        has_skew: bool = True,
    ) -> DataFrame:
        """Compute one accumulator per group. Each row is shuffled once and passed to the user logic once.

        ``count_cols`` are summed in the same pass. The scan for skewed groups is skipped unless ``has_skew`` is set.
        """
        partial = F.col(name)
        entries_df = partials_df.select(
            *group_cols,
            *(partial[field].alias(f"_{field}") for field in ("arrival", "packed")),
            *count_cols,
            *(
                partial["input"][column].alias(alias)
                for column, alias in zip(self.columns, self.inputs)
            ),
        )
        entries_df = require_non_null_order(entries_df, _BY_ARRIVAL)
        unsplit = BlockPartitioning(tuple(group_cols), _BY_ARRIVAL)
        blocks = (
            plan_blocks(entries_df, group_cols, _BY_ARRIVAL) if has_skew else unsplit
        )
        if blocks.split:
            block_partials_df = self._absorb(
                entries_df.where(blocks.is_heavy), blocks, count_cols
            )
            entries_df = entries_df.where(~blocks.is_heavy).unionByName(
                block_partials_df
            )
        null_input = lit(None).cast(partials_df.schema[name].dataType["input"].dataType)
        merged = _build_partial_struct(
            F.col("_arrival"), null_input, F.col("_packed"), F.col("_result")
        )
        return self._absorb(entries_df, unsplit, count_cols).select(
            *group_cols, *count_cols, merged.alias(name)
        )

    def _absorb(
        self,
        entries_df: DataFrame,
        blocks: BlockPartitioning,
        count_cols: Sequence[str],
    ) -> DataFrame:
        """Aggregate each block into at most two entries, or into one with its ``_result`` if groups are not split."""
        schema = entries_df.schema.toNullable()
        if not blocks.split:
            schema = schema.add(
                "_result",
                ArrayType(StructType.fromDDL(self.aggregate.emits).toNullable()),
            )
        aggregator = _PartitionAggregator(
            self,
            blocks.group,
            count_cols,
            to_arrow_schema(schema),
            is_final=not blocks.split,
        )
        sort_cols = [*blocks.group, *blocks.order, F.col("_packed").isNull()]
        return (
            blocks.distribute(blocks.assign(entries_df))
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(aggregator.over, schema)
        )


def _build_partial_struct(*cols: Column) -> Column:
    return struct(
        *(
            col.alias(name)
            for col, name in zip(cols, ("arrival", "input", "packed", "result"))
        )
    )


@dataclass(frozen=True, eq=False)
class _PartitionAggregator:
    """Aggregates one partition of sorted entries, each either a serialized accumulator or an input row.

    Only the last entry of each group is emitted, with the group's accumulator and summed ``counts``. Unless
    ``is_final`` is set, a trailing input row is emitted unchanged after it, so a window ends with an update whether
    or not it was split.
    """

    measure: _AccumulatorMeasure
    group: Sequence[str]
    counts: Sequence[str]
    schema: pa.Schema
    is_final: bool

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregate = self.measure.aggregate
        acc, has_acc = None, False
        carry = dict.fromkeys(self.counts, 0)
        for batch, end_mask in _with_group_ends(batches, self.group):
            has_input = batch["_packed"].is_null().to_numpy(zero_copy_only=False)
            is_deferred = has_input & end_mask & (not self.is_final)
            outputs = {"_packed": [], "_result": []}
            for serialized, should_update, value, is_last in self._entries(
                batch, has_input & ~is_deferred, end_mask
            ):
                if serialized is not None:
                    partial_acc = pickle.loads(serialized)
                    acc = aggregate.merge(acc, partial_acc) if has_acc else partial_acc
                    has_acc = True
                if should_update:
                    previous_acc = acc if has_acc else copy.deepcopy(aggregate.start)
                    acc = aggregate.update(previous_acc, value)
                    has_acc = True
                if is_last:
                    outputs["_packed"].append(
                        _serialize_accumulator(acc) if has_acc else None
                    )
                    if self.is_final:
                        outputs["_result"].append(list(aggregate.result_rows(acc)))
                    has_acc = False
            for name in self.counts:
                outputs[name], carry[name] = _sum_by_group(
                    batch[name].to_numpy() * ~is_deferred, end_mask, carry[name]
                )
            last_rows = batch.filter(end_mask)
            columns = [
                outputs[name] if name in outputs else last_rows[name]
                for name in self.schema.names
            ]
            output_batch = pa.record_batch(columns, schema=self.schema)
            if self.is_final:
                yield output_batch
            else:
                yield output_batch.filter(output_batch["_packed"].is_valid())
                yield pa.record_batch(
                    batch.select(self.schema.names).filter(is_deferred).columns,
                    schema=self.schema,
                )

    def _entries(
        self, batch: pa.RecordBatch, update_mask: np.ndarray, end_mask: np.ndarray
    ) -> Iterator[tuple[bytes | None, bool, Any, bool]]:
        names = self.measure.inputs
        inputs = to_column_arrays(batch, names)
        values = (
            iter_row_tuples(inputs, names)
            if self.measure.takes_records
            else inputs[names[0]].tolist()
        )
        serialized = batch["_packed"].to_numpy(zero_copy_only=False)
        return zip(serialized.tolist(), update_mask.tolist(), values, end_mask.tolist())


def _sum_by_group(
    values: np.ndarray, end_mask: np.ndarray, carry: int
) -> tuple[np.ndarray, int]:
    """Return the sums of the groups ending in this batch, with ``carry`` added to the first, and the next carry."""
    totals = np.append(np.cumsum(values)[end_mask], values.sum())
    sums = np.diff(totals, prepend=-carry)
    return sums[:-1], sums[-1]


def _with_group_ends(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with a mask of group ends. Each batch's last row is buffered to compare it with the next batch."""
    buffered = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()
        )
        buffered = [combined.slice(len(combined) - 1)]
        yield combined.slice(0, len(combined) - 1), mark_group_starts(
            combined, group_cols
        )[1:]
    for row in buffered:
        yield row, np.array([True])


def _serialize_accumulator(accumulator: Any) -> bytes:
    """Try pickle, which is several times faster; fall back to cloudpickle for non-importable functions and classes."""
    try:
        return pickle.dumps(accumulator)
    except (pickle.PicklingError, AttributeError, TypeError):
        return cloudpickle.dumps(accumulator)
