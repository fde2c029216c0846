"""Extension points: running a user's own mappers, rules, reducers and aggregates.

The user's functions are plain Python, called inside Arrow batches. They must be deterministic, because a lost task is
run again. Each keyed kind has an optional way to combine stretches of rows; with it, heavy keys are split across
tasks, and without it a key is streamed through one task. A reducer or aggregate that built-in expressions can compute
too may say how, as its ``native`` form, and then no Python runs at all.
"""

import copy
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, stack, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from emberline.model import SENSOR, Fields
from emberline.operators.changelog import IS_ADD, to_changelog
from emberline.plans.fold import Fold, Rows, fold, iter_row_tuples
from emberline.plans.measures import (
    Measures,
    before,
    count,
    merge_partials,
    with_partials,
)
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State


class Mapper:
    """A one-to-one row mapper with set-up and tear-down. Each task works with its own copy.

    Subclasses set ``reads`` and ``emits`` and implement :meth:`map`, or :meth:`map_batch` to work on whole columns.
    """

    reads: Sequence[str]
    emits: str

    def open(self) -> None:
        """Called once, before the task's first row."""

    def map(self, row: dict[str, Any]) -> dict[str, Any]:
        """The output row for one input row, both by column name."""
        raise NotImplementedError

    def map_batch(self, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        """The output rows, in ``schema``, for a batch of input rows."""
        return pa.RecordBatch.from_pylist(
            [self.map(row) for row in batch.to_pylist()], schema
        )

    def close(self) -> None:
        """Called once after the task's last row, also if mapping failed."""


def map_rows(rows: DataFrame, mapper: Mapper) -> DataFrame:
    """Apply ``mapper`` to a table or a stream."""
    schema = to_arrow_schema(StructType.fromDDL(mapper.emits))

    def map_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper.open()
        try:
            for batch in batches:
                yield mapper.map_batch(batch, schema)
        finally:
            mapper.close()

    return rows.select(*mapper.reads).mapInArrow(map_task, mapper.emits)


class Rule(Fold):
    """A stateful rule: ``step(row, state)`` returns any number of output tuples and the key's new state.

    ``row`` is a named tuple of the ``reads`` columns, and ``state`` is ``None`` for a key's first row. A subclass can
    add :meth:`Fold.summarize` and :meth:`Fold.advance` to have heavy keys split.
    """

    def __init__(
        self,
        step: Callable[[Any, Any], tuple[Iterable[tuple], Any]],
        reads: Sequence[str],
        emits: str,
    ):
        self.step = step
        self.reads = tuple(reads)
        self.emits = emits
        self._record = namedtuple("Record", self.reads)

    def run(self, state, rows):
        output = []
        for row in map(self._record._make, iter_row_tuples(rows, self.reads)):
            emitted, state = self.step(row, state)
            output.extend(emitted)
        return state, list(zip(*output))


def apply_rule(
    rows: DataFrame, rule: Fold, *, fields: Fields = SENSOR, state: State = NO_STATE
) -> DataFrame:
    """Run ``rule`` over each key's rows in arrival order; the result has the keys and the rule's columns."""
    return fold(rows, fields.keys, fields.by_arrival, rule, state=state)


@dataclass(frozen=True)
class NativeForm:
    """The same logic as mergeable measures.

    ``measures(value)`` takes an aggregate's value, or a reducer's record as a struct. ``result(measure)`` takes a
    function that gives a merged measure by name. It returns an aggregate's value, an array of structs for a table
    aggregate, or a struct for a reducer.
    """

    measures: Callable[[Column], Measures]
    result: Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class Reducer:
    """``reduce(held, new)`` combines two records, named tuples of ``columns``, into a tuple of the same shape.

    Set ``regroupable`` if a stretch of records may be reduced on its own and then passed in as ``new``.
    """

    reduce: Callable[[Any, Any], tuple]
    columns: tuple[str, ...]
    regroupable: bool = False
    native: NativeForm | None = None


def rolling_reduce(
    rows: DataFrame,
    reducer: Reducer,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """The key's reduced record after each row. A key's first row passes unchanged."""
    if reducer.native:
        measures = reducer.native.measures(struct(*reducer.columns))
        traced = with_running_measures(
            rows, fields.keys, fields.by_arrival, measures, state=state
        )
        return traced.withColumn("_held", reducer.native.result(col)).select(
            fields.order, *fields.keys, "_held.*"
        )
    emits = rows.select(fields.order, *reducer.columns).schema.toNullable().toDDL()
    reduced = apply_rule(
        rows, _Reduction(reducer, fields.order, emits), fields=fields, state=state
    )
    return reduced.select(fields.order, *fields.keys, *reducer.columns)


@dataclass(frozen=True)
class Aggregate:
    """An aggregate of one value per row: a ``start`` accumulator, ``update(accumulator, value)`` and ``result``.

    ``result(accumulator)`` gives the value of the single column in ``emits``. ``merge(earlier, later)`` is optional;
    it must give exactly the accumulator that ``update`` would, or withdrawals stop matching their additions.
    Set ``any_order`` if the order of the values has no bearing on the result, which makes sessions much cheaper.
    """

    start: Any
    update: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    emits: str
    merge: Callable[[Any, Any], Any] | None = None
    native: NativeForm | None = None
    any_order: bool = False

    def native_rows(self, measure: Callable[[str], Column]) -> Column:
        """The result of the native form as an array of rows of ``emits``."""
        return array(struct(self.native.result(measure))).cast(
            ArrayType(StructType.fromDDL(self.emits))
        )

    def result_rows(self, accumulator: Any) -> Sequence[tuple]:
        """The result for ``accumulator`` as rows of ``emits``."""
        return ((self.result(accumulator),),)


class TableAggregate(Aggregate):
    """An aggregate whose ``result`` gives any number of rows, as tuples matching ``emits``."""

    def result_rows(self, accumulator: Any) -> Sequence[tuple]:
        return tuple(self.result(accumulator))

    def native_rows(self, measure: Callable[[str], Column]) -> Column:
        return self.native.result(measure).cast(
            ArrayType(StructType.fromDDL(self.emits))
        )


def aggregate_changelog(
    rows: DataFrame,
    aggregate: Aggregate,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """After each row, withdraw all of its key's result rows and add the new ones, even if they are the same."""
    if aggregate.native:
        measures = {**aggregate.native.measures(col(fields.value)), "_rows": count()}
        traced = with_running_measures(
            rows, fields.keys, fields.by_arrival, measures, state=state
        )
        old = when(col("_rows") > 1, aggregate.native_rows(before))
        changes = to_changelog(
            traced, old, aggregate.native_rows(col), "_result", fields
        )
        return changes.select(fields.order, IS_ADD, *fields.keys, inline("_result"))
    versions = apply_rule(
        rows, _ResultVersions(aggregate, fields), fields=fields, state=state
    )
    both = stack(
        lit(2),
        lit(True),
        "_added_by",
        "_is_added",
        lit(False),
        "_withdrawn_by",
        "_is_withdrawn",
    )
    changes = versions.select("*", both.alias(IS_ADD, fields.order, "_happens")).where(
        "_happens"
    )
    return changes.select(
        fields.order, IS_ADD, *fields.keys, *StructType.fromDDL(aggregate.emits).names
    )


def aggregate_by_key(
    rows: DataFrame, aggregate: Aggregate, *, fields: Fields = SENSOR
) -> DataFrame:
    """Each key's final result rows over a table. A native form is combined before the shuffle."""
    if aggregate.native:
        measures = aggregate.native.measures(col(fields.value))
        merged = merge_partials(
            with_partials(rows, measures), fields.keys, measures, fields.by_arrival
        )
        return merged.select(*fields.keys, inline(aggregate.native_rows(col)))
    return apply_rule(rows, _FinalResult(aggregate, fields), fields=fields)


class _Reduction(Fold):
    """The state is the reduced record, as a plain tuple."""

    def __init__(self, reducer: Reducer, order: str, emits: str):
        self.reducer, self.order = reducer, order
        self.reads = (order, *reducer.columns)
        self.emits = emits
        self.splittable = reducer.regroupable
        self._record = namedtuple("Record", reducer.columns)

    def run(self, state, rows):
        trace = list(self._trace(state, iter_row_tuples(rows, self.reducer.columns)))
        return tuple(trace[-1]), (rows[self.order], *zip(*trace))

    def summarize(self, rows):
        return reduce(self.advance, iter_row_tuples(rows, self.reducer.columns))

    def advance(self, state, summary):
        return tuple(next(self._trace(state, [summary])))

    def _trace(self, state: tuple | None, records: Iterable[tuple]) -> Iterator[tuple]:
        named = self._record._make
        combine = self.reducer.reduce
        held = None if state is None else named(state)
        for record in map(named, records):
            held = record if held is None else named(combine(held, record))
            yield held


class _Accumulation(Fold):
    """The state is the accumulator, wrapped in a tuple because ``None`` is a legal accumulator."""

    def __init__(self, aggregate: Aggregate, fields: Fields):
        self.aggregate, self.fields = aggregate, fields
        self.reads = (fields.order, fields.value)
        self.emits = aggregate.emits
        self.splittable = aggregate.merge is not None

    def summarize(self, rows):
        return self._absorb(None, rows)

    def advance(self, state, summary):
        return (
            summary if state is None else (self.aggregate.merge(state[0], summary[0]),)
        )

    def _accumulator(self, state: tuple | None) -> Any:
        return copy.deepcopy(self.aggregate.start) if state is None else state[0]

    def _absorb(self, state: tuple | None, rows: Rows) -> tuple:
        return (
            reduce(
                self.aggregate.update,
                rows[self.fields.value].tolist(),
                self._accumulator(state),
            ),
        )


class _FinalResult(_Accumulation):
    def run(self, state, rows):
        return self._absorb(state, rows), ()

    def close(self, state):
        return state, list(zip(*self.aggregate.result_rows(state[0])))


class _ResultVersions(_Accumulation):
    """Gives each version of the result once, with the arrivals that add and withdraw it if this stretch has them."""

    def __init__(self, aggregate: Aggregate, fields: Fields):
        super().__init__(aggregate, fields)
        lifetime = "_added_by BIGINT, _is_added BOOLEAN, _withdrawn_by BIGINT, _is_withdrawn BOOLEAN"
        self.emits = f"{lifetime}, {aggregate.emits}"

    def run(self, state, rows):
        update = self.aggregate.update
        result_rows = self.aggregate.result_rows
        accumulator = self._accumulator(state)
        versions = [() if state is None else result_rows(accumulator)]
        for value in rows[self.fields.value].tolist():
            accumulator = update(accumulator, value)
            versions.append(result_rows(accumulator))
        # Version n is added by row n - 1 and withdrawn by row n.
        numbers = np.repeat(np.arange(len(versions)), list(map(len, versions)))
        arrivals = rows[self.fields.order]
        added = arrivals.take(numbers - 1, mode="clip"), numbers > 0
        withdrawn = arrivals.take(numbers, mode="clip"), numbers < len(arrivals)
        return (accumulator,), (
            *added,
            *withdrawn,
            *zip(*chain.from_iterable(versions)),
        )
