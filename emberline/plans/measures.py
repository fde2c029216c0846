"""Measures: mergeable aggregates whose partial results combine into a partial result of the same type.

A single row, a block and all previous micro-batches are each represented by one partial aggregate (a *partial*), and
merging is associative. A set of measures is a mapping from column name to measure.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from emberline.plans.leaders import leaders


def before(name: str) -> Column:
    """Return the running measure ``name`` as of the previous row, or null for a key's first row."""
    return col(_previous_column_name(name))


def _previous_column_name(name: str) -> str:
    return f"{name}_before"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _cumulative_frame(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True, eq=False)
class ScalarMeasure:
    """A measure whose partials are merged by a built-in Spark aggregate function."""

    partial: Column
    merge: Callable[[Column], Column]

    def aggregate(self, name: str, order: Sequence[str]) -> Column:
        """Return the aggregate expression that merges a group's partials in column ``name``."""
        return self.merge(col(name))


class RowCount(ScalarMeasure):
    """An unconditional row count, which can be computed without reading row values."""


class _LastValue(ScalarMeasure):
    def aggregate(self, name: str, order: Sequence[str]) -> Column:
        value = col(name)
        sort_key = col(order[0]) if len(order) == 1 else struct(*order)
        # The fallback applies only to seed rows, which have no sort key.
        return coalesce(
            max_by(value, when(value.isNotNull(), sort_key)),
            first(value, ignorenulls=True),
        )


@dataclass(frozen=True, eq=False)
class BoundedArrayMeasure(ABC):
    """A measure whose partial is an array of at most ``size`` values."""

    value: Column
    size: int

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("a list must be allowed at least one value")

    @property
    def partial(self) -> Column:
        """The one-element array for a single row."""
        return array(self.value)

    @abstractmethod
    def summarize(
        self,
        partials: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Merge the partials into one array per group."""

    @abstractmethod
    def scan(self, partials: DataFrame, name: str, window: WindowSpec) -> DataFrame:
        """Replace each array with the cumulative merge up to and including its row."""


class _LastN(BoundedArrayMeasure):
    def summarize(self, partials, name, group_cols, order):
        latest_df = leaders(
            partials, group_cols, [desc(column) for column in order], self.size, "_rank"
        )
        oldest_first = sort_array(collect_list(struct("_rank", name)), asc=False)
        return latest_df.groupBy(*group_cols).agg(
            self._tail(flatten(oldest_first[name])).alias(name)
        )

    def scan(self, partials, name, window):
        lagged = [
            coalesce(lag(name, offset).over(window), array())
            for offset in range(self.size - 1, 0, -1)
        ]
        return partials.withColumn(name, concat(*lagged, name)).withColumn(
            name, self._tail(col(name))
        )

    def _tail(self, values: Column) -> Column:
        return F.slice(
            values, greatest(F.size(values) - self.size + 1, lit(1)), self.size
        )


class _TopN(BoundedArrayMeasure):
    def summarize(self, partials, name, group_cols, order):
        top_df = leaders(
            partials, group_cols, [get(name, 0).desc()], self.size, "_rank"
        )
        descending = sort_array(flatten(collect_list(name)), asc=False)
        return top_df.groupBy(*group_cols).agg(
            F.slice(descending, 1, self.size).alias(name)
        )

    def scan(self, partials, name, window):
        # The k-th largest value of two descending arrays is the largest minimum over all pairs of prefixes of total
        # length k, so each rank is a running maximum over this row's array and the previous row's higher ranks.
        rank_cols = [f"_rank_{rank}" for rank in range(self.size)]
        for rank, column in enumerate(rank_cols):
            candidates = [get(name, rank)]
            for index in range(rank):
                current = get(name, index)
                previous = before(rank_cols[rank - index - 1])
                candidates.append(
                    when(
                        current.isNotNull() & previous.isNotNull(),
                        least(current, previous),
                    )
                )
            rank_max = F.max(reduce(greatest, candidates))
            partials = partials.withColumns(
                {
                    column: rank_max.over(_cumulative_frame(window)),
                    _previous_column_name(column): rank_max.over(
                        _cumulative_frame(window, -1)
                    ),
                }
            )
        return partials.withColumn(name, array_compact(array(*rank_cols))).drop(
            *rank_cols, *map(_previous_column_name, rank_cols)
        )


Measure = ScalarMeasure | BoundedArrayMeasure
Measures = Mapping[str, Measure]


def count(where: Column | None = None) -> ScalarMeasure:
    """Return a measure that counts all rows, or only those matching ``where``."""
    if where is None:
        return RowCount(lit(1).cast("long"), F.sum)
    return total(when(where, 1).otherwise(0).cast("long"))


def total(value: Column | str) -> ScalarMeasure:
    """Return a measure that sums the non-null values."""
    return ScalarMeasure(_to_column(value), F.sum)


@dataclass(frozen=True)
class ExactSum:
    """An order-independent sum of doubles, so that a retraction can reproduce the value exactly.

    Each value is split into an integer part and two 24-bit fixed-point fractions, which are summed separately without
    rounding. This holds while the integer parts total less than 2^53; beyond that, the last digit may vary.
    """

    name: str

    @property
    def parts(self) -> tuple[str, str, str]:
        """The names of the three component measures."""
        return f"{self.name}_whole", f"{self.name}_high", f"{self.name}_low"

    def measures(self, value: Column) -> Measures:
        """Return the three component measures for ``value``, which must be finite."""
        scaled = (value - rint(value)) * 2.0**24
        fractions = rint(scaled).cast("long"), rint(
            (scaled - rint(scaled)) * 2.0**24
        ).cast("long")
        return dict(zip(self.parts, map(total, (rint(value), *fractions))))

    def value(self, get_measure: Callable[[str], Column] = col) -> Column:
        """Reconstruct the sum, using ``get_measure`` to look up each merged component by name."""
        whole, high, low = map(get_measure, self.parts)
        return whole + (high + low * 2.0**-24) * 2.0**-24


def min_value(value: Column | str) -> ScalarMeasure:
    """Return a measure for the minimum non-null value."""
    return ScalarMeasure(_to_column(value), F.min)


def max_value(value: Column | str) -> ScalarMeasure:
    """Return a measure for the maximum non-null value."""
    return ScalarMeasure(_to_column(value), F.max)


def value_at_max(value: Column | str, measure_name: str) -> ScalarMeasure:
    """Return a measure for ``value`` in the row that maximizes the :func:`max_value` measure ``measure_name``."""
    return ScalarMeasure(
        _to_column(value), lambda partial: max_by(partial, measure_name)
    )


def last_value(value: Column | str) -> ScalarMeasure:
    """Return a measure for the last non-null value in sort order."""
    return _LastValue(
        _to_column(value), lambda partial: last(partial, ignorenulls=True)
    )


def last_n(value: Column | str, size: int) -> BoundedArrayMeasure:
    """Return a measure for the last ``size`` values, oldest first."""
    return _LastN(_to_column(value), size)


def top_n(value: Column | str, size: int) -> BoundedArrayMeasure:
    """Return a measure for the ``size`` largest values in descending order, including duplicates."""
    return _TopN(_to_column(value), size)


def are_scalar(measures: Measures) -> bool:
    """Return whether all ``measures`` can be merged by built-in Spark aggregate functions."""
    return all(isinstance(measure, ScalarMeasure) for measure in measures.values())


def with_partials(df: DataFrame, measures: Measures) -> DataFrame:
    """Add a column with each measure's single-row partial."""
    return df.withColumns({name: measure.partial for name, measure in measures.items()})


def merge_partials(
    partials: DataFrame,
    group_cols: Sequence[str],
    measures: Measures,
    order: Sequence[str] = (),
) -> DataFrame:
    """Merge partials into one row per group, reducing map-side. ``last_value`` and ``last_n`` require ``order``."""
    scalars, arrays = _split_by_kind(measures)
    merged_dfs = [
        measure.summarize(partials, name, group_cols, order)
        for name, measure in arrays.items()
    ]
    if scalars:
        aggregates = [
            measure.aggregate(name, order).alias(name)
            for name, measure in scalars.items()
        ]
        merged_dfs.append(partials.groupBy(*group_cols).agg(*aggregates))
    if len(merged_dfs) == 1:
        return merged_dfs[0]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        merged_dfs,
    )
    first_values = [first(name, ignorenulls=True).alias(name) for name in measures]
    if not group_cols:
        return union_df.agg(*first_values)
    # The inputs are already aggregated, so sort only after the shuffle. Leading with a hash speeds up the sort.
    return (
        union_df.repartition(*group_cols)
        .groupBy(xxhash64(*group_cols), *group_cols)
        .agg(*first_values)
        .select(*group_cols, *measures)
    )


def scan_partials(
    partials: DataFrame, window: WindowSpec, measures: Measures
) -> DataFrame:
    """Replace each partial with its running aggregate over ``window``, and add the columns read by :func:`before`."""
    scalars, arrays = _split_by_kind(measures)
    columns = {}
    for name, measure in scalars.items():
        merged = measure.merge(col(name))
        columns[name] = merged.over(_cumulative_frame(window))
        columns[_previous_column_name(name)] = merged.over(
            _cumulative_frame(window, -1)
        )
    running_df = partials.withColumns(columns)
    for name, measure in arrays.items():
        running_df = measure.scan(running_df, name, window).withColumn(
            _previous_column_name(name), lag(name).over(window)
        )
    return running_df


def _split_by_kind(
    measures: Measures,
) -> tuple[dict[str, ScalarMeasure], dict[str, BoundedArrayMeasure]]:
    scalars = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, ScalarMeasure)
    }
    return scalars, {
        name: measure for name, measure in measures.items() if name not in scalars
    }
