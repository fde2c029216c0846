"""Session windows and threshold runs over each key's readings."""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from emberline.functions.clocks import (
    FIRST_INSTANT,
    has_reached,
    add_duration,
    add_duration_clamped,
)
from emberline.model import HIGH_TEMPERATURE, SENSOR, Fields
from emberline.operators.changelog import IS_ADD
from emberline.operators.lateness import LatenessPolicy, WindowedResult
from emberline.operators.routing import split_by_condition
from emberline.operators.watermarks import WATERMARK, with_watermark
from emberline.operators.windowed_logic import (
    RowRuns,
    can_preaggregate,
    preaggregate_runs,
)
from emberline.operators.windows import END, START, Summary
from emberline.plans.blocks import BLOCK, BlockPartitioning, plan_blocks
from emberline.plans.fold import Fold, mark_group_starts, fold
from emberline.plans.measures import (
    Measures,
    are_scalar,
    before,
    count,
    max_value,
    last_value,
    min_value,
    merge_partials,
    with_partials,
)
from emberline.plans.ordering import require_non_null_order
from emberline.plans.running import scan_blocks
from emberline.plans.segments import (
    fill_from_earlier_blocks,
    any_in_segment,
    aggregate_segments,
)
from emberline.plans.state import NO_STATE, State

# Sessions carried over from earlier micro-batches sort before every row of the current batch.
_MIN_ARRIVAL_ORDER = FIRST_INSTANT
# Stored members are partitioned by these flags so that selective steps can avoid a full scan.
_FLAGS = ("_aside", "_merges", "_open", "_disturbed")


class RevisitPolicy(NamedTuple):
    """Selects the sessions whose members the caller will read again.

    ``stays_open`` is a predicate on the session end, used by :func:`get_open_members`; it must hold for a null end.
    ``disturbs`` is a predicate on new rows, used by :func:`get_affected_members`; it requires ``each_row``.
    """

    stays_open: Column | None = None
    disturbs: Column | None = None


def sessionize(
    df: DataFrame, gap: int, summary: Summary, *, fields: Fields = SENSOR
) -> DataFrame:
    """Group a table's rows into sessions of rows at most ``gap`` apart. A session ends ``gap`` after its last row."""
    time = col(fields.time)
    measures = {
        START: min_value(time),
        END: max_value(add_duration_clamped(time, gap)),
        **summary.measures,
    }
    starts_session = time > add_duration_clamped(before("_time"), gap)
    sessions = aggregate_segments(
        df,
        fields.keys,
        fields.by_time,
        {"_time": max_value(time)},
        starts_session,
        measures,
    )
    return sessions.select(*fields.keys, START, END, *summary.results)


def find_runs_above_threshold(
    readings: DataFrame, threshold: float = HIGH_TEMPERATURE, *, fields: Fields = SENSOR
) -> DataFrame:
    """Find consecutive values above ``threshold`` in event-time order. A run ``is_open`` if no reading follows it."""
    is_high = col(fields.value) > threshold
    starts_run = is_high & ~before("_high").eqNullSafe(True)
    first_order_col = f"first_{fields.order}"
    # Each segment holds one run plus the lower readings after it, which mark the run as closed.
    measures = {
        first_order_col: max_value(when(starts_run, col(fields.order))),
        START: min_value(when(is_high, col(fields.time))),
        END: max_value(when(is_high, col(fields.time))),
        "cnt": count(is_high),
        "peak": max_value(fields.value),
        "is_open": min_value(is_high),
    }
    runs = aggregate_segments(
        readings,
        fields.keys,
        fields.by_time,
        {"_high": last_value(is_high)},
        starts_run,
        measures,
    )
    return runs.filter(col("cnt") > 0).select(
        first_order_col, *fields.keys, START, END, "cnt", "peak", "is_open"
    )


def sessionize_with_watermark(
    df: DataFrame,
    gap: int,
    summary: Summary,
    policy: LatenessPolicy,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> WindowedResult:
    """Build sessions that late data can extend and merge until the watermark is ``lateness`` past their end.

    The results are a changelog keyed by the key columns and ``end_s``: a published session is retracted when it merges
    into one with a later end. Batch input produces only inserts, one per final session.
    """
    carried = state["open"].recall()
    if state.closing and carried is not None and df.isEmpty():
        unpublished = carried.filter("_changed").select(
            *fields.keys, START, END, *summary.results
        )
        return WindowedResult(unpublished.withColumn(IS_ADD, lit(True)), df)

    watermarked, current_watermark = with_watermark(
        df, policy.delay, fields=fields, state=state["clock"]
    )
    measures = {
        START: min_value(fields.time),
        "_published": max_value(lit(False)),
        "_changed": max_value(lit(True)),
        **summary.measures,
    }
    session_keys = [*fields.keys, END]
    stays_open = ~has_reached(current_watermark, add_duration(END, policy.lateness))
    revisit = RevisitPolicy(stays_open if are_scalar(measures) else None)
    if can_preaggregate(summary.measures):
        blocks = plan_blocks(df, fields.keys, fields.by_time)
        schema = watermarked.drop(WATERMARK).schema
        runs, partials = _preaggregate_members(
            watermarked, blocks, gap, policy.lateness, summary.measures, fields
        )
        new_members = with_partials(state.reuse(runs), measures).withColumns(
            {**partials, "_has_partials": lit(True)}
        )
        members, too_late = _assign_members(
            new_members, schema, carried, gap, measures, fields, state, each_row=True
        )
    else:
        members, too_late = assign_sessions(
            watermarked,
            carried,
            gap,
            policy.lateness,
            measures,
            fields,
            state,
            revisit=revisit,
        )
    if are_scalar(measures):
        merged = merge_sessions(members, measures, fields)
        open_sessions = merge_partials(
            get_open_members(members, revisit), session_keys, measures
        )
    else:
        merged = merge_partials(members, session_keys, measures)
        if not state.closing:
            # Avoid running user-defined logic over all rows twice: for the results and for the open sessions.
            merged = state.reuse(merged)
        open_sessions = merged.filter(stays_open)
    is_due = (
        lit(state.closing)
        | col("_published")
        | has_reached(current_watermark, col(END))
    )
    state["open"].keep(
        open_sessions.withColumns({"_published": is_due, "_changed": ~is_due})
    )

    inserts = merged.filter(is_due & col("_changed")).select(
        *fields.keys, START, END, *summary.results
    )
    superseded = members.filter(
        col("_aside") & col("_published") & (col("_place") != col(END))
    )
    retractions = superseded.select(
        *fields.keys, START, col("_place").alias(END), *summary.results
    )
    changelog = inserts.withColumn(IS_ADD, lit(True)).unionByName(
        retractions.withColumn(IS_ADD, lit(False))
    )
    return WindowedResult(changelog, too_late)


def assign_sessions(
    watermarked: DataFrame,
    carried: DataFrame | None,
    gap: int,
    lateness: int,
    measures: Measures,
    fields: Fields,
    state: State,
    each_row: bool = False,
    revisit: RevisitPolicy = RevisitPolicy(),
) -> tuple[DataFrame, DataFrame]:
    """Return partial aggregates of accepted rows and carried sessions, labelled by session end, and the too-late rows.

    A row whose own window has not expired on arrival is an *anchor* (``_founder``). Anchors are always accepted, and
    they alone determine session ends. Any other row is a *late row* (``_straggler``), accepted only if its window
    reaches the start of an unexpired session. Only that check depends on arrival order, so only late rows need a fold.

    ``watermarked`` must have a watermark column. Unless ``each_row`` is set, anchors with the same timestamp may be
    merged.
    """
    new_members = _build_members(watermarked, gap, lateness, fields)
    schema = watermarked.drop(WATERMARK).schema
    return _assign_members(
        new_members,
        schema,
        carried,
        gap,
        measures,
        fields,
        state,
        each_row or not are_scalar(measures),
        revisit,
    )


def merge_sessions(members: DataFrame, measures: Measures, fields: Fields) -> DataFrame:
    """Aggregate scalar ``measures`` into one row per session. Single-member sessions skip the shuffle."""
    session_keys = [*fields.keys, END]
    to_merge, singletons = split_by_condition(members, col("_merges"))
    return merge_partials(to_merge, session_keys, measures).unionByName(
        singletons.select(*session_keys, *measures)
    )


def get_open_members(members: DataFrame, revisit: RevisitPolicy) -> DataFrame:
    """Return the members of sessions that stay open."""
    return members.filter(col("_open") & revisit.stays_open)


def get_affected_members(members: DataFrame, fields: Fields, state: State) -> DataFrame:
    """Return the members of multi-member sessions that contain a row matching ``disturbs`` or an accepted late row.

    ``_disturbed`` is null only for sessions that have late rows or may span blocks. Each part of such a session has a
    member flagged ``_aside``, so those members are enough to resolve the nulls.
    """
    session_keys = [*fields.keys, END]
    affected = members.filter(col("_disturbed") & _all_not_null(session_keys))
    unresolved = members.filter(col("_disturbed").isNull())
    affected_keys = affected.filter("_aside").select(*session_keys).distinct()
    return affected.unionByName(
        state.reuse(unresolved.join(affected_keys, session_keys, "semi"))
    )


def _assign_members(
    new_members: DataFrame,
    schema: StructType,
    carried: DataFrame | None,
    gap: int,
    measures: Measures,
    fields: Fields,
    state: State,
    each_row: bool,
    revisit: RevisitPolicy = RevisitPolicy(),
) -> tuple[DataFrame, DataFrame]:
    """Implement :func:`assign_sessions` for ``new_members`` built from input rows with the given ``schema``."""
    members = _add_carried_sessions(new_members, carried, fields)
    members = _label_sessions(
        members, schema.names, measures, fields, state, each_row, revisit
    )
    anchors, late_rows = split_by_condition(members, col("_founder"))
    late_rows = late_rows.filter("_aside")
    unmatched = late_rows.filter(col(END).isNull()).select("_own.*")
    if late_rows.filter(col(END).isNotNull()).isEmpty():
        return anchors, unmatched
    accepted_late, rejected = split_by_condition(
        _resolve_late_rows(members, schema, gap, fields, state), col("_joins")
    )
    accepted_late = accepted_late.withColumns(
        {flag: lit(True) for flag in _FLAGS if flag in members.columns}
    )
    accepted = anchors.unionByName(
        with_partials(accepted_late, measures), allowMissingColumns=True
    )
    return accepted, rejected.select(schema.names).unionByName(unmatched)


def _build_members(
    watermarked: DataFrame, gap: int, lateness: int, fields: Fields
) -> DataFrame:
    """Convert new rows to members by adding a time position (``_place``) and, for anchors, a merge bound (``_reach``).

    An anchor is positioned at its window end, and its bound is the earliest session end it can still merge with. A
    late row is positioned at the expiry cutoff, since it can only join the first session that ends after the cutoff.
    """
    time = col(fields.time)
    expiry_cutoff = add_duration(WATERMARK, -lateness)
    is_anchor = ~has_reached(expiry_cutoff, add_duration(time, gap))
    return watermarked.withColumns(
        {
            "_founder": is_anchor,
            "_place": greatest(add_duration_clamped(time, gap), expiry_cutoff),
            "_reach": when(is_anchor, greatest(time, add_duration(expiry_cutoff, 1))),
        }
    ).drop(WATERMARK)


def _preaggregate_members(
    watermarked: DataFrame,
    blocks: BlockPartitioning,
    gap: int,
    lateness: int,
    measures: Measures,
    fields: Fields,
) -> tuple[DataFrame, dict[str, Column]]:
    """Like :func:`_build_members`, but merge anchors known to share a session and also return partial aggregates."""
    partitioned = blocks.distribute(
        blocks.assign(require_non_null_order(watermarked, fields.by_arrival))
    )
    ordered = _build_members(partitioned, gap, lateness, fields).sortWithinPartitions(
        *blocks.group, "_founder", *fields.by_time
    )
    return preaggregate_runs(
        ordered.drop(BLOCK), measures, partial(_find_linked_anchor_runs, fields)
    )


def _find_linked_anchor_runs(fields: Fields, members: pa.RecordBatch) -> RowRuns:
    """Find runs of anchors that each overlap the previous one. A late row is its own run and is not aggregated yet.

    The first anchor of a run is also its earliest arrival, so it alone determines which late rows the run accepts.
    """
    is_anchor, arrival = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("_founder", fields.order)
    )
    positions, merge_bounds = (
        members[name].fill_null(0).to_numpy() for name in ("_place", "_reach")
    )
    is_time_null = members[fields.time].is_null().to_numpy(zero_copy_only=False)
    starts_chain = mark_group_starts(members, [*fields.keys, "_founder"]) | ~is_anchor
    starts_chain[1:] |= (merge_bounds[1:] > positions[:-1]) | is_time_null[:-1]
    # Offset each chain's ranks below all earlier ones so that a single running minimum resets at every chain.
    rank = arrival.argsort(kind="stable").argsort() - np.cumsum(starts_chain) * len(
        members
    )
    starts = np.flatnonzero(rank == np.minimum.accumulate(rank))
    ends = np.append(starts[1:], len(members))
    columns = dict(zip(members.schema.names, members.take(starts).columns))
    columns["_place"] = members["_place"].take(ends - 1)
    columns["_reach"] = pc.if_else(
        columns["_reach"].is_valid(), np.minimum.reduceat(merge_bounds, starts), None
    )
    return (
        pa.RecordBatch.from_pydict(columns),
        starts,
        (ends - starts) * is_anchor[starts],
    )


def _add_carried_sessions(
    members: DataFrame, carried: DataFrame | None, fields: Fields
) -> DataFrame:
    """Add the sessions carried over from earlier micro-batches as anchors."""
    if carried is None:
        return members
    carried_anchors = carried.withColumnRenamed(END, "_place").withColumns(
        {
            "_has_partials": lit(True),
            "_founder": lit(True),
            "_reach": col(START),
            fields.time: col(START),
            fields.order: lit(_MIN_ARRIVAL_ORDER),
        }
    )
    return members.unionByName(carried_anchors, allowMissingColumns=True)


def _label_sessions(
    members: DataFrame,
    columns: Sequence[str],
    measures: Measures,
    fields: Fields,
    state: State,
    each_row: bool,
    revisit: RevisitPolicy,
) -> DataFrame:
    """Add each member's session end in reverse time order. An anchor ends a session if no later anchor merges with it.

    Late rows and carried sessions are never merged with other members, and retain ``columns`` in ``_own``. Partial
    aggregates are added to new rows as late as possible to keep them narrow while they are shuffled, sorted and stored.
    """
    members = members.withColumn("_backwards", bitwise_not("_place"))
    blocks = plan_blocks(members, fields.keys, ["_backwards", "_founder", fields.order])
    scanned = scan_blocks(
        blocks.assign(members), blocks, {"_reach": min_value("_reach")}
    )
    labelled = _with_block_labels(scanned, blocks, fields, revisit.disturbs)
    if not are_scalar(measures):
        labelled = labelled.drop("_merges")
    if each_row:
        store_separately = col("_may_start") | _is_carried(fields)
        labelled = labelled.withColumn(
            "_aside", store_separately.eqNullSafe(True)
        ).drop("_resumed")
    else:
        labelled = _merge_anchors_by_timestamp(
            _fill_missing_partials(labelled, columns, measures, fields),
            blocks,
            measures,
            fields,
        )
    if revisit.stays_open is not None:
        labelled = labelled.withColumn("_open", revisit.stays_open)
    flags = [flag for flag in _FLAGS if flag in labelled.columns]
    filled = fill_from_earlier_blocks(
        labelled, blocks, END, F.min, state, flags=flags, labels_in="_aside"
    )
    return (
        _fill_missing_partials(filled, columns, measures, fields)
        if each_row
        else filled
    )


def _merge_anchors_by_timestamp(
    labelled: DataFrame, blocks: BlockPartitioning, measures: Measures, fields: Fields
) -> DataFrame:
    """Merge new anchors that share a timestamp, and flag ``_contested`` and ``_resumed`` sessions as ``_aside``.

    All members of those sessions are flagged, because a floating-point sum depends on the order its terms are read in.
    """
    # Each of the three flags implies the next, so encode them as a single level to keep the aggregated rows narrow.
    store_separately = col("_may_start").isNotNull() | col("_resumed")
    level = (
        when(col("_may_start"), 3)
        .when(store_separately, 2)
        .when(col("_merges"), 1)
        .otherwise(0)
    )
    group_keys = [*blocks.group, END, "_founder", "_place", fields.time, "_own"]
    timestamp_measures = {
        **measures,
        fields.order: min_value(fields.order),
        "_level": max_value("_level"),
    }
    merged = merge_partials(
        labelled.withColumn("_level", level), group_keys, timestamp_measures
    )
    flags = {
        "_may_start": col("_level") >= 3,
        "_aside": col("_level") >= 2,
        "_merges": col("_level") >= 1,
    }
    return merged.withColumns(flags).drop("_level")


def _with_block_labels(
    scanned: DataFrame,
    blocks: BlockPartitioning,
    fields: Fields,
    affects_session: Column | None,
) -> DataFrame:
    """Add the session labels that can be derived within a member's block. ``_reach`` must be a running minimum.

    A session is ``_contested`` if it has a late row or may span blocks. For its members, ``_may_start`` is true at
    least for the late rows and the earliest-arriving anchor; for other sessions it is null.
    ``_merges`` is true unless the member is known to be alone in its session. ``_resumed`` marks sessions that include
    a carried session.
    """
    ends_session = col("_founder") & ~(before("_reach") <= col("_place")).eqNullSafe(
        True
    )
    row_flags = {
        "_ends_session": ends_session,
        "_straggler": ~col("_founder"),
        "_carried": _is_carried(fields),
    }
    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_split = blocks.is_heavy if blocks.split else lit(False)
    labels = {
        END: F.min(when(col("_ends_session"), col("_place"))).over(running_window),
        "_contested": coalesce(
            any_in_segment("_straggler", "_ends_session", blocks.window), is_split
        ),
        "_may_start": col("_straggler") | ~_follows_anchor(blocks.window, fields),
        "_merges": ~col("_ends_session")
        | coalesce(~lead("_ends_session").over(blocks.window), is_split),
        "_resumed": any_in_segment("_carried", "_ends_session", blocks.window),
    }
    final_labels = {"_may_start": when(col("_contested"), col("_may_start"))}
    if affects_session is not None:
        row_flags["_disturbs"] = col("_founder") & affects_session
        labels["_disturbed"] = any_in_segment(
            "_disturbs", "_ends_session", blocks.window
        )
        final_labels["_disturbed"] = when(
            col("_disturbed") & col("_merges"), True
        ).when(~col("_contested"), False)
    labelled = (
        scanned.withColumns(row_flags).withColumns(labels).withColumns(final_labels)
    )
    return labelled.drop(
        *row_flags, "_contested", "_backwards", "_reach", before("_reach")
    )


def _follows_anchor(reverse_window: WindowSpec, fields: Fields) -> Column:
    """Check whether an adjacent member is an anchor of the same session that arrived earlier and starts no later.

    ``_reach`` must be a running minimum.
    """
    anchor_time = when(col("_founder"), col(fields.time))

    def is_prior_anchor(offset_fn: Callable[[Column | str], Column]) -> Column:
        time, arrival = (
            offset_fn(column).over(reverse_window)
            for column in (anchor_time, fields.order)
        )
        return (time <= col(fields.time)) & (arrival < col(fields.order))

    overlaps_next = col("_reach") <= lead("_place").over(reverse_window)
    return (
        (overlaps_next & is_prior_anchor(lead))
        | (~col("_ends_session") & is_prior_anchor(lag))
    ).eqNullSafe(True)


def _is_carried(fields: Fields) -> Column:
    return col(fields.order) == _MIN_ARRIVAL_ORDER


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def _fill_missing_partials(
    members: DataFrame, columns: Sequence[str], measures: Measures, fields: Fields
) -> DataFrame:
    """Add the ``_own`` struct, and compute partial aggregates for members that have none yet."""
    partials = {name: measure.partial for name, measure in measures.items()}
    if "_has_partials" in members.columns:
        partials = {
            name: when(col("_has_partials"), col(name)).otherwise(expr)
            for name, expr in partials.items()
        }
    is_late_or_carried = ~col("_founder") | _is_carried(fields)
    return members.withColumns(
        {"_own": when(is_late_or_carried, struct(*columns)), **partials}
    )


def _resolve_late_rows(
    members: DataFrame, schema: StructType, gap: int, fields: Fields, state: State
) -> DataFrame:
    """Return the late rows that have an unexpired candidate session, with ``_joins`` marking the accepted ones.

    Acceptance depends only on the session start, so anchors that cannot have changed it are filtered out.
    """
    session_keys = [*fields.keys, END]
    passthrough_schema = StructType(
        [field for field in schema if field.name not in fields.keys]
    ).toNullable()
    is_complete = when(
        col("_founder"), _all_not_null([*session_keys, fields.time])
    ).otherwise(col(END).isNotNull())
    payload_cols = [
        col("_own")[name].alias(name)
        for name in passthrough_schema.names
        if name not in fields.by_time
    ]
    candidates = members.filter(col("_aside") & col("_may_start") & is_complete)
    fold_input = candidates.select(
        *session_keys, *fields.by_time, "_founder", *payload_cols
    )
    tracker = SessionStartTracker(
        gap, fields.time, passthrough_schema.names, passthrough_schema.toDDL()
    )
    return state.reuse(fold(fold_input, session_keys, fields.by_arrival, tracker))


class SessionStartTracker(Fold):
    """Tracks a session's start in arrival order, accepting late rows whose window ends at or after that start."""

    splittable = True

    def __init__(
        self, gap: int, time: str, passthrough_cols: Sequence[str], passthrough_ddl: str
    ):
        self.gap = gap
        self.time = time
        self.passed_on = passthrough_cols
        self.reads = (*passthrough_cols, "_founder")
        self.emits = f"{passthrough_ddl}, _joins BOOLEAN"

    def run(self, start, rows):
        accepted = []
        for time, is_anchor in self._arrivals(rows):
            accepted.append(
                is_anchor or (start is not None and time + self.gap >= start)
            )
            if accepted[-1] and (start is None or time < start):
                start = time
        is_late = ~rows["_founder"]
        return start, [
            *(rows[name][is_late] for name in self.passed_on),
            np.array(accepted)[is_late],
        ]

    def summarize(self, rows):
        """Return the block's resulting session start for each time, if accepted, and the minimum over its anchors."""
        start_by_time, anchor_start = {}, None
        for time, is_anchor in reversed(self._arrivals(rows)):
            start_by_time[time] = min(
                start_by_time.get(earlier, time)
                for earlier in range(time - self.gap, time)
            )
            if is_anchor and (
                anchor_start is None or start_by_time[time] < anchor_start
            ):
                anchor_start = start_by_time[time]
        return start_by_time, anchor_start

    def advance(self, start, summary):
        start_by_time, anchor_start = summary
        starts = [] if anchor_start is None else [anchor_start]
        if start is not None:
            starts += [
                start,
                *(
                    min_start
                    for time, min_start in start_by_time.items()
                    if time + self.gap >= start
                ),
            ]
        return min(starts, default=None)

    def _arrivals(self, rows) -> Sequence[tuple[int, bool]]:
        return list(zip(rows[self.time].tolist(), rows["_founder"].tolist()))
