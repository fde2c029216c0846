"""Session window changelogs: every session version that a stream emits, as additions and retractions."""

from bisect import bisect_left, bisect_right
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from emberline.functions.clocks import (
    FIRST_INSTANT,
    has_reached,
    add_duration,
    add_duration_clamped,
)
from emberline.model import SENSOR, Fields
from emberline.operators.changelog import IS_ADD
from emberline.operators.lateness import LatenessPolicy, WindowedResult
from emberline.operators.sessions import (
    RevisitPolicy,
    assign_sessions,
    get_affected_members,
    merge_sessions,
    get_open_members,
)
from emberline.operators.watermarks import WATERMARK, with_watermark
from emberline.operators.windows import END, START
from emberline.plans.fold import Fold, fold, iter_row_tuples
from emberline.plans.measures import (
    ExactSum,
    count,
    max_value,
    min_value,
    merge_partials,
)
from emberline.plans.state import NO_STATE, State

_SUM = ExactSum("_sum")
# A session version: its bounds, aggregates, sequence number of the row that created it, and pending-emission flag.
_VERSION_COLUMNS = (START, "_end", "cnt", *_SUM.parts, "_formed_by", "_pending")
_start_of, _end_of = itemgetter(0), itemgetter(1)


def build_session_mean_changelog(
    df: DataFrame,
    gap: int,
    lateness_policy: LatenessPolicy,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> WindowedResult:
    """Build a changelog of each session's count and mean, independent of micro-batch boundaries.

    Each accepted row creates a new session by merging with the unexpired sessions it overlaps or adjoins. The session
    is emitted with that row's sequence number once the watermark reaches its end or the input ends. If a later row
    merges with an emitted session, the session is retracted with the later row's sequence number.

    Only a row at or behind its watermark can merge with an emitted session. The final sessions are therefore computed
    by aggregation, and only those containing such a late row are replayed to recover their intermediate versions.
    """
    state_df = state["open"].recall()
    if state.closing and state_df is not None and df.isEmpty():
        return WindowedResult(
            _to_changelog(
                state_df.filter("_pending").withColumn(IS_ADD, lit(True)), fields
            ),
            df,
        )

    watermarked_df, watermark = with_watermark(
        df, lateness_policy.delay, fields=fields, state=state["clock"]
    )
    time = col(fields.time)
    session_keys = [*fields.keys, END]
    measures = {
        START: min_value(time),
        "_end": max_value(add_duration_clamped(time, gap)),
        "cnt": count(),
        **_SUM.measures(col(fields.value)),
        "_formed_by": max_value(fields.order),
        "_pending": max_value(lit(True)),
        "_met": max_value("_watermark"),
    }
    watermarked_df = watermarked_df.withColumn(
        "_watermark", coalesce(WATERMARK, lit(FIRST_INSTANT))
    )
    revisit_policy = RevisitPolicy(
        ~has_reached(watermark, add_duration(END, lateness_policy.lateness)),
        disturbs=col("_watermark") >= time,
    )
    members_df, late_df = assign_sessions(
        watermarked_df,
        state_df,
        gap,
        lateness_policy.lateness,
        measures,
        fields,
        state,
        each_row=True,
        revisit=revisit_policy,
    )

    sessions_df = merge_sessions(members_df, measures, fields)
    is_due = lit(state.closing) | has_reached(watermark, col(END))
    open_sessions_df = merge_partials(
        get_open_members(members_df, revisit_policy), session_keys, measures
    )
    state["open"].keep(
        open_sessions_df.withColumns({"_pending": ~is_due, "_met": lit(FIRST_INSTANT)})
    )
    additions_df = sessions_df.filter(is_due & col("_pending")).withColumn(
        IS_ADD, lit(True)
    )

    superseded_df = fold(
        get_affected_members(members_df, fields, state),
        session_keys,
        ["_formed_by"],
        _SessionVersionFold(),
    )
    changelog_df = _to_changelog(
        additions_df.unionByName(superseded_df, allowMissingColumns=True), fields
    )
    return WindowedResult(changelog_df, late_df.drop("_watermark"))


def _to_changelog(versions_df: DataFrame, fields: Fields) -> DataFrame:
    return versions_df.select(
        col("_formed_by").alias(fields.order),
        IS_ADD,
        *fields.keys,
        START,
        col("_end").alias(END),
        "cnt",
        (_SUM.value() / col("cnt")).alias(f"avg_{fields.value}"),
    )


class _SessionVersionFold(Fold):
    """Replays one session's rows in arrival order. The state is the list of partial sessions, sorted by time.

    No partial session expires before it is merged, so the state is independent of arrival order and a block can be
    summarized by the partial sessions built from its rows alone.
    """

    reads = (*_VERSION_COLUMNS, "_met")
    emits = (
        f"{START} BIGINT, _end BIGINT, cnt BIGINT, _sum_whole DOUBLE, _sum_high BIGINT, _sum_low BIGINT, "
        f"_formed_by BIGINT, {IS_ADD} BOOLEAN"
    )
    splittable = True

    def run(self, state, rows):
        sessions, changes = state or [], []
        for *incoming, watermark in iter_row_tuples(rows, self.reads):
            for *values, version_seq, is_pending in _absorb(sessions, incoming):
                if is_pending and _end_of(values) <= watermark:
                    changes.append((*values, version_seq, True))
                if not is_pending or _end_of(values) <= watermark:
                    changes.append((*values, incoming[-2], False))
        return sessions, list(zip(*changes))

    def summarize(self, rows):
        return self.advance(None, iter_row_tuples(rows, _VERSION_COLUMNS))

    def advance(self, state, summary):
        sessions = state or []
        for session in summary:
            _absorb(sessions, session)
        return sessions


def _absorb(sessions: list[tuple], incoming: tuple) -> list[tuple]:
    """Merge ``incoming`` with any overlapping or adjacent ``sessions`` in place, and return those it replaced."""
    overlap = slice(
        bisect_left(sessions, _start_of(incoming), key=_end_of),
        bisect_right(sessions, _end_of(incoming), key=_start_of),
    )
    replaced = sessions[overlap]
    starts, ends, *sums, version_seqs, pending_flags = zip(incoming, *replaced)
    sessions[overlap] = [
        (min(starts), max(ends), *map(sum, sums), max(version_seqs), max(pending_flags))
    ]
    return replaced
