"""User-defined stateful processing per key, with timers on event time or a monotonic clock.

A timer fires once the watermark reaches its timestamp: before the key's next row or, if there is none, at the end of
the table or micro-batch. A key's callbacks run in the same order either way, so batch boundaries do not affect results.
"""

from bisect import bisect_left
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.functions.clocks import LAST_INSTANT
from emberline.model import SENSOR, Fields
from emberline.operators.watermarks import WATERMARK, track_max_time, with_watermark
from emberline.plans.fold import Fold, Rows, fold, iter_row_tuples
from emberline.plans.state import NO_STATE, State


class KeyContext:
    """Holds one key's rule-defined ``state`` (initially ``None``) and its pending timers."""

    def __init__(self, state: Any = None, timers: Sequence[int] = ()):
        self.state, self.timers = state, list(timers)

    @property
    def is_empty(self) -> bool:
        """Whether the key has no state and no pending timers."""
        return self.state is None and not self.timers

    def set_timer(self, timestamp: int) -> None:
        """Register a timer at ``timestamp``. A key has at most one timer per timestamp."""
        self.cancel_timer(timestamp)
        self.timers.insert(bisect_left(self.timers, timestamp), timestamp)

    def cancel_timer(self, timestamp: int) -> None:
        """Remove the timer at ``timestamp``, if there is one."""
        index = bisect_left(self.timers, timestamp)
        if self.timers[index : index + 1] == [timestamp]:
            del self.timers[index]


class TimedRule:
    """Base class for row and timer callbacks. Subclasses set ``reads`` and ``emits``, and must be deterministic.

    ``reads`` may include the keys and ``watermark``. Both callbacks return zero or more tuples matching ``emits``.

    Set ``forgets_within`` to N if at least one of any N consecutive rows of a key sees an empty context. A block then
    has at most N possible final states, which lets hot keys be split. Otherwise each key is processed by a single task.
    """

    reads: Sequence[str]
    emits: str
    forgets_within: int | None = None

    def on_row(self, row: Any, context: KeyContext) -> Iterable[tuple]:
        """Called with each of a key's rows in arrival order, as a named tuple of the ``reads`` columns."""
        raise NotImplementedError

    def on_timer(self, timestamp: int, context: KeyContext) -> Iterable[tuple]:
        """Called for each due timer, earliest first. It may set further timers."""
        raise NotImplementedError

    def on_many_rows(self, rows: Rows) -> tuple[int, Iterable[tuple]]:
        """Optional vectorized fast path, called when the context is empty.

        Return the number of leading rows processed and the output of those rows and their timers. The context must be
        empty again after those rows.
        """
        return 0, ()


def apply_timed_rule(
    rows: DataFrame,
    rule: TimedRule,
    delay: int = 0,
    *,
    fields: Fields = SENSOR,
    state: State = NO_STATE,
) -> DataFrame:
    """Run ``rule`` per key with a watermark ``delay`` behind the maximum event time; return the keys and its output."""
    watermarked, current_watermark = with_watermark(
        rows, delay, fields=fields, state=state["clock"]
    )
    return fold(
        watermarked,
        fields.keys,
        fields.by_arrival,
        _TimedFold(rule, current_watermark),
        state=state["keys"],
    )


def apply_clocked_rule(
    rows: DataFrame, rule: TimedRule, *, fields: Fields, state: State = NO_STATE
) -> DataFrame:
    """Run ``rule`` per key, ordered by a monotonic clock such as arrival time. Each row's watermark is its own time."""
    timed_fold = _TimedFold(rule, track_max_time(rows, fields.time, state["clock"]))
    return fold(
        rows.withColumn(WATERMARK, col(fields.time)),
        fields.keys,
        fields.by_time,
        timed_fold,
        state=state["keys"],
    )


def _slice_rows(rows: Rows, start: int, end: int | None = None) -> Rows:
    return {name: column[start:end] for name, column in rows.items()}


class _TimedFold(Fold):
    """Adapts a :class:`TimedRule` to a fold whose state is the ``(state, timers)`` pair of a key's context."""

    def __init__(self, rule: TimedRule, current_watermark: int | None):
        self.rule, self.reached = rule, current_watermark
        self.reads = (*rule.reads, WATERMARK)
        self.emits = rule.emits
        self.splittable = rule.forgets_within is not None
        self._record = namedtuple("Record", rule.reads)

    def run(self, state, rows):
        context, output = KeyContext(*state or ()), []
        offset = self._call_each(
            context,
            _slice_rows(rows, 0, self.rule.forgets_within),
            output,
            until_empty=True,
        )
        if context.is_empty and offset < len(rows[WATERMARK]):
            num_processed, emitted = self.rule.on_many_rows(_slice_rows(rows, offset))
            output.extend(emitted)
            offset += num_processed
        self._call_each(context, _slice_rows(rows, offset), output)
        return (context.state, context.timers), list(zip(*output))

    def close(self, state):
        context = KeyContext(*state)
        output = list(self._fire(context, self.reached))
        return None if context.is_empty else (context.state, context.timers), list(
            zip(*output)
        )

    def clock(self):
        return self.reached

    def wakes_at(self, state):
        return next(
            (timestamp for timestamp in state[1] if timestamp <= LAST_INSTANT), None
        )

    def summarize(self, rows):
        """Return the block's leading rows and, for each, the block's final state if that row sees an empty context."""
        head = _slice_rows(rows, 0, self.rule.forgets_within)
        return head, [
            self.run(None, _slice_rows(rows, offset))[0]
            for offset in range(len(head[WATERMARK]))
        ]

    def advance(self, state, summary):
        head, final_states = summary
        context = KeyContext(*state or ())
        offset = self._call_each(context, head, [], until_empty=True)
        if offset == self.rule.forgets_within:
            raise ValueError(
                f"the rule kept its context for more than the {offset} rows of its forgets_within"
            )
        return (
            final_states[offset]
            if offset < len(final_states)
            else (context.state, context.timers)
        )

    def _call_each(
        self,
        context: KeyContext,
        rows: Rows,
        output: list[tuple],
        until_empty: bool = False,
    ) -> int:
        """For each row, fire due timers and then call ``on_row``. Return the number of rows processed."""
        for index, (*values, watermark) in enumerate(iter_row_tuples(rows, self.reads)):
            output.extend(self._fire(context, watermark))
            if until_empty and context.is_empty:
                return index
            output.extend(self.rule.on_row(self._record(*values), context))
        return len(rows[WATERMARK])

    def _fire(self, context: KeyContext, watermark: int | None) -> Iterator[tuple]:
        while (
            watermark is not None and context.timers and context.timers[0] <= watermark
        ):
            yield from self.rule.on_timer(context.timers.pop(0), context)
