"""Operator state that persists between micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from emberline.storage import materialize, materialize_partitioned


class State:
    """A slot of operator state holding a table or a number. ``state["name"]`` returns a nested slot.

    This base class is the stateless batch implementation, with no previous or next micro-batch. Streaming jobs pass
    a :class:`emberline.streaming.state.CarriedState` instead.
    """

    # True at the end of the input, when all pending results must be flushed.
    closing = True

    def __getitem__(self, name: str) -> "State":
        return self

    def recall(self) -> DataFrame | None:
        """Return the table saved by the previous micro-batch, if any."""
        return None

    def keep(self, df: DataFrame) -> None:
        """Save ``df`` for the next micro-batch."""

    def recall_keys(
        self, df: DataFrame, keys: Sequence[str], include_where: Column | None = None
    ) -> DataFrame | None:
        """Return the keyed state entries for the keys in ``df``, plus those matching ``include_where``."""
        return None

    def keep_keys(self, entries: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``entries`` into keyed state. An entry whose values are all null deletes its key."""

    def recall_number(self) -> int | None:
        """Return the number saved by the previous micro-batch, if any."""
        return None

    def keep_number(self, number: int | None) -> None:
        """Save ``number`` for the next micro-batch."""

    def reuse(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it is computed only once for all downstream results."""
        return materialize(df)

    def reuse_apart(self, df: DataFrame, flags: Sequence[str]) -> DataFrame:
        """Like :meth:`reuse`, but partition by the boolean columns ``flags`` so filters on them prune partitions."""
        return materialize_partitioned(df, flags)

    def with_recalled(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the entire saved state table."""
        return union_with_state(df, self.recall())


def union_with_state(df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Union ``df`` with ``state_df``, if present, filling columns missing from either side with nulls."""
    return (
        df if state_df is None else df.unionByName(state_df, allowMissingColumns=True)
    )


NO_STATE = State()
