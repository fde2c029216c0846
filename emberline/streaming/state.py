"""Persist operator state between micro-batches as Parquet tables in the job's checkpoint.

Spark's state store assigns each key to one task, so it cannot split a hot key or order rows across keys. State stored
as a DataFrame can be used in any query plan. Batch *n* reads the snapshot of batch *n - 1* and publishes its own before
Spark commits the batch, so a retried batch starts from the same state.

Snapshots of keyed tables (one entry per key) are incremental: each stores only the keys updated by its batch.
"""

import json
import operator
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, regexp_extract
from pyspark.sql.types import StructType

from emberline.background import BackgroundTasks
from emberline.plans.state import State
from emberline.storage import (
    ManagedFolder,
    SharedPath,
    draft_folder,
    materialize,
    materialize_partitioned,
    working_folder,
)

_MANIFEST = "manifest.json"
# The latest snapshot may belong to an uncommitted batch, so the previous one must be retained too.
_RETAINED_SNAPSHOTS = 2
# Compact into a full snapshot after this many batches so that earlier snapshots can be deleted.
_MAX_CHAIN = 100


@dataclass
class _Snapshot:
    """The state after one batch: a Parquet directory per table, plus a manifest of schemas and scalar values.

    ``chain`` lists the batch IDs of the snapshots that make up the keyed tables, ending with this one.
    """

    folder: SharedPath
    schemas: dict[str, dict] = field(default_factory=dict)
    numbers: dict[str, int | None] = field(default_factory=dict)
    chain: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, folder: SharedPath) -> "_Snapshot":
        if not folder.exists():
            raise FileNotFoundError(
                f"the checkpoint lacks the state that the job must resume from: {folder.path}"
            )
        return cls(folder, **json.loads((folder / _MANIFEST).read_text()))

    def save_manifest(self) -> None:
        manifest = {
            "schemas": self.schemas,
            "numbers": self.numbers,
            "chain": self.chain,
        }
        (self.folder / _MANIFEST).write_text(json.dumps(manifest))

    def read(self, slot: str, whole_chain: bool = False) -> DataFrame:
        ancestors = (
            [self.folder.parent / f"after-{batch_id}" for batch_id in self.chain[:-1]]
            if whole_chain
            else []
        )
        paths = [(folder / slot).path for folder in (*ancestors, self.folder)]
        return self.folder.spark.read.schema(
            StructType.fromJson(self.schemas[slot])
        ).parquet(*paths)


@dataclass(frozen=True)
class CarriedState(State):
    """Snapshot-backed state for one micro-batch. In every batch, operators must save all state they still need."""

    number: int
    previous: _Snapshot
    following: _Snapshot
    intermediates: SharedPath
    background: BackgroundTasks
    closing: bool = False
    slot: str = "state"

    def __getitem__(self, name: str) -> "CarriedState":
        return replace(self, slot=f"{self.slot}-{name}")

    def recall(self) -> DataFrame | None:
        return (
            self.previous.read(self.slot)
            if self.slot in self.previous.schemas
            else None
        )

    def keep(self, rows: DataFrame) -> None:
        if self.slot in self.following.schemas:
            raise ValueError(
                "two operators share one state slot; give each its own, as in state['name']"
            )
        if not self.closing:
            self.following.schemas[self.slot] = rows.schema.jsonValue()
            self.background.start(
                rows.write.parquet, (self.following.folder / self.slot).path
            )

    def recall_keys(
        self, rows: DataFrame, keys: Sequence[str], include_if: Column | None = None
    ) -> DataFrame | None:
        if not keys or self.slot not in self.previous.schemas:
            return self.recall()
        versions_df, keys_df = self._versions(), rows.select(*keys)
        if include_if is not None:
            keys_df = keys_df.union(versions_df.filter(include_if).select(*keys))
        # Materialize the keys for size statistics. If small, they are broadcast, so inactive entries are not shuffled.
        keys_df = self.reuse(keys_df.distinct())
        matched_df = versions_df.join(
            keys_df, [versions_df[key].eqNullSafe(keys_df[key]) for key in keys], "semi"
        )
        return _current(matched_df, keys, is_unique=len(self.previous.chain) <= 1)

    def keep_keys(self, entries_df: DataFrame, keys: Sequence[str]) -> None:
        if keys:
            base_chain = (
                self.previous.chain if len(self.previous.chain) < _MAX_CHAIN else []
            )
            self.following.chain = [*base_chain, self.number]
            if not base_chain and self.slot in self.previous.schemas:
                entries_df = _current(
                    entries_df.unionByName(self._versions(), allowMissingColumns=True),
                    keys,
                )
        self.keep(entries_df)

    def recall_number(self) -> int | None:
        return self.previous.numbers.get(self.slot)

    def keep_number(self, value: int | None) -> None:
        self.following.numbers[self.slot] = value

    def reuse(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self.intermediates / uuid.uuid4().hex)

    def reuse_apart(self, rows: DataFrame, flags: Sequence[str]) -> DataFrame:
        return materialize_partitioned(
            rows, flags, self.intermediates / uuid.uuid4().hex
        )

    def _versions(self) -> DataFrame:
        return self.previous.read(self.slot, whole_chain=True).withColumn(
            "_file", col("_metadata.file_path")
        )


def _current(
    versions_df: DataFrame, keys: Sequence[str], is_unique: bool = False
) -> DataFrame:
    """Return the latest entry per key, dropping tombstones (all values null). A null ``_file`` ranks as latest."""
    value_cols = [name for name in versions_df.columns if name not in (*keys, "_file")]
    if not is_unique:
        batch_id = coalesce(
            regexp_extract("_file", r"after-(\d+)/[^/]+/[^/]+$", 1).cast("long"),
            lit(2**62),
        )
        versions_df = versions_df.groupBy(*keys).agg(
            *(max_by(name, batch_id).alias(name) for name in value_cols)
        )
    return versions_df.drop("_file").filter(
        ~reduce(operator.and_, (col(name).isNull() for name in value_cols))
    )


class SnapshotStore:
    """Manage a checkpoint's snapshots. Those written by the current run are deleted once no longer needed."""

    def __init__(self, checkpoint: str):
        self._path = f"{checkpoint}/carried"
        self._written: deque[tuple[int, ManagedFolder]] = deque()

    @contextmanager
    def for_batch(self, spark: SparkSession, batch_id: int) -> Iterator[CarriedState]:
        """Yield the state for ``batch_id`` and publish its snapshot if the block succeeds."""
        root = SharedPath(spark, self._path)
        if (root / "closed").exists():
            raise RuntimeError(
                "this job has been finished and takes no more input; start it with a new checkpoint"
            )
        with draft_folder(root) as staging_dir:
            next_snapshot = _Snapshot(staging_dir.location)
            with _open_state(root, batch_id, next_snapshot, closing=False) as state:
                yield state
            next_snapshot.save_manifest()
            if (root / f"after-{batch_id}").exists():
                staging_dir.discard()
            else:
                staging_dir.publish(root / f"after-{batch_id}")
                self._written.append((batch_id, staging_dir))
        while self._written and self._written[0][0] < min(
            state.previous.chain, default=batch_id - 1
        ):
            self._written.popleft()[1].discard()

    @contextmanager
    def for_closing(self, spark: SparkSession) -> Iterator[tuple[int, CarriedState]]:
        """Mark the checkpoint as closed and yield the ID and state of the final, empty batch."""
        root = SharedPath(spark, self._path)
        (root / "closed").make_folder()
        batch_id = 1 + max(_list_batch_ids(root), default=-1)
        with _open_state(root, batch_id, _Snapshot(root), closing=True) as state:
            yield batch_id, state

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the paths of snapshots from earlier runs that are no longer needed, even to retry a batch."""
        root = SharedPath(spark, self._path)
        batch_ids = _list_batch_ids(root)
        required_ids = {
            chain_id
            for batch_id in batch_ids[-_RETAINED_SNAPSHOTS:]
            for chain_id in _Snapshot.load(root / f"after-{batch_id}").chain
        }
        return [
            (root / f"after-{batch_id}").path
            for batch_id in batch_ids[:-_RETAINED_SNAPSHOTS]
            if batch_id not in required_ids
        ]


def _list_batch_ids(root: SharedPath) -> list[int]:
    return sorted(int(name.removeprefix("after-")) for name in root.names("after-*"))


@contextmanager
def _open_state(
    root: SharedPath, batch_id: int, next_snapshot: _Snapshot, closing: bool
) -> Iterator[CarriedState]:
    """Yield a batch's state. On exit, wait for pending state writes and delete the intermediate tables."""
    previous_snapshot = (
        _Snapshot.load(root / f"after-{batch_id - 1}") if batch_id else _Snapshot(root)
    )
    with working_folder(root) as temp_dir, BackgroundTasks(
        root.spark
    ) as background_tasks:
        yield CarriedState(
            batch_id,
            previous_snapshot,
            next_snapshot,
            temp_dir,
            background_tasks,
            closing,
        )
