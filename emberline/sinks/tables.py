"""Parquet tables that commit each batch exactly once.

A batch is staged in a hidden directory and then renamed to ``commit=<position>_<writer>_<number>``, so commits are
atomic and a retried batch is detected by its name. Like Spark checkpoints, this requires atomic renames.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring

from emberline.operators.changelog import IS_ADD
from emberline.operators.latest import last_by_key
from emberline.sinks.base import Batch, Sink
from emberline.sources.files import stream_parquet
from emberline.storage import SharedPath, draft_folder

_COMMIT = "commit"
_POSITION_DIGITS = 10
# Writer name prefix for a full-snapshot commit. Its batch number is the first commit position not in the snapshot.
_COMPACTION = "compaction-"


class _Commit(NamedTuple):
    """A commit directory of a table. ``place`` is its position in the commit sequence."""

    place: int
    batch: Batch

    @classmethod
    def parse(cls, folder_name: str) -> Self:
        position, _, batch_id = folder_name.removeprefix(f"{_COMMIT}=").partition("_")
        writer, _, batch_number = batch_id.rpartition("_")
        return cls(int(position), Batch(writer, int(batch_number)))

    @property
    def folder_name(self) -> str:
        return f"{_COMMIT}={self.place:0{_POSITION_DIGITS}}_{self.batch.writer}_{self.batch.number}"

    @property
    def is_compaction(self) -> bool:
        return self.batch.writer.startswith(_COMPACTION)


@dataclass(frozen=True)
class AppendTable(Sink):
    """An append-only table. ``max_file_rows`` optionally limits the number of rows per file.

    If ``order`` is set, files are range-partitioned by that column and their modification times follow the same order.
    Spark streams files by modification time, so a downstream job can safely split micro-batches between any two files.
    """

    path: str
    max_file_rows: int = 0
    order: str | None = None

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Commit ``df``, unless this batch is already committed. Only the first commit may be empty."""
        root = SharedPath(df.sparkSession, self.path)
        if root.names(
            f"{_COMMIT}={'?' * _POSITION_DIGITS}_{batch.writer}_{batch.number}"
        ):
            return
        with draft_folder(root) as staging:
            writer = (df.orderBy(self.order) if self.order else df).write.mode("append")
            writer.option("maxRecordsPerFile", self.max_file_rows).parquet(
                staging.location.path
            )
            last_commit = root.last_name(f"{_COMMIT}=*")
            if last_commit is not None and not staging.location.has_parquet_rows():
                staging.discard()
                return
            if self.order:
                staging.location.age_by_name("part-*")
            position = (
                0 if last_commit is None else _Commit.parse(last_commit).place + 1
            )
            staging.publish(root / _Commit(position, batch).folder_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        return spark.read.parquet(self.path).drop(_COMMIT)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table as a stream, so that one job can feed another."""
        SharedPath(spark, self.path).make_folder()
        return stream_parquet(spark, self.path, schema)


@dataclass(frozen=True)
class KeyedTable(Sink):
    """A merge-on-read table with one current row per key. A batch must have unique keys and writes only its own rows.

    The row from the latest batch is current. If a ``version`` column is set, the highest version is current instead,
    with ties going to the earliest commit. For changelog input, a retraction deletes its key.
    """

    path: str
    keys: Sequence[str]
    version: str | None = None

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Upsert ``df`` by key, unless this batch is already committed."""
        AppendTable(self.path).write(df, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current row for each key."""
        return self._current(spark, _get_active_commits(self._commits(spark))).drop(
            IS_ADD
        )

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact the current rows into one snapshot commit that later reads start from. A job may write concurrently.

        Nothing is deleted: the directories that new reads no longer need are returned for the caller to expire.
        """
        commits = self._commits(spark)
        active = _get_active_commits(commits)
        if len(active) > 1:
            self.write(
                self._current(spark, active),
                Batch(_COMPACTION + uuid.uuid4().hex, commits[-1].place + 1),
            )
            active = []
        return [self._folder(commit) for commit in commits if commit not in active]

    def _commits(self, spark: SparkSession) -> list[_Commit]:
        names = SharedPath(spark, self.path).names(f"{_COMMIT}=*")
        if not names:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return [_Commit.parse(name) for name in names]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder_name}"

    def _current(self, spark: SparkSession, commits: Sequence[_Commit]) -> DataFrame:
        base_path, *change_paths = map(self._folder, commits)
        df = spark.read.parquet(base_path)
        if change_paths:
            changes_df = (
                spark.read.schema(df.schema)
                .option("basePath", self.path)
                .parquet(*change_paths)
            )
            changes_df = changes_df.withColumn(
                _COMMIT, substring(_COMMIT, 1, _POSITION_DIGITS).cast("long")
            )
            df = self._apply(df, changes_df, len(change_paths)).select(df.columns)
        return df.filter(IS_ADD) if IS_ADD in df.columns else df

    def _apply(
        self, base_df: DataFrame, changes_df: DataFrame, commit_count: int
    ) -> DataFrame:
        """Merge ``changes_df`` into ``base_df``. Unversioned tables avoid shuffling the base if changes are small."""
        value_cols = [name for name in base_df.columns if name not in self.keys]
        if self.version is not None:
            combined_df = base_df.withColumn(_COMMIT, lit(-1)).unionByName(changes_df)
            return last_by_key(
                combined_df, self.keys, struct(self.version, -col(_COMMIT)), value_cols
            )
        latest_df = (
            changes_df.drop(_COMMIT)
            if commit_count == 1
            else last_by_key(changes_df, self.keys, _COMMIT, value_cols)
        )
        unchanged_df = base_df.join(
            latest_df,
            [base_df[key].eqNullSafe(latest_df[key]) for key in self.keys],
            "anti",
        )
        return unchanged_df.unionByName(latest_df)


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that make up the current table: the latest compaction, if any, and those it does not cover."""
    compactions = [commit for commit in commits if commit.is_compaction]
    cutoff = compactions[-1].batch.number if compactions else 0
    return compactions[-1:] + [
        commit
        for commit in commits
        if commit.place >= cutoff and not commit.is_compaction
    ]
