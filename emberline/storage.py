"""Utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from emberline.session import default_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"


class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path or "/")

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def has_parquet_rows(self) -> bool:
        """Return whether a single write's Parquet output in this directory has any rows. Reads at most one footer."""
        files = self._matches("part-*")
        if len(files) != 1:
            return len(files) > 1
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            not reader.readFooter(self.spark._jsc.hadoopConfiguration(), files[0])
            .getBlocks()
            .isEmpty()
        )

    def age_by_name(self, pattern: str) -> None:
        """Reassign the matching files' modification times so that they strictly increase in file name order."""
        matches = list(self._matches(pattern))
        new_mtime = 0
        for status, mtime in zip(
            matches, sorted(status.getModificationTime() for status in matches)
        ):
            new_mtime = max(new_mtime + 1, mtime)
            self._fs.setTimes(status.getPath(), new_mtime, -1)

    def _matches(self, pattern: str) -> Sequence:
        """Return the file statuses that match a glob pattern. Hadoop sorts them by name."""
        return self._fs.globStatus((self / pattern)._path) or ()


class ManagedFolder:
    """A uniquely named directory created by this run. The library never deletes any other directory.

    Its name starts with an underscore, which hides it from Spark readers until it is published.
    """

    def __init__(self, parent: SharedPath):
        self.location = parent / f"_work-{uuid.uuid4().hex}"
        self.location.make_folder()

    def publish(self, target: SharedPath) -> None:
        """Publish the directory's contents at ``target`` with a single rename."""
        self.location.rename_to(target)
        self.location = target

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self.location._fs.delete(self.location._path, True)


@contextmanager
def draft_folder(parent: SharedPath) -> Iterator[ManagedFolder]:
    """Yield a hidden staging directory to write to and publish. It is deleted if the block raises."""
    staging = ManagedFolder(parent)
    try:
        yield staging
    except BaseException:
        staging.discard()
        raise


@contextmanager
def working_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden temporary directory for intermediate tables. It is deleted when the block exits."""
    temp_dir = ManagedFolder(parent)
    try:
        yield temp_dir.location
    finally:
        temp_dir.discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """An unused path under ``spark.checkpoint.dir``. Only a one-machine session may leave that setting out."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.conf.get("spark.master").startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
        root = spark.sparkContext.getCheckpointDir()
    return SharedPath(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, output_dir: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so that it is computed once and survives executor loss."""
    path = (output_dir or new_scratch_path(rows.sparkSession, "table")).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, flag_cols: Sequence[str], output_dir: SharedPath | None = None
) -> DataFrame:
    """Like :func:`materialize`, but partition by a few boolean columns so that filters on them prune partitions."""
    spark = rows.sparkSession
    path = (output_dir or new_scratch_path(spark, "table")).path
    # A task falls back to sorting at this many open files. With three values per flag (true, false, null), none will.
    with default_settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(3 ** len(flag_cols) + 1)},
    ):
        rows.write.partitionBy(*flag_cols).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the block exits. Lineage is preserved, so executor loss only causes recomputation."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
