"""Maintenance jobs for tables and checkpoints. They list paths that are safe to expire but never delete anything."""

from pyspark.sql import SparkSession

from emberline.sinks.tables import KeyedTable
from emberline.streaming.state import SnapshotStore


def compact_table(
    spark: SparkSession, folder: str, *, keys: str, version: str | None = None
) -> list[str]:
    """Compact a keyed table's current rows into one commit to speed up reads, and return the superseded directories.

    ``keys`` is a comma-separated list of key columns. Pass ``version`` if a version column determines the latest row.
    """
    return KeyedTable(folder, keys.split(","), version).compact(spark)


def list_expired_snapshots(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the state snapshots in a query's checkpoint that are no longer needed for recovery."""
    return SnapshotStore(checkpoint).superseded(spark)
