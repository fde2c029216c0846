"""Size-balanced sharding over a fixed set of virtual slots.

A record's slot depends only on the record itself. A small, versioned map assigns each slot to a shard, so rebalancing
only updates that map, and comparing two versions identifies the records that have to move.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from emberline.llm.corpus import broadcast_if_small, temp_column_name, text_or_empty
from emberline.storage import SharedPath, materialize

VIRTUAL_SLOTS = 4096


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 length of its text (0 if null) plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    Records are hashed by text, so duplicates share a shard. The exception is the skewed slots in ``scattered``, which
    exceeded the target size of a whole shard: their records are salted with ``doc_id`` and rehashed.
    """

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def initial(cls, num_shards: int, num_slots: int = VIRTUAL_SLOTS) -> Self:
        """Create version 1, which assigns slots to shards round-robin."""
        return cls(1, num_shards, tuple(slot % num_shards for slot in range(num_slots)))

    def slot(self) -> Column:
        """Return an expression for a document's virtual slot."""
        num_slots = lit(len(self.shard_of_slot))
        content_hash = xxhash64(text_or_empty())
        base_slot = pmod(content_hash, num_slots)
        salted_slot = pmod(
            xxhash64(content_hash, col("doc_id").cast("long")), num_slots
        )
        return (
            when(base_slot.isin(*self.scattered), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        """Return an expression that looks up the shard for a virtual slot."""
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]


class SlotMapStore:
    """Stores slot maps in a directory, with one immutable JSON file per version."""

    def __init__(self, directory: SharedPath):
        self._folder = directory

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version. By default, load the latest one, or return None if the store is empty."""
        filename = (
            self._folder.last_name("version-*.json")
            if version is None
            else self._name(version)
        )
        if filename is None:
            return None
        stored = json.loads((self._folder / filename).read_text())
        return SlotMap(
            stored["version"],
            stored["shards"],
            tuple(stored["shard_of_slot"]),
            tuple(stored["scattered"]),
        )

    def save(self, slot_map: SlotMap) -> SlotMap:
        """Commit a new version with a single rename. Fails if the version already exists."""
        temp_path = self._folder / temp_column_name()
        temp_path.write_text(json.dumps(asdict(slot_map)))
        temp_path.rename_to(self._folder / self._name(slot_map.version))
        return slot_map

    @staticmethod
    def _name(version: int) -> str:
        return f"version-{version:08d}.json"


def rebalance(
    docs: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    tolerance: float = 0.005,
    num_slots: int = VIRTUAL_SLOTS,
) -> SlotMap:
    """Update the latest slot map to balance ``docs`` by bytes across ``num_shards`` shards, and save the new version.

    An empty store is initialised with ``num_slots`` slots. The map is unchanged if every shard is within ``tolerance``
    of its target size, as with an empty corpus. Only one total per slot is collected to the driver.
    """
    current = store.load() or store.save(SlotMap.initial(num_shards, num_slots))
    updated = current
    sizes = _slot_sizes(docs, current)
    if oversized := set(
        np.flatnonzero(sizes > sizes.sum() / num_shards).tolist()
    ) - set(current.scattered):
        updated = replace(
            current, scattered=tuple(sorted(oversized.union(current.scattered)))
        )
        sizes = _slot_sizes(docs, updated)
    updated = replace(
        updated,
        shards=num_shards,
        shard_of_slot=_balance_slots(
            current.shard_of_slot, sizes, num_shards, tolerance
        ),
    )
    return (
        current
        if updated == current
        else store.save(replace(updated, version=current.version + 1))
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle. Null text is treated as an empty string."""
    return docs.withColumn("virtual_slot", slot_map.slot()).withColumn(
        "shard", slot_map.shard(col("virtual_slot"))
    )


def moved_records(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the rows whose shard differs between two versions, with ``old_shard`` and the new assignment."""
    assigned_df = assign_shards(docs, new_map).withColumn(
        "old_shard", old_map.shard(old_map.slot())
    )
    return assigned_df.filter("shard != old_shard")


def with_shard_positions(assigned_df: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based row number within each shard, ordered by ``doc_id`` with nulls first.

    Range partitioning spreads the sort of each shard across many tasks, even for rows that share an id. Positions in
    each partition are then offset by the number of the shard's rows in preceding partitions.
    """
    row_id_col = temp_column_name()
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    sort_keys = ["shard", "doc_id", row_id_col]
    keyed_df = materialize(
        assigned_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df = materialize(
        sorted_df.withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                partition_col: spark_partition_id(),
            }
        )
    )

    stats_df = numbered_df.groupBy("shard", partition_col).agg(
        count("*").alias("rows"), F.min(row_id_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - col("rows")
    offsets_df = materialize(
        stats_df.select(
            "shard", partition_col, (preceding_rows - col("first")).alias(offset_col)
        )
    )
    joined_df = numbered_df.join(
        broadcast_if_small(offsets_df), ["shard", partition_col]
    )
    return joined_df.withColumn("position", col(row_id_col) + col(offset_col)).drop(
        row_id_col, partition_col, offset_col
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_path: str) -> None:
    """Write a new Parquet table partitioned by shard. Spark splits large shards across multiple write tasks."""
    assign_shards(docs, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_path)


def _slot_sizes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    for slot, size in docs.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect():
        sizes[slot] = size
    return sizes


def _balance_slots(
    shard_of_slot: tuple[int, ...], sizes: np.ndarray, num_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Assign slots greedily, largest first: keep each on its shard if it fits, else move it to the least loaded one."""
    assignments = np.array(shard_of_slot)
    target_size = sizes.sum() / num_shards
    projected_load = np.bincount(assignments, sizes, num_shards)[:num_shards]
    if (
        assignments.max() < num_shards
        and np.abs(projected_load - target_size).max() <= tolerance * target_size
    ):
        return shard_of_slot
    assigned_load = np.zeros(num_shards)
    for slot in np.argsort(-sizes, kind="stable"):
        size, shard = sizes[slot], assignments[slot]
        if shard >= num_shards or (size and assigned_load[shard] + size > target_size):
            if shard < num_shards:
                projected_load[shard] -= size
            has_capacity = assigned_load + size <= target_size
            shard = assignments[slot] = (
                np.where(has_capacity, projected_load, np.inf).argmin()
                if has_capacity.any()
                else assigned_load.argmin()
            )
            projected_load[shard] += size
        assigned_load[shard] += size
    return tuple(assignments.tolist())
