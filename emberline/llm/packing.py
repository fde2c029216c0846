"""Pack documents into token sequences using best-fit decreasing (Ding et al., 2024) to reduce truncation."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from emberline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    text_chunks,
)
from emberline.llm.corpus import temp_column_name
from emberline.llm.tokens import TextEncoder, WordEncoder
from emberline.operators.routing import split_by_condition
from emberline.storage import materialize

SEQUENCE_TOKENS = 2048
CHUNKS_PER_GROUP = 32_768
_TARGET_FILL_RATIO = 0.99


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer`` is a definition from :func:`emberline.llm.tokens.read_tokenizer`. ``by_word`` is several times faster
    and produces the same token IDs if the tokenizer discards whitespace.

    Null or empty text yields only ``eos_id``. Rows are chunked independently, so duplicate rows produce duplicate
    chunks, and a null ``doc_id`` is passed through.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_chunks(batches):
            encoder = encoder or (WordEncoder if by_word else TextEncoder)(tokenizer)
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
            counts = counts + 1
            n_chunks = -(-counts // capacity)
            rows = lengths_to_segment_ids(n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(capacity, counts[rows] - chunk_indices * capacity)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(rows), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    chunks_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each row of ``chunks(doc_id, piece, length, ...)`` a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are distributed evenly into groups of about ``chunks_per_group``, regardless of their IDs. The task that
    packs a group receives their lengths but not their tokens. Underfilled sequences from all groups are then repacked
    together in a second pass. Ties in length are broken by ``doc_id`` and ``piece``.
    """
    row_id = temp_column_name()
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id, monotonically_increasing_id()
        )
    )
    lengths = indexed.select(
        col(row_id).alias("row"), "doc_id", "piece", col("length").cast("long")
    )
    layout = lengths.withColumns(
        {
            "sequence_id": col("row"),
            "offset": lit(0).cast("long"),
            "fill": col("length"),
        }
    )
    n_groups = math.ceil(indexed.count() / chunks_per_group)
    layout = _repack(layout, capacity, n_groups)
    if n_groups > 1:
        underfilled, filled = split_by_condition(
            materialize(layout), col("fill") < _TARGET_FILL_RATIO * capacity
        )
        layout = filled.union(
            _repack(
                underfilled, capacity, math.ceil(underfilled.count() / chunks_per_group)
            )
        )
    return indexed.join(
        layout.select(col("row").alias(row_id), "sequence_id", "offset"), row_id
    ).drop(row_id)


def _repack(layout: DataFrame, capacity: int, n_groups: int) -> DataFrame:
    """Hash-partition whole sequences into groups and repack each group, unless that would need more sequences."""

    def repack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "row")),
        ]
        group = group.drop_columns("group").sort_by(sort_keys)
        seq_ids = np.unique(group["sequence_id"])
        lengths = group["length"].to_pylist()
        bins, offsets = best_fit(lengths, capacity)
        if bins.max() >= len(seq_ids):
            return group
        packed = {
            "sequence_id": seq_ids[bins],
            "offset": offsets,
            "fill": np.bincount(bins, lengths).astype(int)[bins],
        }
        return pa.table(dict(zip(group.column_names, group.columns)) | packed)

    grouped = layout.withColumn(
        "group", pmod(xxhash64("sequence_id", lit(n_groups)), lit(max(1, n_groups)))
    )
    return grouped.groupBy("group").applyInArrow(repack_group, layout.schema)


def assemble(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, offsets)``: each sequence's token IDs, with chunk offsets for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin that can hold it. Return the bin IDs and in-bin offsets."""
    open_bins, n_bins = _BinCapacityTree(capacity), 0
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        if best_bin := open_bins.take_tightest(length):
            bin_id, remaining = best_bin
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        bins[i], offsets[i] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bins, offsets


class _BinCapacityTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum over its subtree's bins."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that can hold ``length``. Return its ID and remaining capacity, or None if none can."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._bins[remaining] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
