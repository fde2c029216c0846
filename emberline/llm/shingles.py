"""Word shingle sets, and a near-duplicate prefilter that drops documents with too many unique shingles."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from emberline.llm.arrays import (
    to_list_array,
    dictionary_encode_words,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    text_chunks,
)
from emberline.llm.corpus import broadcast_if_small, text_hash
from emberline.session import get_shuffle_partitions
from emberline.storage import materialize

# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of input text per prefilter bucket, which gives about half a million entries per bucket.
_BUCKET_TEXT_BYTES = 8 << 20
_DOCS_PER_COUNT_PARTITION = 8192
_SHUFFLE_BLOCK_SCHEMA = (
    "address int, is_slack boolean, owners array<long>, numbers array<int>"
)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, and the hash count per text."""
    words, codes, word_counts = dictionary_encode_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    hashes = hashes[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes), bool)
    is_first[run_starts(hashes)] = is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``shingles``, with the set's ``size`` and 128-bit ``fingerprint``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, sizes = hash_shingles(chunk["text"], width)
            fingerprints = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(lengths_to_offsets(sizes))
            ]
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    chunk["text_hash"],
                    sizes,
                    fingerprints,
                    to_list_array(hashes.view(np.int64), sizes),
                ],
                ["doc_id", "text_hash", "size", "fingerprint", "shingles"],
            )

    return docs.select(col("doc_id").cast("long"), text_hash(), "text").mapInArrow(
        shingle_batches,
        "doc_id long, text_hash long, size long, fingerprint binary, shingles array<long>",
    )


def find_duplicate_candidates(
    docs: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return ``(doc_id, text)`` for every document that could be ``threshold_pct`` percent similar to another.

    A document cannot have a near-duplicate if more than ``100 - threshold_pct`` percent of its shingles occur nowhere
    else. This prunes most of a corpus while shuffling about four bytes per word. The approximations (hash collisions,
    duplicate ids and shingles outside the sampled hash range) can cause false positives, but never false negatives.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text").withColumn(
        "owner", coalesce("doc_id", lit(0))
    )
    num_rows, text_bytes = texts_df.agg(count("*"), F.sum(octet_length("text"))).first()
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = max(
        2 * num_partitions, math.ceil((text_bytes or 0) / _BUCKET_TEXT_BYTES)
    )
    prefilter = _CandidateFilter(
        width,
        threshold_pct,
        num_buckets,
        max(num_partitions, math.ceil(num_rows / _DOCS_PER_COUNT_PARTITION)),
    )
    # Sort so that a retried task produces the same chunks regardless of input row order.
    hashes_df = (
        texts_df.select("owner", "text")
        .sortWithinPartitions("owner", "text")
        .mapInArrow(prefilter.deal, _SHUFFLE_BLOCK_SCHEMA)
    )
    by_bucket = hashes_df.repartitionById(num_partitions, "address").groupBy("address")
    counts_df = by_bucket.applyInArrow(
        lambda blocks: prefilter.count_shared(blocks), _SHUFFLE_BLOCK_SCHEMA
    )
    candidates_df = materialize(
        counts_df.groupBy("address").applyInArrow(_filter_within_slack, "owner long")
    )
    return texts_df.join(broadcast_if_small(candidates_df), "owner", "left_semi").drop(
        "owner"
    )


@dataclass(frozen=True)
class _CandidateFilter:
    """Shuffles hashes by shingle into ``buckets`` groups, then their counts by document into ``ledgers`` groups."""

    width: int
    percent: int
    buckets: int
    ledgers: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit shuffle blocks containing shingle hashes truncated to 32 bits, and each document's slack.

        Slack is the number of unshared shingles a document is allowed, minus the number of hashes emitted for it.
        """
        # Sampling twice the allowed unshared fraction prunes documents whose shingles are at least half unshared.
        max_hash = (2**64 - 1) * min(100, max(10, 2 * (100 - self.percent))) // 100
        for chunk in text_chunks(batches):
            doc_ids = chunk["owner"].to_numpy()
            hashes, sizes = hash_shingles(chunk["text"], self.width)
            slack_bucket = int(hashes.sum()) % self.buckets
            sampled = np.flatnonzero(hashes <= np.uint64(max_hash))
            sampled = sampled[np.argsort(hashes[sampled], kind="stable")]
            # Two occurrences per chunk prove a shingle is shared. Drop the rest to avoid skew from frequent shingles.
            emitted = np.delete(
                sampled, 2 + np.flatnonzero(hashes[sampled[2:]] == hashes[sampled[:-2]])
            )
            hashes = hashes[emitted]
            rows = lengths_to_segment_ids(sizes)[emitted]
            yield _pack_shuffle_blocks(
                hashes // np.uint64(max_hash // self.buckets + 1),
                doc_ids[rows],
                hashes,
                is_slack=False,
            )
            slack = (
                sizes * (100 - self.percent) // 100
                - np.bincount(rows, minlength=len(doc_ids))
            )[sizes > 0]
            yield _pack_shuffle_blocks(
                np.full(len(slack), slack_bucket),
                doc_ids[sizes > 0],
                slack,
                is_slack=True,
            )

    def count_shared(self, blocks: pa.Table) -> pa.Table:
        """Count each document's shared hashes and forward its maximum slack to the next stage."""
        doc_ids, hashes = _unpack_shuffle_blocks(blocks, is_slack=False)
        _, hash_indices, hash_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        shared_counts = np.unique(
            doc_ids[hash_counts[hash_indices] > 1], return_counts=True
        )
        output_batches = []
        for is_slack, (doc_ids, values) in (
            (False, shared_counts),
            (True, _max_slack_by_document(blocks)),
        ):
            shuffle_keys = (
                doc_ids.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
            ) % np.uint64(self.ledgers)
            order = np.argsort(shuffle_keys, kind="stable")
            output_batches.append(
                _pack_shuffle_blocks(
                    shuffle_keys[order], doc_ids[order], values[order], is_slack
                )
            )
        return pa.Table.from_batches(output_batches)


def _filter_within_slack(blocks: pa.Table) -> pa.Table:
    doc_ids, slack = _max_slack_by_document(blocks)
    matched_ids, shared_counts = _unpack_shuffle_blocks(blocks, is_slack=False)
    return pa.table(
        {
            "owner": doc_ids[
                slack
                + np.bincount(
                    doc_ids.searchsorted(matched_ids), shared_counts, len(doc_ids)
                )
                >= 0
            ]
        }
    )


def _max_slack_by_document(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, slack = _unpack_shuffle_blocks(blocks, is_slack=True)
    order = np.lexsort((-slack, doc_ids))
    max_indices = order[run_starts(doc_ids[order])]
    return doc_ids[max_indices], slack[max_indices]


def _pack_shuffle_blocks(
    shuffle_keys: np.ndarray, doc_ids: np.ndarray, values: np.ndarray, is_slack: bool
) -> pa.RecordBatch:
    """Pack each run of equal shuffle keys into one row. Arrays halve the shuffle size compared with a row per value."""
    starts = run_starts(shuffle_keys)
    lengths = np.diff(starts, append=len(shuffle_keys))
    return pa.record_batch(
        {
            "address": shuffle_keys[starts].astype(np.int32),
            "is_slack": np.full(len(starts), is_slack),
            "owners": to_list_array(doc_ids, lengths),
            "numbers": to_list_array(values.astype(np.int32), lengths),
        }
    )


def _unpack_shuffle_blocks(
    blocks: pa.Table, is_slack: bool
) -> tuple[np.ndarray, np.ndarray]:
    selected = blocks.filter(pc.equal(blocks["is_slack"], is_slack))
    return (
        flatten_list_array(selected["owners"])[0],
        flatten_list_array(selected["numbers"])[0],
    )
