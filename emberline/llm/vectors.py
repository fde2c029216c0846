"""Tiled vector search: each task indexes one shard of the candidates and runs one block of queries against it."""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from emberline.llm.arrays import flatten_list_array
from emberline.storage import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 1024
_MAX_TASKS = 200_000


class ShardIndex(Protocol):
    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their scores, best first, breaking ties by lowest index."""


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert ``embeddings(vec_id, embedding)`` to ``(vec_id, vector)`` as doubles, keeping only all-finite vectors."""
    vectors_df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors_df.dropna().filter(
        forall("vector", lambda component: F.abs(component) < math.inf)
    )


def search_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray], ShardIndex],
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches across shards as ``(query_id, rank, vec_id, score)``, excluding its own id.

    Both inputs are ``(vec_id, vector)`` and are hash-partitioned by id, so identical vectors do not cause skew. Rows
    are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    candidates, queries = (
        materialize(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
        for df in (candidates, queries)
    )
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        task_id = (col("shard").cast("long") * num_blocks + col("block")) % _MAX_TASKS
        partitioned_df = replicated_df.withColumn(
            "task", task_id.cast("int")
        ).repartitionById(min(num_shards * num_blocks, _MAX_TASKS), "task")
        return partitioned_df.groupBy("task", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({})
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["vector"])
        index, results = build_index(vectors), []
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_matrix(block["vector"], vectors.shape[1])
        ):
            rows, scores = index.search(query, k + 1)
            not_self = ids[rows] != query_id
            results.append(
                (
                    np.full(not_self.sum(), query_id),
                    ids[rows[not_self]],
                    scores[not_self],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    score_type = candidates.schema["vector"].dataType.elementType.simpleString()
    candidate_tiles = group_by_tile(
        candidates, "shard", num_shards, "block", num_blocks
    )
    query_tiles = group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    matches_df = candidate_tiles.cogroup(query_tiles).applyInArrow(
        search_shard, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_by_score(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and their scores. ``rows`` must be ascending so that ties go to the lowest index."""
    order = np.argsort(-scores, kind="stable")[:k]
    return rows[order], scores[order]


def _to_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), max(dim or 1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]
