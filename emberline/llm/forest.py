"""Approximate nearest neighbour search by inner product, using a random projection forest per shard."""

import math
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, exists, lit

from emberline.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    top_k_by_score,
    finite_vectors,
    search_tiles,
)

_CALIBRATION_PROBES = 48


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trees: int = 64,
    leaf_rows: int = 64,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs have the schema ``(vec_id, embedding)``. A query never matches its own id, and ties go to the smaller
    id. Every row is indexed. Each shard calibrates against brute force how many leaves a search must visit to reach
    ``recall``. Scores are exact, in double precision.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or non-finite component.
    Duplicate ids count once. The result is empty if there are no queries or no candidates.
    """
    build_index = partial(
        ProjectionForest, k=k, recall=recall, trees=trees, leaf_rows=leaf_rows
    )
    return search_tiles(
        _filter_nonzero_vectors(embeddings),
        _filter_nonzero_vectors(queries),
        build_index,
        k,
        shard_rows,
        block_rows,
    )


def measure_recall(
    results: DataFrame, embeddings: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return the recall@k of ``results`` against brute-force search, or 1 if there are no true neighbours."""
    expected = search_tiles(
        _filter_nonzero_vectors(embeddings),
        _filter_nonzero_vectors(queries),
        BruteForceIndex,
        k,
    )
    hits = expected.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter(
        exists("vector", lambda component: component != 0)
    )


class BruteForceIndex:
    """Exact search index that scores every row in a shard."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._largest = np.abs(vectors).max()

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self._rerank(
            np.arange(len(self._vectors)), self._vectors @ query, query, k
        )

    def _rerank(
        self, rows: np.ndarray, approx_scores: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rescore the top candidates with a left-to-right sum, as a matrix product may round equal rows differently."""
        if len(rows) > k:
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -k)[-k]
                - 1e-12 * self._largest * np.abs(query).sum()
            ]
        return top_k_by_score(
            rows, np.cumsum(self._vectors[rows] * query, axis=1)[:, -1], k
        )


class ProjectionForest(BruteForceIndex):
    """Forest of balanced trees that split each node at the median along a random direction, one direction per level.

    Vectors are augmented with an extra component that equalises their norms (Bachrach et al., 2014), which reduces
    maximum inner product search to nearest neighbour search.
    """

    def __init__(
        self, vectors: np.ndarray, k: int, recall: float, trees: int, leaf_rows: int
    ):
        super().__init__(vectors)
        rng = np.random.default_rng(0)
        n_rows = len(vectors)
        scaled = vectors / self._largest
        sq_norms = np.square(scaled).sum(axis=1)
        augmented = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())

        depth = min(
            max(0, math.ceil(math.log2(n_rows / leaf_rows))), int(math.log2(n_rows))
        )
        directions = rng.standard_normal((trees, depth, augmented.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        self._directions = directions[:, :, :-1]
        self._cuts, self._leaves = zip(
            *(_build_tree(tree @ augmented.T) for tree in directions)
        )
        self.leaves_per_search = self._calibrate(
            rng.permutation(n_rows)[:_CALIBRATION_PROBES], k, recall
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        seen = np.zeros(len(self._vectors), bool)
        leaves = self._nearest_leaves(query)
        seen[np.concatenate(list(islice(leaves, self.leaves_per_search)))] = True
        while np.count_nonzero(seen) < min(k, len(seen)):
            seen[next(leaves)] = True
        rows = np.flatnonzero(seen)
        return self._rerank(rows, self._vectors.take(rows, axis=0) @ query, query, k)

    def _nearest_leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees best-first, ordered by the sum of squared margins crossed to reach them."""
        query = query / np.abs(query).max() if query.any() else np.ones_like(query)
        projections = (self._directions @ (query / np.linalg.norm(query))).tolist()
        n_leaves = len(self._leaves[0])
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heappop(queue)
            thresholds = self._cuts[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self._leaves[tree][node - n_leaves]

    def _calibrate(self, probes: np.ndarray, k: int, recall: float) -> int:
        """Return the number of leaves to visit to reach ``recall``, using the rows in ``probes`` as sample queries."""
        ground_truth = [
            BruteForceIndex.search(self, self._vectors[probe], k + 1)[0]
            for probe in probes
        ]
        missing = np.zeros((len(probes), len(self._vectors)), bool)
        for mask, probe, neighbours in zip(missing, probes, ground_truth):
            mask[neighbours[neighbours != probe][:k]] = True
        leaf_iters = [self._nearest_leaves(self._vectors[probe]) for probe in probes]
        max_misses = (1 - min(recall, 1.0)) * np.count_nonzero(missing)
        n_visited = 0
        while not n_visited or np.count_nonzero(missing) > max_misses:
            batch_size = max(8, n_visited // 8)
            for mask, leaf_iter in zip(missing, leaf_iters):
                for leaf in islice(leaf_iter, batch_size):
                    mask[leaf] = False
            n_visited += batch_size
        return n_visited


def _build_tree(projections: np.ndarray) -> tuple[list[float], list[np.ndarray]]:
    """Build a tree's split thresholds and leaves from per-level projections. Node n has children 2n and 2n + 1."""
    depth, n_rows = projections.shape
    order, thresholds = np.arange(n_rows), [0.0]

    def get_node_offsets(n_nodes: int) -> np.ndarray:
        return -(-np.arange(n_nodes) * n_rows // n_nodes)

    for level, projection in enumerate(projections):
        # Projections lie within [-1, 1], so offsetting them by node lets one sort order each node independently.
        order = order[
            np.argsort(4 * ((np.arange(n_rows) << level) // n_rows) + projection[order])
        ]
        midpoints = get_node_offsets(2 << level)[1::2]
        thresholds += (
            (projection[order[midpoints - 1]] + projection[order[midpoints]]) / 2
        ).tolist()
    return thresholds, np.split(order, get_node_offsets(1 << depth)[1:])
