"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995), treating dimensions as terms."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, greatest, least, lit, transform

from emberline.llm.arrays import lengths_to_offsets
from emberline.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    top_k_by_score,
    finite_vectors,
    search_tiles,
)

# The largest double that fits in a signed 64-bit integer.
_LARGEST_WEIGHT = float(2**63 - 1024)
_TERMS_PER_THRESHOLD = 12
_PROBES_PER_CALL = 1024


def top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS // 4,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``, breaking ties by smaller id.

    Both inputs have the schema ``(vec_id, embedding)``. A query never matches its own id. Each component ``x`` is
    quantised to ``floor(scale * x)`` and may be negative. Components and scores are clamped to the 64-bit range.

    Rows with a null id are ignored, as are vectors that are null or contain a null or non-finite component. A zero
    vector scores 0. Duplicate ids count once. The result is empty if there are no queries or no candidates.
    """
    candidates, queries = (
        _quantise(finite_vectors(df), scale) for df in (embeddings, queries)
    )
    return search_tiles(candidates, queries, PostingLists, k, shard_rows, block_rows)


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    def quantise_component(component: Column) -> Column:
        return floor(
            greatest(
                least(component * scale, lit(_LARGEST_WEIGHT)), lit(-_LARGEST_WEIGHT)
            )
        )

    return vectors.withColumn("vector", transform("vector", quantise_component))


class PostingLists:
    """Inverted index for one shard, mapping each term to the sorted rows where it is non-zero and their weights."""

    def __init__(self, vectors: np.ndarray):
        self._n_rows = len(vectors)
        terms, rows = np.nonzero(vectors.T)
        self._rows = np.ascontiguousarray(rows)
        self._weights = vectors[rows, terms]
        self._keys = terms * self._n_rows + rows
        self._bounds = lengths_to_offsets(
            np.bincount(terms, minlength=vectors.shape[1])
        )
        self._highest = vectors.max(axis=0, initial=0)
        self._lowest = vectors.min(axis=0, initial=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the essential posting lists, then probe the rest for rows that can still reach the top ``k``.

        Terms are processed in descending order of score upper bound. Trailing terms whose bounds sum to less than the
        current k-th best score are non-essential: a row that appears only in their lists cannot reach the top ``k``.
        """
        terms = np.flatnonzero((query != 0) & (np.diff(self._bounds) > 0))
        if (
            np.abs(query).astype(float) @ np.maximum(self._highest, -self._lowest)
            >= 2.0**62
        ):
            query = query.astype(object)
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = terms[np.argsort(-upper_bounds[terms], kind="stable")]
        max_remaining = np.append(np.cumsum(upper_bounds[terms][::-1])[::-1], 0)

        k = min(k, self._n_rows)
        partial_scores = np.zeros(self._n_rows, query.dtype)
        term_idx = 0
        threshold = self._probe(query, terms, np.arange(k)).min()
        while term_idx < len(terms) and max_remaining[term_idx] >= threshold:
            postings = slice(
                self._bounds[terms[term_idx]], self._bounds[terms[term_idx] + 1]
            )
            np.add.at(
                partial_scores,
                self._rows[postings],
                self._weights[postings] * query[terms[term_idx], None],
            )
            term_idx += 1
            if term_idx % _TERMS_PER_THRESHOLD == 1:
                top_rows = np.argpartition(partial_scores, -k)[-k:]
                threshold = max(
                    threshold,
                    (
                        partial_scores[top_rows]
                        + self._probe(query, terms[term_idx:], top_rows)
                    ).min(),
                )

        rows = np.flatnonzero(partial_scores + max_remaining[term_idx] >= threshold)
        scores = partial_scores[rows]
        while term_idx < len(terms):
            term_batch = terms[
                term_idx : term_idx + max(1, _PROBES_PER_CALL // len(rows))
            ]
            scores = scores + self._probe(query, term_batch, rows)
            term_idx = term_idx + len(term_batch)
            is_competitive = scores + max_remaining[term_idx] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        rows, scores = top_k_by_score(rows, scores, k)
        return rows, np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)

    def _probe(
        self, query: np.ndarray, terms: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of ``terms`` to each of ``rows``, using binary search on the posting lists."""
        keys = terms[:, None] * self._n_rows + rows
        indices = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return (
            np.where(self._keys[indices] == keys, self._weights[indices], 0)
            * query[terms, None]
        ).sum(axis=0)
