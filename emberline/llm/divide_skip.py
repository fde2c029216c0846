"""DivideSkip (Li, Lu and Lu, 2008): T-occurrence search over the inverted index of one block of sets."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from emberline.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# The paper's coefficient for the number of lists that are probed instead of merged.
_MU = 0.0085


class InvertedLists:
    """Inverted index mapping each element shared by at least two sets in a block to a sorted list of set ids."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, terms, doc_freqs = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[terms] > 1
        set_ids = lengths_to_segment_ids(sizes)[is_shared]
        self.shared = np.bincount(set_ids, minlength=len(sizes))
        self._terms, self._term_bounds = terms[is_shared], lengths_to_offsets(
            self.shared
        )
        self._lengths = np.where(doc_freqs > 1, doc_freqs, 0)
        self._bounds = lengths_to_offsets(self._lengths)
        self._keys = np.sort(self._terms * len(sizes) + set_ids)
        self._postings = memoryview(self._keys % len(sizes))

    def search(
        self, query_id: int, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for eligible sets in at least ``threshold`` of the query set's posting lists.

        Only the short lists are merged, since a set that occurs in too few of them cannot reach the threshold. The
        resulting candidates are looked up in the long lists. The caller may clear ``eligible`` flags while iterating.
        """
        terms = self._terms[
            self._term_bounds[query_id] : self._term_bounds[query_id + 1]
        ]
        if len(terms) < threshold:
            return
        terms = terms[np.argsort(-self._lengths[terms])]
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * math.log2(self._lengths[terms[0]]) + 1)),
        )
        base_keys = terms[:n_long] * len(self.shared)
        for candidate, overlap in self._merge_skip(
            terms[n_long:], threshold - n_long, eligible
        ):
            probes = base_keys + candidate
            overlap += np.count_nonzero(
                self._keys.take(self._keys.searchsorted(probes), mode="clip") == probes
            )
            if overlap >= threshold:
                yield candidate, overlap

    def _merge_skip(
        self, terms: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a heap, skipping sets that are ineligible or cannot reach ``threshold``."""
        postings = self._postings
        cursors = zip(self._bounds[terms].tolist(), self._bounds[terms + 1].tolist())
        heap = [(postings[cursor], cursor, end) for cursor, end in cursors]
        heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if min_id < len(eligible) and eligible[min_id]:
                    yield min_id, len(popped)
                target = min_id + 1
            else:
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            if not eligible[target:].any():
                return
            target += int(eligible[target:].argmax())
            for _, cursor, end in popped:
                cursor = bisect_left(postings, target, cursor, end)
                if cursor < end:
                    heappush(heap, (postings[cursor], cursor, end))


def merge_similar_sets(
    elements: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return ``labels`` after merging sets with at least ``percent`` percent Jaccard similarity into the smallest label.

    Sets that already share a label are not compared, which keeps the cost linear for a block of near duplicates. If
    the sets come from two ``sides``, only cross-side pairs are compared.
    """
    index = InvertedLists(elements, sizes)
    labels = labels.copy()
    is_self_join = sides.min() == sides.max()
    for query_id in range(1, len(sizes)):
        min_overlap = -(
            -percent * (sizes[:query_id] + sizes[query_id]) // (100 + percent)
        )
        eligible = (labels[:query_id] != labels[query_id]) & (
            is_self_join | (sides[:query_id] != sides[query_id])
        )
        eligible &= min_overlap <= np.minimum(
            index.shared[:query_id], index.shared[query_id]
        )
        if not eligible.any():
            continue
        for candidate, overlap in index.search(
            query_id, int(min_overlap[eligible].min()), eligible
        ):
            if overlap >= min_overlap[candidate]:
                min_label, max_label = sorted((labels[query_id], labels[candidate]))
                labels[labels == max_label] = min_label
                eligible &= labels[:query_id] != min_label
    return labels
