"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import corpus, jaccard, queries
from emberline.llm.components import connected_components
from emberline.llm.divide_skip import InvertedLists, merge_similar_sets
from emberline.llm.shingles import find_duplicate_candidates
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df, stage_totals
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

small_sets = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14
)


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(1, len(words))))
    }


def compute_group_labels(sets, percent):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_expected_groups(rows, width=5, percent=75):
    sets = [shingles(text, width) for _, text in rows]
    labels = compute_group_labels(sets, percent)
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc_id, len(shingle_set), min_doc_ids.get(label))
        for (doc_id, _), shingle_set, label in zip(rows, sets, labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Build a corpus with near-duplicates around the threshold, a chain of edits, a shared passage and exact duplicates."""
    rng = random.Random(seed)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(60)
    ]
    passage_texts = [
        f"{passage}\n{generate_text(rng, rng.randint(5, 30))}" for _ in range(30)
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "a b c d",
        "a b c d e",
        "a b c d e a",
        "é",
        "É",
        "x x x x x",
        "x x x x x x x",
    ]
    texts = [
        *chain,
        *near_duplicates,
        *passage_texts,
        *short_texts,
        *[generate_text(rng, 40)] * 20,
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def flatten_sets(sets):
    return np.array([element for elements in sets for element in elements]), np.array(
        list(map(len, sets))
    )


@given(small_sets, st.integers(1, 12), st.randoms(use_true_random=False))
@settings(deadline=None, max_examples=300)
def test_divide_skip_returns_sets_meeting_overlap_threshold(sets, threshold, rng):
    candidate_mask = np.array([rng.random() < 0.8 for _ in sets[:-1]], bool)
    overlaps = [
        (index, len(candidate & sets[-1]))
        for index, candidate in enumerate(sets[:-1])
        if candidate_mask[index]
    ]
    matches = InvertedLists(*flatten_sets(sets)).search(
        len(sets) - 1, threshold, candidate_mask
    )
    assert list(matches) == [
        (index, overlap) for index, overlap in overlaps if overlap >= threshold
    ]


@given(small_sets, st.integers(1, 100))
@settings(deadline=None, max_examples=300)
def test_merge_similar_sets_matches_brute_force(sets, percent):
    labels = merge_similar_sets(
        *flatten_sets(sets), np.arange(len(sets)), np.zeros(len(sets)), percent
    )
    assert labels.tolist() == compute_group_labels(sets, percent)


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 400) for node in [*range(401, 450), 500]),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node BIGINT, root BIGINT")),
        expected,
    )


@pytest.mark.parametrize(
    "width, percent, block_shingles",
    [(5, 75, 10**6), (5, 75, 500), (2, 90, 300), (3, 40, 2000)],
)
def test_groups_match_brute_force_across_block_sizes(
    spark, width, percent, block_shingles
):
    rows = make_near_duplicate_corpus(block_shingles) + make_edge_case_documents()
    groups = jaccard.near_duplicate_groups(
        make_documents_df(spark, rows), width, percent, block_shingles
    )
    assert_same_rows(groups, compute_expected_groups(rows, width, percent))


def test_threshold_is_inclusive_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (75, 100, 74, 100))
    ]
    groups = jaccard.near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(groups, [(0, 75, 0), (1, 100, 0), (2, 74, 2), (3, 100, 3)])


def test_shuffle_scales_linearly_when_near_duplicates_match_only_the_original(spark):
    def measure_shuffle(size):
        rng = random.Random(size)
        original = generate_text(rng, 104)
        docs = make_documents_df(
            spark,
            enumerate(
                [*(apply_random_edits(rng, original, 2) for _ in range(size)), original]
            ),
        )
        with stage_totals(spark) as totals:
            groups = jaccard.near_duplicate_groups(docs, block_shingles=400)
            assert_same_rows(groups.select("component_id").distinct(), [(0,)])
        return totals["shuffled"]

    assert measure_shuffle(400) < 5 * measure_shuffle(100)


def test_candidate_filter_excludes_documents_that_only_share_a_passage(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    texts = [f"{passage} {generate_text(rng, 200)}" for _ in range(50)]
    candidates = find_duplicate_candidates(
        make_documents_df(
            spark, enumerate([*texts, apply_random_edits(rng, texts[0], 2)])
        ),
        5,
        75,
    )
    assert_same_rows(candidates.select("doc_id"), [(0,), (50,)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    text_a, text_b, text_c, text_d = (generate_text(rng, 80) for _ in range(4))
    expected = [
        (1, text_a),
        (4, text_b),
        (2, text_c),
        (None, text_d),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    duplicates = [
        (2, apply_random_edits(rng, text_a, 1)),
        (3, text_a.upper()),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_d),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        make_documents_df(spark, duplicates + expected)
    )
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_corpus_returns_no_groups(spark):
    assert rows_of(jaccard.near_duplicate_groups(make_documents_df(spark, []))) == []


def test_jaccard_join_query_matches_brute_force(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    assert_same_rows(
        queries.jaccard_join(spark, dataset_dir),
        compute_expected_groups(
            read_stored_rows(dataset_dir, "documents", "doc_id", "text")
        ),
    )
