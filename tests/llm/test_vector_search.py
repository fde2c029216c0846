import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from emberline.llm import forest, maxscore, queries
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.helpers import make_df
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    make_edge_case_vectors,
    read_stored_rows,
    with_conflicting_columns,
)

small_weights = st.integers(-3, 3)
any_weights = (
    small_weights | st.integers(-(2**29), 2**29) | st.integers(-(2**62), 2**62)
)
weight_ranges = st.sampled_from([small_weights, any_weights])


def make_corpus(size, width=8):
    """Build vectors with widely varying norms, a third of them identical, and append edge cases."""
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(size, width)) * rng.lognormal(size=(size, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    return [*enumerate(vectors.tolist()), *make_edge_case_vectors(width)]


def compute_expected_top_k(
    rows, is_query, k, convert=float, usable=lambda vector: True
):
    vectors = {
        vec_id: [convert(component) for component in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
        and usable(vector)
    }
    for query_id in filter(is_query, vectors):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], candidate)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


@given(
    st.data(), st.integers(1, 30), st.integers(1, 16), st.integers(1, 6), weight_ranges
)
@settings(deadline=None, max_examples=400)
def test_maxscore_matches_brute_force(data, n_rows, width, k, weights):
    query, *vectors = data.draw(arrays(np.int64, (n_rows + 1, width), elements=weights))
    exact_scores = np.array(vectors).astype(object) @ query.astype(object)
    expected_rows = sorted(range(n_rows), key=lambda row: -exact_scores[row])[:k]
    rows, scores = maxscore.PostingLists(np.array(vectors)).search(query, k)
    assert rows.tolist() == expected_rows
    assert scores.tolist() == [
        max(-(2**63), min(exact_scores[row], 2**63 - 1)) for row in expected_rows
    ]


@pytest.mark.parametrize("shard_rows, block_rows", [(1000, 1000), (40, 7)])
def test_exact_search_merges_shards_and_breaks_ties_by_id(
    spark, shard_rows, block_rows
):
    rows = make_corpus(300)
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    neighbours = maxscore.top_k(
        embeddings, embeddings.filter("vec_id > 280"), 5, 256, shard_rows, block_rows
    )
    assert_same_rows(
        neighbours,
        compute_expected_top_k(
            rows,
            lambda vec_id: vec_id > 280,
            5,
            lambda component: math.floor(256 * component),
        ),
    )


def test_forest_achieves_high_recall_scanning_a_fraction_of_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(80, axis=0) + 0.5 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = forest.ProjectionForest(vectors, k=10, recall=0.96, trees=32, leaf_rows=32)
    hits = [
        np.isin(np.argsort(-vectors @ query)[:10], index.search(query, 10)[0])
        for query in vectors[::40]
    ]
    assert np.mean(hits) >= 0.92 and index.leaves_per_search * 32 < len(vectors) / 4


def test_neighbour_scores_and_measured_recall_match_reference(spark):
    rows = make_corpus(1500)
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    query_embeddings = embeddings.filter("vec_id > 1450")
    neighbours = forest.nearest_neighbours(
        embeddings,
        query_embeddings,
        10,
        trees=8,
        leaf_rows=16,
        shard_rows=600,
        block_rows=20,
    )
    expected = list(
        compute_expected_top_k(rows, lambda vec_id: vec_id > 1450, 10, usable=any)
    )
    actual = rows_of(neighbours)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    vectors = dict(rows)
    for query_id, _, vec_id, score in actual:
        assert query_id != vec_id
        assert (
            score
            == np.cumsum([a * b for a, b in zip(vectors[query_id], vectors[vec_id])])[
                -1
            ]
        )
    assert forest.measure_recall(
        neighbours, embeddings, query_embeddings, 10
    ) == pytest.approx(compute_recall(actual, expected))
    assert compute_recall(actual, expected) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = make_corpus(7)
    embeddings = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    expected = compute_expected_top_k(rows, lambda vec_id: True, 20, usable=any)
    assert_same_rows(
        forest.nearest_neighbours(embeddings, embeddings, 20, leaf_rows=1), expected
    )


@pytest.mark.parametrize("search", [forest.nearest_neighbours, maxscore.top_k])
def test_empty_input_or_single_vector_returns_no_rows(spark, search):
    empty_df = make_df(spark, [], EMBEDDINGS_SCHEMA)
    single_df = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert all(
        rows_of(search(*inputs, 3)) == []
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )


def test_search_queries_match_reference_on_stored_embeddings(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.1"
    assert_same_rows(
        queries.maxscore_search(spark, dataset_dir),
        run_sql(queries.MAXSCORE_SEARCH_SQL, dataset_dir),
    )
    expected = compute_expected_top_k(
        read_stored_rows(dataset_dir, "embeddings", "vec_id", "embedding"),
        lambda vec_id: vec_id % 20 == 0,
        20,
    )
    assert (
        compute_recall(rows_of(queries.forest_neighbours(spark, dataset_dir)), expected)
        >= 0.93
    )
