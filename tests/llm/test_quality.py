"""Test document quality scoring. The low-quality texts in this file are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberline.llm import quality, queries
from emberline.llm.lasso import fit_lasso, logistic
from emberline.llm.rule_ensemble import fit_rule_ensemble
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def make_corpus(seed):
    """Build a corpus where every fourth document is low quality: all caps, symbol-heavy or repetitive."""
    rng, rows = random.Random(seed), []
    for doc_id in range(240):
        text = "\n".join(
            f"{generate_text(rng, rng.randint(8, 30)).capitalize()}."
            for _ in range(rng.randint(2, 6))
        )
        low_quality_text = rng.choice(
            [text.upper(), text.replace(" ", "### "), "spam " * len(text.split())]
        )
        rows.append((doc_id, text if doc_id % 4 else low_quality_text))
    return rows


def compute_expected_scores(model, statistics):
    rule_matches = [
        np.all(
            [condition.holds(statistics[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in model.rules
    ]
    return logistic(model.intercept + np.dot(list(model.rules.values()), rule_matches))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 20)) < 0.3
    targets = rng.random(2000) < logistic(
        3.0 * features[:, 0] - 2.0 * features[:, 1] - 0.5
    )
    intercept, weights = fit_lasso(features, targets, 25.0)
    gradients = features.T @ (logistic(intercept + features @ weights) - targets)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradients[:2] == pytest.approx([-25, 25], abs=0.1)
        and np.abs(gradients[2:]).max() <= 25
    )


def test_rule_ensemble_learns_xor_interaction():
    rng = np.random.default_rng(2)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    labels = [(split["a"] > 0.4) ^ (split["b"] > 0.7) for split in (train, test)]
    model = fit_rule_ensemble(train, labels[0].astype(int))
    assert np.mean((compute_expected_scores(model, test) >= 0.5) == labels[1]) > 0.99
    assert len(model.rules) < 40 and " and " in str(model)


def test_compiled_rules_score_unseen_and_edge_case_documents_correctly(spark, capsys):
    labels = [
        *((n, int(n % 4 > 0)) for n in range(240)),
        (1, 1),
        (None, 1),
        (9000, None),
        (9001, 5),
    ]
    model = quality.fit_quality_model(
        make_documents_df(spark, make_corpus(1) + make_edge_case_documents()),
        make_df(spark, labels, LABELS_SCHEMA),
        200,
    )
    docs = make_documents_df(spark, make_corpus(2) + make_edge_case_documents())
    scored = quality.score_quality(docs, model)
    assert_same_rows(
        scored.filter("score < 0.5 AND doc_id BETWEEN 0 AND 240").select("doc_id"),
        zip(range(0, 240, 4)),
    )

    table = quality.with_statistics(scored).select("score", "statistics.*").toArrow()
    statistics = {name: table[name].to_numpy() for name in table.column_names}
    assert table.num_rows == docs.count() and all(
        np.isfinite(values).all() for values in statistics.values()
    )
    assert statistics["score"] == pytest.approx(
        compute_expected_scores(model, statistics)
    )
    assert_conflicting_columns_preserved(scored)
    assert_no_python_udfs(scored, capsys)


def test_single_class_or_empty_labels_produce_no_rules(spark):
    docs = make_documents_df(spark, make_corpus(1)[:3])
    empty_model = quality.fit_quality_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    positive_only_model = quality.fit_quality_model(
        docs, make_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert_same_rows(
        quality.score_quality(docs, empty_model).select("score"), [(0.5,)] * 3
    )
    assert not positive_only_model.rules and positive_only_model.intercept > 0
    assert (
        rows_of(
            quality.score_quality(make_documents_df(spark, []), positive_only_model)
        )
        == []
    )


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    dataset_dir = f"{data_dir}/sf0.01"
    labels = dict(read_stored_rows(dataset_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    result = rows_of(queries.quality_scores(spark, dataset_dir))
    assert {
        doc_id for doc_id, is_held_out, *_ in result if is_held_out and doc_id in labels
    } == held_out_ids
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, *_, predicted in result
                if doc_id in held_out_ids
            ]
        )
        >= 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{dataset_dir}/documents.parquet")
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), result)
