"""Test toxicity scoring. The abusive texts in this file are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import queries, toxicity
from emberline.llm.label_model import fit_label_model
from emberline.llm.voters import LabellingFunction, apply_labelling_functions
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

INSULTS = [
    "idiot",
    "Moron!",
    "LOSER",
    "scum,",
    "clown",
    "disgusting",
    "worthless",
    "trash",
]
UNLISTED_INSULTS = [
    f"grub{suffix}"
    for suffix in (
        "nik",
        "er",
        "ster",
        "ling",
        "oid",
        "ash",
        "ette",
        "ozz",
        "ump",
        "ix",
    )
]


def make_corpus(seed, insults, size=400):
    """Build a corpus where every fifth document is toxic."""
    rng, rows = random.Random(seed), []
    for doc_id in range(size):
        words = generate_text(rng, rng.randint(20, 120)).split() + rng.sample(
            insults, 3
        ) * (doc_id % 5 == 0)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def get_flagged_ids(spark, rows, model):
    scored = toxicity.score_toxicity(make_documents_df(spark, rows), model)
    return sorted(
        doc_id for (doc_id,) in rows_of(scored.filter("score >= 0.5").select("doc_id"))
    )


def test_labelling_functions_match_whole_words_stems_word_ratios_and_patterns():
    labelling_functions = [
        LabellingFunction("word", ("ass",)),
        LabellingFunction("stem", ("blöd*",)),
        LabellingFunction("intense", ("ass", "blöd*"), min_words=2, min_share=0.5),
        LabellingFunction("pattern", pattern="!{3}"),
    ]
    texts = [
        None,
        "",
        "class passé éass",
        "“ASS”!!!",
        "BLÖDER, ass x",
        "blöd blöd",
        "blöd ass a b c",
        "unblöd",
    ]
    votes = [
        "".join(map(str, row.astype(int)))
        for row in apply_labelling_functions(pa.array(texts), labelling_functions)
    ]
    assert votes == ["0000", "0000", "0000", "1001", "1110", "0100", "1100", "0000"]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.3, 0.2], [0.7, 0.6, 0.8, 0.4, 0.3, 0.5]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.zeros((len(counts), 2)), vote_patterns.mean(axis=1)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 5, 5]
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05


def test_weakly_supervised_classifier_generalizes_to_unseen_documents(spark):
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, make_corpus(1, INSULTS)), max_examples=200
    )
    assert get_flagged_ids(spark, make_corpus(2, INSULTS), model) == list(
        range(0, 400, 5)
    )


def test_mines_unlisted_stems_from_labels_and_scores_edge_cases_low(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(150)),
        (0, 1),
        (None, 1),
        (200, None),
        (201, 7),
        (9000, 0),
    ]
    docs = make_documents_df(
        spark, make_corpus(1, UNLISTED_INSULTS[:6]) + make_edge_case_documents()
    )
    model = toxicity.fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert get_flagged_ids(spark, make_corpus(2, UNLISTED_INSULTS[6:]), model) == list(
        range(0, 400, 5)
    )
    assert LabellingFunction("mined_stems", ("grub*",)) in model.voters

    scored = toxicity.score_toxicity(
        make_documents_df(spark, make_edge_case_documents()), model
    )
    assert_same_rows(
        scored.filter("score BETWEEN 0 AND 0.1").select("doc_id", "text"),
        make_edge_case_documents(),
    )
    assert_conflicting_columns_preserved(scored)


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert rows_of(toxicity.score_toxicity(make_documents_df(spark, []), model)) == []
    assert get_flagged_ids(spark, [(1, "plain words")], model) == []


def test_toxicity_scores_query_predicts_held_out_labels(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.1"
    labels = dict(read_stored_rows(dataset_dir, "labels", "doc_id", "toxic"))
    predictions_by_label = {0: [], 1: []}
    for doc_id, is_held_out, score, predicted in rows_of(
        queries.toxicity_scores(spark, dataset_dir)
    ):
        assert is_held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.5)
        if is_held_out and doc_id in labels:
            predictions_by_label[labels[doc_id]].append(predicted)
    assert (
        np.mean(predictions_by_label[1]) >= 0.9
        and np.mean(predictions_by_label[0]) <= 0.01
    )
