import random
from collections import Counter

import numpy as np
import pytest

from emberline.llm import mixing, queries
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

SYLLABLES = {
    "news": "ka lo mi ne su",
    "code": "zx qv jw yq vz",
    "law": "ber ord unt ang elt",
}
DOMAINS = ["news"] * 6 + ["code"] * 3 + ["law"]
DOMAIN_LABELS_SCHEMA = "doc_id BIGINT, label STRING"


def make_corpus():
    """Build 600 single-domain documents and 60 that are half news and half law."""
    rng = random.Random(1)
    single_domain_texts = [
        generate_text(rng, rng.randint(10, 60), SYLLABLES[DOMAINS[n % 10]])
        for n in range(600)
    ]
    mixed_domain_texts = [
        f"{generate_text(rng, 8, SYLLABLES['news'])} {generate_text(rng, 8, SYLLABLES['law'])}"
        for _ in range(60)
    ]
    return list(enumerate(single_domain_texts + mixed_domain_texts))


@pytest.fixture
def classifier(spark):
    labels = [
        *((n, DOMAINS[n % 10]) for n in range(300)),
        (None, "law"),
        (301, None),
        (302, "other"),
    ]
    docs = make_documents_df(spark, make_corpus())
    return mixing.fit_domain_classifier(
        docs, make_df(spark, labels, DOMAIN_LABELS_SCHEMA), list(SYLLABLES)
    )


def test_posteriors_identify_held_out_and_mixed_domain_documents(
    spark, classifier, capsys
):
    scored = mixing.compute_domain_posteriors(
        make_documents_df(spark, make_corpus()), classifier
    )
    posteriors = np.array(
        [probs for _, probs in sorted(rows_of(scored.select("doc_id", "posteriors")))]
    )
    assert np.allclose(posteriors.sum(axis=1), 1)
    assert [
        classifier.domains[index] for index in posteriors[300:600].argmax(axis=1)
    ] == DOMAINS * 30
    assert np.median(posteriors[600:, [0, 2]].min(axis=1)) > 0.1
    assert_no_python_udfs(scored, capsys)


def test_expected_and_sampled_token_counts_match_targets(spark, classifier, capsys):
    rows = make_corpus()
    weights = {"news": 2, "code": 1, "law": 1}
    docs = make_documents_df(spark, rows)
    mixture = mixing.fit_mixture(docs, classifier, weights, budget=1.2)
    fitted = mixture.rates.toArrow().sort_by("doc_id").to_pydict()
    token_counts = np.array([len(text.split()) for _, text in rows])
    assert fitted["n_tokens"] == token_counts.tolist()
    targets = 1.2 * token_counts.sum() * np.array([0.5, 0.25, 0.25])
    assert np.allclose(
        (token_counts * fitted["rate"]) @ fitted["posteriors"], targets, rtol=1e-3
    )
    assert np.allclose(
        (token_counts * fitted["copies"]) @ fitted["posteriors"], targets, rtol=0.08
    )
    assert np.allclose(list(mixture.expected_tokens.values()), targets, rtol=1e-3)
    assert np.abs(np.subtract(fitted["copies"], fitted["rate"])).max() < 1

    resampled = mixing.resample(docs, mixture)
    assert Counter(rows_of(resampled.select("doc_id", "text"))) == +Counter(
        dict(zip(rows, fitted["copies"]))
    )
    assert_conflicting_columns_preserved(resampled)
    assert_no_python_udfs(resampled, capsys)


def test_sampling_rates_stay_within_bounds_when_target_is_infeasible(spark, classifier):
    mixture = mixing.fit_mixture(
        make_documents_df(spark, make_corpus()[:600]),
        classifier,
        {"news": 1, "law": 9},
        max_rate=2,
    )
    rates = [
        rate for _, rate in sorted(rows_of(mixture.rates.select("doc_id", "rate")))
    ]
    assert set(rates[9::10]) == {2.0} and max(rates[6::10]) < 1e-3 and min(rates) >= 0
    assert mixture.expected_tokens["law"] < mixture.target_tokens["law"] / 2
    assert mixture.expected_tokens["news"] == pytest.approx(
        mixture.target_tokens["news"], rel=1e-2
    )


def test_sampling_rates_cover_edge_cases_and_are_shared_by_duplicates(
    spark, classifier
):
    rows = make_edge_case_documents()
    docs = make_documents_df(spark, rows)
    mixture = mixing.fit_mixture(
        docs, classifier, {"news": 1, "code": 1, "law": 1}, budget=3
    )
    expected = [
        (doc_id, n_rows, len((text or "").encode().split()))
        for (doc_id, text), n_rows in Counter(rows).items()
    ]
    assert_same_rows(mixture.rates.select("doc_id", "n_rows", "n_tokens"), expected)
    assert_same_rows(
        mixture.rates.filter("n_tokens = 0").select("posteriors").distinct(),
        [(classifier.priors,)],
    )
    assert (
        mixing.resample(docs, mixture).count()
        == mixture.rates.selectExpr("sum(n_rows * copies)").first()[0]
    )


def test_empty_corpus_has_uniform_priors_and_no_rates(spark):
    docs = make_documents_df(spark, [])
    classifier = mixing.fit_domain_classifier(
        docs, make_df(spark, [], DOMAIN_LABELS_SCHEMA), ["news", "law"]
    )
    assert classifier.priors == (0.5, 0.5)
    assert (
        rows_of(mixing.resample(docs, mixing.fit_mixture(docs, classifier, {"law": 1})))
        == []
    )
    with pytest.raises(ValueError, match="weights"):
        mixing.fit_mixture(docs, classifier, {"poetry": 1})


def test_domain_mixture_query_matches_target_weights_by_true_language(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    language_by_id = dict(read_stored_rows(dataset_dir, "documents", "doc_id", "lang"))
    token_totals = Counter()
    for doc_id, n_tokens, rate in rows_of(
        queries.domain_mixture(spark, dataset_dir).select("doc_id", "n_tokens", "rate")
    ):
        token_totals[language_by_id.pop(doc_id)] += n_tokens * rate
    assert not language_by_id
    assert {
        lang: token_totals[lang] / token_totals.total() for lang in token_totals
    } == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
