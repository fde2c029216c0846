"""Test PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import personal_data, queries
from emberline.llm.bilstm_crf import BiLstmCrf
from emberline.llm.personal_patterns import KINDS, find_pattern_spans
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

FRAGMENTS = [
    *"a.@-+_ ()é0159",
    "255",
    "256",
    "0007",
    "x.y",
    "1.2.3",
    "4111111111111111",
    "4111 1111 ",
    "+12345678",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def compute_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_pii_value(rng, kind):
    template = {
        "email": f"{generate_text(rng, 1)}.##@{generate_text(rng, 1)}.example.org",
        "ip": rng.choice(["1##.##.#.1##", "##.1##.1##.##", "1#.#.##.#"]),
        "card": "#" * 16,
        "phone": "+1 (###) 555-####",
    }[kind]
    return re.sub("#", lambda _: rng.choice("0123456789"), template)


def embed_pii_in_text(rng, kind, value):
    prefix = f"{generate_text(rng, rng.randint(1, 200))} é🌡 "
    return f"{prefix}{value} {generate_text(rng, rng.randint(1, 100))}", (
        kind,
        len(prefix),
        len(prefix) + len(value),
    )


@pytest.fixture(scope="module")
def tagger(base_session):
    rng = random.Random(1)
    texts = [
        embed_pii_in_text(rng, kind, generate_pii_value(rng, kind))[0]
        for kind in KINDS * 50
    ]
    texts += [generate_text(rng, 99) for _ in range(300)]
    docs = make_documents_df(
        base_session, [*enumerate(texts), *make_edge_case_documents()]
    )
    return personal_data.fit_tagger(personal_data.label_by_patterns(docs))


@pytest.fixture
def network():
    allowed_transitions = np.array(
        [[True, True, False], [True, True, True], [True, True, True]]
    )
    network = BiLstmCrf(np.array([0, 0, 1, 1]), allowed_transitions, hidden=3, width=2)
    rng = np.random.default_rng(1)
    network.weights = {
        name: rng.normal(0, 1, values.shape) for name, values in network.weights.items()
    }
    return network


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, max_examples=1500)
def test_optimized_patterns_match_reference_patterns(text):
    assert find_pattern_spans(pa.array([text])).get(0, []) == compute_expected_spans(
        text
    )


def test_patterns_do_not_hang_on_long_character_runs():
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 5000}.1.2.3 a@b.c_d@e.f"
    assert [span.kind for span in find_pattern_spans(pa.array([text]))[0]] == [
        "email",
        "email",
        "ip",
    ]


def test_gradients_match_finite_differences(network):
    batch = np.array([[0, 3], [1, 2], [2, 2], [3, 0]]), np.array(
        [[0, 1], [1, 2], [2, 0], [0, 1]]
    )
    loss, gradients = network.loss_and_gradients(*batch)
    for name, values in network.weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (network.loss_and_gradients(*batch)[0] - loss) / 1e-6
            values[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradients[name][index], abs=1e-3)


def test_decode_returns_most_likely_path(network):
    symbols = np.random.default_rng(2).integers(0, 4, (4, 12))
    paths = [np.array(path)[:, None] for path in itertools.product(range(3), repeat=4)]
    for bias_offset in (0, 3):
        network.weights["bias"][0] += bias_offset
        for sequence, decoded in zip(symbols.T, network.decode(symbols).T):
            losses = np.array(
                [
                    network.loss_and_gradients(sequence[:, None], path)[0]
                    for path in paths
                ]
            )
            assert np.exp(-losses).sum() == pytest.approx(1)
            assert decoded.tolist() == paths[losses.argmin()].ravel().tolist()


@pytest.mark.parametrize("window, overlap", [(384, 64), (72, 48)])
def test_tagger_detects_held_out_spans_across_window_boundaries(
    tagger, window, overlap
):
    rng = random.Random(2)
    texts, spans = zip(
        *(
            embed_pii_in_text(rng, kind, generate_pii_value(rng, kind))
            for kind in KINDS * 100
        )
    )
    detected = tagger.spans(
        pa.array([*texts, *(generate_text(rng, 300) for _ in range(200))]),
        window,
        overlap,
    )
    assert sum(
        detected.get(row) == [span] for row, span in enumerate(spans)
    ) >= 0.95 * len(spans)
    assert max(detected) < len(texts)


def test_tagger_detects_pii_missed_by_patterns_and_ignores_non_pii_numbers(
    spark, tagger
):
    replacements = {
        "(202) 555-0147": "<PHONE>",
        "10[.]20[.]30[.]40": "<IP>",
        "4111 1111 1111 1112": "<CARD>",
    }
    replacements |= {
        non_pii: non_pii for non_pii in ("2024", "3.14", "2024-02-29", "1,250,000")
    }
    docs = make_documents_df(
        spark, enumerate(f"kalo mine {value} suta ri" for value in replacements)
    )
    detected = personal_data.find_personal_data(docs, tagger)
    assert detected.filter("exists(spans, span -> span.by_pattern)").isEmpty()
    expected = enumerate(
        f"kalo mine {replacement} suta ri" for replacement in replacements.values()
    )
    assert_same_rows(personal_data.redact(detected).select("doc_id", "text"), expected)


def test_redacts_span_at_end_of_long_text_and_preserves_edge_case_rows(spark, tagger):
    long_text = generate_text(random.Random(3), 500_000)
    rows = [(1, f"{long_text} 🌡 ka.12@lo.example.org"), (2, "ka@10.1.2.3 and 10.1.2.3")]
    redacted = personal_data.redact(
        personal_data.find_personal_data(
            make_documents_df(spark, rows + make_edge_case_documents()), tagger
        )
    )
    expected = [
        (1, f"{long_text} 🌡 <EMAIL>"),
        (2, "<EMAIL> and <IP>"),
        *make_edge_case_documents(),
    ]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(redacted)


def test_fit_tagger_handles_long_text_with_many_spans(spark):
    docs = make_documents_df(spark, [(1, "kalo mine 10.1.2.3 suta ri " * 50_000)])
    assert (
        personal_data.fit_tagger(personal_data.label_by_patterns(docs), steps=1)
        is not None
    )


def test_fit_tagger_returns_none_without_examples(spark):
    docs = make_documents_df(spark, [])
    assert personal_data.fit_tagger(personal_data.label_by_patterns(docs)) is None
    assert rows_of(personal_data.find_personal_data(docs, None)) == []


def test_personal_data_spans_query_matches_reference_patterns(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    texts = dict(read_stored_rows(dataset_dir, "documents", "doc_id", "text"))
    for doc_id, *counts, digest, serialized_spans in rows_of(
        queries.personal_data_spans(spark, dataset_dir)
    ):
        text = texts.pop(doc_id)
        expected_spans = [
            ":".join(map(str, span)) for span in compute_expected_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in serialized_spans.split(",") if span in expected_spans
        ] == expected_spans
        assert re.search("[0-9]{2}|@", text) or not serialized_spans
    assert not texts
