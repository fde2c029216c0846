import random
from collections import defaultdict

import pytest

from emberline.llm import lines, queries
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_documents,
)


def compute_expected_cleaned_docs(rows, min_documents, keep_first):
    def normalize(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for position, line in enumerate((text or "").split("\n")):
            docs_by_line[normalize(line)].add((doc_id, text))
            first_occurrence.setdefault(normalize(line), (doc_id, text, position))
    for doc_id, text in rows:
        original_lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(original_lines)
            if not normalize(line)
            or len(docs_by_line[normalize(line)]) < min_documents
            or (
                keep_first
                and first_occurrence[normalize(line)] == (doc_id, text, position)
            )
        ]
        yield doc_id, text and "\n".join(retained_lines), len(original_lines), len(
            original_lines
        ) - len(retained_lines)


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (10, True), (1, True), (3, False)]
)
def test_removes_duplicate_lines(spark, capsys, min_documents, keep_first):
    rng = random.Random(1)
    common_lines = [
        "Menu",
        " menu\r",
        "MENU\x0b",
        "\xa0menu",
        "Été",
        "été",
        "ÉTé",
        "",
        "  ",
    ]
    common_lines += [f"line {n}" for n in range(25)]
    texts = [
        "\n".join(rng.choices(common_lines, k=rng.randint(1, 12))) for _ in range(50)
    ]
    long_text = "\n".join(f"own {n}" if n % 3 else "menu" for n in range(30_000))
    rows = [
        *enumerate([*texts, long_text]),
        (None, "menu\nunnamed"),
        *[(77, "again")] * 12,
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, rows)
    cleaned = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs, min_documents, keep_first), counts=True
    )
    expected = compute_expected_cleaned_docs(rows, min_documents, keep_first)
    assert_same_rows(cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert_conflicting_columns_preserved(cleaned)
    assert_no_python_udfs(cleaned, capsys)


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = make_documents_df(spark, [(1, "a\nb\nx\ny\nc"), (2, "x\nd\ny"), (3, None)])
    bitmaps = lines.build_keep_bitmaps(docs, min_documents=2).select(
        "doc_id", "keep_runs"
    )
    assert_same_rows(bitmaps, [(1, (2, 2, 1)), (2, (0, 1, 1, 1, 0)), (3, (1,))])


def test_empty_corpus_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert rows_of(lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs))) == []


def test_line_dedup_query_matches_reference_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert_same_rows(
        queries.line_dedup(spark, dataset_dir),
        run_sql(queries.LINE_DEDUP_SQL, dataset_dir),
    )
