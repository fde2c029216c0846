"""Test the pipeline stages from raw documents to packed sequences. The injected texts are synthetic."""

import os
import random
import zlib
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from emberline.llm.queries import build_packing_layout, read_corpus_table
from emberline.storage import SharedPath, materialize
from tests.compare import rows_of
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    rng = random.Random(1)
    original = generate_text(rng, 200)
    footer = "Subscribe to our newsletter"
    injected_rows = [
        (5000, f"{generate_text(rng, 40)} idiot worthless scum"),
        *((5100 + n, f"{generate_text(rng, 40)}\n{footer}") for n in range(10)),
        (5110, footer),
        (5200, original),
        (5201, f"{original} and more"),
    ]
    extra_docs = make_documents_df(
        spark, injected_rows + make_edge_case_documents()
    ).drop(*CONFLICTING_COLUMNS)
    docs = with_conflicting_columns(
        read_corpus_table(spark, dataset_dir, "documents").unionByName(
            extra_docs, allowMissingColumns=True
        )
    )
    expected_dtypes, texts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, dataset_dir))
        assert docs.dtypes == expected_dtypes
        assert_conflicting_columns_preserved(docs)
        texts_by_stage[name] = dict(rows_of(docs.select("doc_id", "text")))

    non_toxic, line_deduped, doc_deduped, resampled = texts_by_stage.values()
    assert set(resampled) < set(doc_deduped) < set(line_deduped) < set(non_toxic)
    assert 5000 not in non_toxic and set(
        dict(injected_rows[1:] + make_edge_case_documents())
    ) <= set(non_toxic)
    assert [
        doc_id for doc_id, text in line_deduped.items() if footer in (text or "")
    ] == [5100] and 5110 not in line_deduped
    assert (
        5200 in doc_deduped
        and 5201 not in doc_deduped
        and set(dict(make_edge_case_documents())) <= set(doc_deduped)
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, dataset_dir)
    assert packed.filter("piece = 0").count() == docs.count()


def test_empty_tables_produce_no_sequences(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    make_documents_df(spark, [(1, "one"), (2, "two"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = tmp_path / "output"

    def run_filter_stages(**conditions):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        return corpus_pipeline.apply_stages(
            spark, str(tmp_path), stages, SharedPath(spark, str(output_dir))
        )

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_filter_stages(first="doc_id > 1", second=failing_condition)
    assert [path.name for path in output_dir.iterdir()] == ["first"]
    assert rows_of(
        run_filter_stages(first=failing_condition, second="doc_id < 3")[
            "second"
        ].select("doc_id")
    ) == [(2,)]


def test_cli_writes_all_tokens_from_mixing_stage(spark, data_dir, tmp_path, capsys):
    corpus_pipeline.main(["--tables", f"{data_dir}/sf0.001", "--output", str(tmp_path)])
    resampled, sequences = (
        spark.read.parquet(str(tmp_path / name)) for name in ("mixing", "sequences")
    )
    assert capsys.readouterr().out.splitlines()[-2:] == [
        f"mixing {resampled.count()}",
        f"sequences {sequences.count()}",
    ]
    checksums = [
        (zlib.crc32(ids[4 * start : 4 * end]),)
        for _, ids, offsets in sequences.collect()
        for start, end in pairwise([*offsets, len(ids) // 4])
    ]
    assert checksums and sorted(checksums) == sorted(
        rows_of(build_packing_layout(resampled).select("ids_crc32"))
    )
    assert sequences.filter("length(ids) > 4 * 2048").isEmpty()
