"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including columns
other than ``doc_id`` and ``text``. Empty input produces empty output. Models are fitted on the stored tables.

Run ``corpus_pipeline.py --tables FOLDER --output FOLDER`` to write the sequences or resume an interrupted run.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, length, lit

from emberline.llm import jaccard, lines, mixing, packing, queries, toxicity
from emberline.llm.corpus import WHITE_SPACE, temp_column_name
from emberline.session import build_session
from emberline.storage import SharedPath, draft_folder, new_scratch_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

# Fraction of the deduplicated tokens to train on. Leaves room to reach the target weights without oversampling.
TOKEN_BUDGET = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Only the text is scored, and null is treated as empty."""
    score_col = temp_column_name()
    scored_df = toxicity.score_toxicity(
        docs, queries.train_toxicity_model(spark, sf_dir), score_col
    )
    return scored_df.filter(col(score_col) < 0.5).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least ten documents, keeping the first occurrence, and recompute ``n_chars``.

    Documents that become blank are dropped. Documents that were already null or blank are left unchanged.
    """
    was_blank_col = temp_column_name()
    is_blank = coalesce(btrim("text", lit(WHITE_SPACE)) == "", lit(True))
    deduped_df = lines.apply_bitmaps(
        docs.withColumn(was_blank_col, is_blank),
        lines.build_keep_bitmaps(docs, keep_first=True),
    )
    filtered_df = deduped_df.filter(col(was_blank_col) | ~is_blank).drop(was_blank_col)
    return (
        filtered_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of near-duplicates. Texts without words are always kept."""
    return jaccard.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language weights. Texts without words are classified by the priors."""
    classifier = queries.fit_language_classifier(spark, sf_dir)
    mixture = mixing.fit_mixture(
        docs, classifier, queries.LANGUAGE_WEIGHTS, budget=TOKEN_BUDGET, max_rate=1.0
    )
    return mixing.resample(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2,048-token sequences. Null or empty text yields only the end-of-document id."""
    return queries.build_packing_layout(docs)


def assemble_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like :func:`pack_sequences`, but return each sequence's token ids instead of each chunk's position."""
    return packing.assemble(packing.pack(queries.build_token_chunks(docs)))


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    return apply_stages(spark, sf_dir, STAGES, new_scratch_path(spark, "corpus"))[
        "packing"
    ]


def apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage], output: SharedPath
) -> dict[str, DataFrame]:
    """Run the stages and return the input ``documents`` plus each result, keyed by its table name in ``output``.

    Tables are published only when complete, and existing ones are not recomputed. A rerun therefore resumes after
    the last completed stage, so use a new ``output`` when the documents or settings change.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    results = {"documents": docs}
    for name, stage in stages:
        table_path = output / name
        if not table_path.exists():
            with draft_folder(output) as staging_dir:
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    staging_dir.location.path
                )
                staging_dir.publish(table_path)
        docs = results[name] = spark.read.parquet(table_path.path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus's training sequences and intermediate stage outputs, and print their row counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a shared folder; name that of a stopped run to resume it",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    stages = [*STAGES[:-1], ("sequences", assemble_sequences)]
    for name, df in apply_stages(
        spark, args.tables, stages, SharedPath(spark, args.output)
    ).items():
        print(name, df.count())


if __name__ == "__main__":
    main()
