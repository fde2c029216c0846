"""Small test corpora. All texts and vectors defined here are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, label INT"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

# Names that collide with the operators' own columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "text_hash",
    "label",
    "words",
    "word",
    "lines",
    "line",
    "position",
    "size",
    "node",
    "root",
    "owner",
    "bucket",
    "first",
    "count",
    "rows",
    "copies",
    "rate",
    "weight",
    "vector",
    "block",
    "ballot",
    "a.b",
    "two words",
)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po da fe"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build documents covering null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\r\n ",
        "\n",
        "x",
        "É🌡 冷\x00\x0b\x1c\xa0z",
        generate_text(rng, 60_000),
        "y" * 50_000,
        duplicate_text,
    ]
    last_id = first_id + len(texts) - 1
    id_edge_cases = [
        (last_id, duplicate_text),
        (last_id, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), "lowest id"),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def make_edge_case_vectors(dim: int, first_id: int = 9000) -> list[tuple]:
    invalid_vectors = [
        [invalid_value] + [1.0] * (dim - 1)
        for invalid_value in (None, math.nan, -math.inf)
    ]
    vectors = [None, [0.0] * dim, [], *invalid_vectors, [0.5], [0.25] * (dim + 2)]
    return [*enumerate(vectors, first_id), (first_id + 6, [0.5]), (None, [9.0] * dim)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame that includes the conflicting columns, each set to its own name."""
    return with_conflicting_columns(make_df(spark, list(rows), DOCUMENTS_SCHEMA))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    table = result_df.limit(1).toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert not any(name.startswith("_") for name in table.column_names)
    assert all(
        table[name].to_pylist() == [name]
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_no_python_udfs(result_df: DataFrame, capsys) -> None:
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
