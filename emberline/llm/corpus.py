"""Column expressions and join helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from emberline.storage import materialize, new_scratch_path, working_folder

Materializer = Callable[[DataFrame], DataFrame]

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Broadcast threshold for tables with a few fixed-width columns. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 1_000_000
_ROWS_PER_FILE = 250_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless a size is already configured. This saves about 100 MB per task."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 << 20)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character is several times faster than splitting on a character class.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def text_hash() -> Column:
    """Hash the text. Together with ``doc_id``, this identifies a document even if ids are null or not unique."""
    return xxhash64("text").alias("text_hash")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if its row count is within the limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes to a new scratch folder on shared storage. Its tables are deleted on exit."""
    with working_folder(new_scratch_path(spark, "intermediate")) as folder:
        yield lambda rows: materialize(rows, folder / uuid.uuid4().hex)


def in_few_files(materializer: Materializer, n_rows: int) -> Materializer:
    """Wrap ``materializer`` to repartition narrow tables of about ``n_rows`` rows, avoiding many small files."""
    return lambda rows: materializer(rows.repartition(n_rows // _ROWS_PER_FILE + 1))


def join_document_records(docs: DataFrame, records: DataFrame, name: str) -> DataFrame:
    """Left join ``records`` on ``doc_id`` and ``text_hash`` as the struct column ``name``, null if unmatched."""
    record = col(name)
    join_condition = col("doc_id").eqNullSafe(record["doc_id"]) & (
        xxhash64("text") == record["text_hash"]
    )
    return docs.join(
        records.select(struct(*records.columns).alias(name)), join_condition, "left"
    )


def sample_by_lowest_hash(rows: DataFrame, hash_col: Column, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest ``hash_col``, a 64-bit hash that must be distinct per row.

    A plain limit would send ``count`` rows from every partition to one task, so rows are first filtered by a hash
    threshold that passes about twice as many as needed.
    """
    fraction = min(1.0, (2 * count + 100) / max(1, rows.count()))
    return (
        rows.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col, *rows.columns)
        .limit(count)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_rows`` rows of ``labels(doc_id, label)``, sampled by id hash.

    Label rows with a null in either column are dropped. If several documents share an id, only one is used.
    """
    id_hash = xxhash64("doc_id")
    sampled = sample_by_lowest_hash(
        materialize(labels.select("doc_id", "label").dropna().distinct()),
        id_hash,
        max_rows,
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
