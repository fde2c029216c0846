"""Line-level deduplication across documents, using only built-in Spark expressions.

Lines are compared by 128-bit hash and the result is one run-length encoded bitmap per document, so no text is sorted.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    col,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from emberline.llm.corpus import (
    WHITE_SPACE,
    temp_column_name,
    text_hash,
    text_or_empty,
    join_document_records,
)
from emberline.storage import materialize

_DOCUMENT_KEYS = ("doc_id", "text_hash")
_HASH_COLUMNS = ("hash_high", "hash_low")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_length: int = 1,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_lines, n_dropped, keep_runs)`` for each document.

    Each line is normalised to a key by trimming ASCII whitespace and lower-casing A to Z. A line is dropped if its key
    has at least ``min_length`` characters and occurs in at least ``min_documents`` documents. ``keep_first`` retains
    the first occurrence by id and position. ``keep_runs`` alternates kept and dropped run lengths, starting with kept.

    A null or empty text counts as one empty line. Rows with the same id and text are one document. Null ids sort first.
    """
    lines = materialize(_hash_lines(docs, min_length))
    eligible_lines = lines.filter("has_key")
    # Both sides are materialized so that Spark can split join partitions skewed by a very common line.
    dropped = eligible_lines.join(
        materialize(_find_repeated_keys(eligible_lines, min_documents)),
        list(_HASH_COLUMNS),
    )
    if keep_first:
        dropped = dropped.filter(struct(*_DOCUMENT_KEYS, "position") != col("first"))

    all_docs = lines.filter("position = 0").select(*_DOCUMENT_KEYS, "n_lines")
    drop_positions = dropped.select(*_DOCUMENT_KEYS, "n_lines", "position").unionByName(
        all_docs, allowMissingColumns=True
    )
    drops_by_doc = drop_positions.groupBy(*_DOCUMENT_KEYS, "n_lines").agg(
        collect_set("position").alias("dropped")
    )
    return drops_by_doc.select(
        *_DOCUMENT_KEYS,
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        _run_lengths(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Remove dropped lines from ``text`` in every row. If ``counts`` is set, add ``n_lines`` and ``n_dropped``.

    Text with no dropped lines, including null text, is unchanged. Text with all lines dropped becomes empty.
    """
    bitmap_col = temp_column_name()
    bitmap = col(bitmap_col)
    keep_mask = flatten(
        transform(
            bitmap["keep_runs"], lambda length, i: array_repeat(i % 2 == 0, length)
        )
    )
    filtered_text = array_join(
        zip_with(_split_lines(), keep_mask, lambda line, keep: when(keep, line)), "\n"
    )
    columns = {
        "text": when(bitmap["n_dropped"] > 0, filtered_text).otherwise(col("text"))
    }
    if counts:
        columns |= {"n_lines": bitmap["n_lines"], "n_dropped": bitmap["n_dropped"]}
    return (
        join_document_records(docs, bitmaps, bitmap_col)
        .withColumns(columns)
        .drop(bitmap_col)
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII text."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    split_docs = docs.select(
        "doc_id", text_hash(), _split_lines().alias("lines")
    ).withColumn("n_lines", size("lines"))
    lines = split_docs.select(
        *_DOCUMENT_KEYS, "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    return trimmed.withColumn("key", _ascii_lower(col("line"))).select(
        *_DOCUMENT_KEYS,
        "n_lines",
        "position",
        (F.length("key") >= min_length).alias("has_key"),
        *(
            xxhash64(lit(seed), "key").alias(name)
            for seed, name in enumerate(_HASH_COLUMNS)
        ),
    )


def _find_repeated_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the line hashes found in at least ``min_documents`` documents, each with its first occurrence.

    Range partitioning by hash and document spreads a very common line across many partitions. Each partition streams
    its sorted rows, keeps each key's first occurrence per document, and emits one partial count per key.
    """
    partitioned = lines.select(
        *_HASH_COLUMNS, *_DOCUMENT_KEYS, "position"
    ).repartitionByRange(*_HASH_COLUMNS, *_DOCUMENT_KEYS)
    occurrence = row_number().over(
        Window.partitionBy(*_HASH_COLUMNS, *_DOCUMENT_KEYS).orderBy("position")
    )
    first_occurrences = partitioned.withColumn("occurrence", occurrence).filter(
        "occurrence = 1"
    )
    key_stats = first_occurrences.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.min(struct(*_DOCUMENT_KEYS, "position")).alias("first"),
    )
    return key_stats.filter(col("documents") >= min_documents).drop("documents")


def _run_lengths(dropped: Column, n_lines: Column) -> Column:
    """Encode the dropped line positions as alternating run lengths of kept and dropped lines."""
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = sort_array(
        concat(array_except(dropped, shifted), array_except(shifted, dropped))
    )
    return zip_with(
        array_append(boundaries, n_lines),
        array_prepend(boundaries, 0),
        lambda end, start: end - start,
    )
