"""Detect and redact personal data (PII) using validated regex matches and a trained tagger for formats they miss."""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.arrays import chunk_slices, text_chunks
from emberline.llm.corpus import sample_labelled_docs
from emberline.llm.personal_patterns import KINDS, Span, find_pattern_spans
from emberline.llm.span_tagger import EXAMPLE_LENGTH, SpanTagger

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SNIPPET_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "rarity": pa.int32(),
    }
)
# Downsampling factor for snippets at random offsets, relative to those anchored on a span or a digit.
_PLAIN_RARITY = 8
_span_start = attrgetter("start")


def label_by_patterns(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Weakly label a document sample with regex matches, returning ``(text, spans)`` for training without annotations.

    Checksums are skipped because a neural network cannot learn them, so it also learns to detect mistyped card numbers.
    """
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", lit(0).alias("label")), max_documents
    )
    return sample.select("text", _detect_spans(None, checksums=False).alias("spans"))


def fit_tagger(
    labelled: DataFrame, max_snippets: int = 6000, steps: int = 400
) -> SpanTagger | None:
    """Train on at most ``max_snippets`` snippets of ``labelled(text, spans)``. Return None if they contain no spans.

    ``spans`` is an array of structs with ``kind``, ``start`` and ``end``. Snippets are extracted around spans, around
    each text's first digit and, less often, at random offsets.
    """
    snippets = labelled.select("text", "spans").mapInArrow(
        _extract_snippets, from_arrow_schema(_SNIPPET_SCHEMA)
    )
    priority = pmod(xxhash64("text"), lit(1 << 40)) * col("rarity")
    sample = snippets.orderBy(priority).limit(max_snippets).collect()
    examples = [(text, [Span(*span) for span in spans]) for text, spans, _ in sample]
    return SpanTagger(examples, steps) if any(spans for _, spans in examples) else None


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, by_pattern)`` structs, sorted by kind and then start.

    Offsets are zero-based, end-exclusive and measured in code points. All validated regex matches are included, plus
    any tagger spans that do not overlap them. Null or empty text has no spans. No shuffle is required.
    """
    return docs.withColumn("spans", _detect_spans(tagger))


def redact(tagged_docs: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``<EMAIL>``. Overlapping spans share one placeholder."""
    fields = ("start", "end", "kind")
    sorted_spans = sort_array(
        transform("spans", lambda s: struct(*(s[name].alias(name) for name in fields)))
    )

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return tagged_docs.withColumn("text", mask_texts("text", sorted_spans)).drop(
        "spans"
    )


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        snippets = []
        for text, labels in zip(
            chunk["text"].fill_null("").to_pylist(), chunk["spans"].to_pylist()
        ):
            spans = [
                Span(span["kind"], span["start"], span["end"])
                for span in labels or ()
                if span["kind"] in KINDS
            ]
            spans.sort(key=_span_start)
            anchors = {zlib.crc32(text.encode()) % max(1, len(text)): _PLAIN_RARITY}
            if first_digit := re.search("[0-9]", text):
                anchors[first_digit.start()] = 1
            for anchor, rarity in (anchors | {span.start: 1 for span in spans}).items():
                begin, end = (
                    max(0, anchor - EXAMPLE_LENGTH // 2),
                    anchor + EXAMPLE_LENGTH,
                )
                nearby = slice(
                    *(
                        bisect_left(spans, pos, key=_span_start)
                        for pos in (begin - EXAMPLE_LENGTH, end)
                    )
                )
                rebased = [
                    (kind, start - begin, stop - begin)
                    for kind, start, stop in spans[nearby]
                    if stop > begin
                ]
                snippets.append(
                    {"text": text[begin:end], "spans": rebased, "rarity": rarity}
                )
        yield pa.RecordBatch.from_pylist(snippets, _SNIPPET_SCHEMA)


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])


def _detect_spans(tagger: SpanTagger | None, checksums: bool = True) -> Column:
    @arrow_udf(_SPANS_TYPE)
    def detect_pii_spans(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in (texts[chunk_slice] for chunk_slice in chunk_slices(texts)):
            pattern_spans, tagger_spans = find_pattern_spans(chunk, checksums), (
                tagger.spans(chunk) if tagger else {}
            )
            rows += [
                _merge_spans(pattern_spans.get(row, []), tagger_spans.get(row, []))
                for row in range(len(chunk))
            ]
        return pa.array(
            rows, pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()}))
        )

    return detect_pii_spans("text")


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[tuple]:
    covered = bytearray(max((span.end for span in pattern_spans), default=0))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\x01" * (end - start)
    extra_spans = [
        (*span, False)
        for span in tagger_spans
        if 1 not in covered[span.start : span.end]
    ]
    return sorted(
        [*((*span, True) for span in pattern_spans), *extra_spans],
        key=lambda s: (KINDS.index(s[0]), s[1]),
    )
