"""Character-level BiLSTM-CRF tagger that detects PII spans in texts of any length, trained on labelled snippets."""

import itertools
import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    utf8_bytes,
)
from emberline.llm.bilstm_crf import BiLstmCrf
from emberline.llm.personal_patterns import KINDS, Span, is_plausible

WINDOW = 384
OVERLAP = 64
EXAMPLE_LENGTH = 80
_WINDOWS_PER_BATCH = 512
_EXAMPLES_PER_BATCH = 48
_PADDING = "\n"

# Non-PII number formats, added to training as negative examples because a corpus may contain too few.
_NON_PII_NUMBERS = (
    "0",
    "00",
    "000",
    "0000",
    "00000",
    "000000",
    "0.0",
    "0.0.0",
    "v0.00.0",
    "00.00",
    "$00.00",
    "0,000",
    "0,000,000",
    "00%",
    "+00",
    "(0000)",
    "[00]",
    "00:00",
    "00:00:00",
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "0000-0000",
    "@",
)

Snippet = tuple[str, Sequence[Span]]


def _symbol_class(symbol: int) -> int:
    """Classify a symbol as lowercase, uppercase, whitespace or other. Symbols common in PII each get their own class."""
    character = (
        chr(symbol) if symbol < 0x80 else "#" if symbol in (0xC2, 0xE2, 0xF0) else "a"
    )
    if character in "0@.+-()[]":
        return 4 + "0@.+-()[]".index(character)
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isspace() else 3
    )


def _encode_symbols(data: np.ndarray) -> np.ndarray:
    """Encode each UTF-8 code point as its leading byte, normalising all digits to ``0``."""
    normalised = data.tobytes().translate(
        bytes.maketrans(b"123456789", b"0" * 9), bytes(range(0x80, 0xC0))
    )
    return np.frombuffer(normalised, np.uint8)


class SpanTagger:
    """Assigns BIO tags to characters: outside (0), or beginning (2k + 1) or inside (2k + 2) a span of kind k."""

    def __init__(self, snippets: Sequence[Snippet], steps: int, seed: int = 0):
        tags = np.arange(2 * len(KINDS) + 1)
        is_inside = (tags > 0) & (tags % 2 == 0)
        allowed_transitions = ~is_inside | ((tags[:, None] + 1) // 2 == (tags + 1) // 2)
        self._network = BiLstmCrf(
            np.array([_symbol_class(symbol) for symbol in range(256)]),
            allowed_transitions,
            seed=seed,
        )
        self._network.train(_training_batches(snippets, random.Random(seed)), steps)

    def spans(
        self, texts: pa.Array, window: int = WINDOW, overlap: int = OVERLAP
    ) -> dict[int, list[Span]]:
        """Return plausible spans by row index. Each text is tagged in full using sliding windows, which are merged."""
        data, _ = utf8_bytes(texts)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
        stride = window - overlap
        offsets = lengths_to_offsets(lengths)
        window_counts = np.where(
            lengths > 0, np.maximum(1, -(-(lengths - overlap) // stride)), 0
        )
        rows = lengths_to_segment_ids(window_counts)
        starts = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        valid_lengths = np.minimum(window, lengths[rows] - starts)

        padded = np.append(_encode_symbols(data), np.zeros(window, np.uint8))
        windows = np.lib.stride_tricks.sliding_window_view(padded, window)[
            offsets[rows] + starts
        ]
        windows[np.arange(window) >= valid_lengths[:, None]] = ord(_PADDING)
        tags = np.empty(windows.shape, np.int8)
        for batch in np.array_split(
            np.arange(len(windows)), len(windows) // _WINDOWS_PER_BATCH + 1
        ):
            tags[batch] = self._network.decode(
                np.ascontiguousarray(windows[batch].T, np.intp)
            ).T
        return _decode_spans(
            _merge_window_tags(tags, rows, valid_lengths, overlap), offsets, texts
        )


def _merge_window_tags(
    tags: np.ndarray, rows: np.ndarray, valid_lengths: np.ndarray, overlap: int
) -> np.ndarray:
    """Merge each text's windows into one tag sequence, so a span can cross any number of window boundaries.

    Adjacent windows are spliced where their tags agree, as close as possible to the middle of the overlap. Both have
    the most context there, and the splice introduces no tag transition that neither window predicted.
    """
    stride = tags.shape[1] - overlap
    positions = np.arange(tags.shape[1], dtype=np.int32)
    left = np.flatnonzero(rows[:-1] == rows[1:])
    is_mismatch = tags[left, stride:] != tags[left + 1, :overlap]
    split_points = (
        np.abs(positions[:overlap] - overlap // 2) + overlap * is_mismatch
    ).argmin(axis=1)
    starts = np.zeros(len(rows), np.int32)
    ends = valid_lengths.astype(np.int32)
    ends[left], starts[left + 1] = stride + split_points, split_points
    return tags[(positions >= starts[:, None]) & (positions < ends[:, None])]


def _decode_spans(
    tag_sequence: np.ndarray, offsets: np.ndarray, texts: pa.Array
) -> dict[int, list[Span]]:
    positions = np.flatnonzero(tag_sequence)
    tags = tag_sequence[positions]
    rows = offsets.searchsorted(positions, side="right") - 1
    kinds = (tags - 1) // 2
    is_start = (tags % 2 == 1) | (np.diff(positions, prepend=-2) > 1)
    is_start |= (np.diff(rows, prepend=-1) > 0) | (np.diff(kinds, prepend=-1) != 0)
    spans_by_row: dict[int, list[Span]] = {}
    for first, end in itertools.pairwise(
        [*np.flatnonzero(is_start).tolist(), len(positions)]
    ):
        start = int(positions[first] - offsets[rows[first]])
        spans_by_row.setdefault(int(rows[first]), []).append(
            Span(KINDS[kinds[first]], start, start + end - first)
        )
    for row, spans in spans_by_row.items():
        text = texts[row].as_py()
        spans[:] = [span for span in spans if is_plausible(span, text)]
    return {row: spans for row, spans in spans_by_row.items() if spans}


def _spelling_variants(kind: str, value: str) -> list[str]:
    """Return alternative formats and obfuscations of a PII value, most of which its regex would miss."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        local_part, _, domain = value.partition("@")
        simplified = f"{re.sub('[^A-Za-z]', '', local_part) or local_part}@{'.'.join(domain.split('.')[-2:])}"
        separators = (("@", "."), (" [at] ", " [dot] "), ("(at)", "."), ("[at]", "."))
        return [
            address.replace(".", dot).replace("@", at)
            for address in (value, simplified)
            for at, dot in separators
        ]
    if kind == "ip":
        return [value.replace(".", "[.]"), re.sub(r"[0-9]+\.[0-9]+$", "0.0", value)]
    if kind == "card":
        return [
            separator.join(re.findall(".{1,4}", digits))
            for separator in ("", " ", "-", ".")
        ]
    area = digits[-10:-7]
    office = digits[-7:-4]
    line = digits[-4:]
    return [
        f"({area}) {office}-{line}",
        f"{area}-{office}-{line}",
        f"+{digits}",
        f"+00 {area} {office} {line}",
    ]


def _span_tags(kind: str, length: int) -> list[int]:
    begin_tag = 2 * KINDS.index(kind) + 1
    return [begin_tag] + [begin_tag + 1] * (length - 1)


def _training_batches(
    snippets: Sequence[Snippet], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random snippet crops, many augmented with a PII value, a variant of one or a non-PII number."""
    tagged_snippets, values_by_kind = [], {}
    for text, spans in snippets:
        tags = [0] * len(text)
        for kind, start, end in spans:
            clipped_start = max(start, 0)
            clipped_end = min(end, len(text))
            if clipped_start < clipped_end and not any(tags[clipped_start:clipped_end]):
                tags[clipped_start:clipped_end] = _span_tags(kind, clipped_end - start)[
                    clipped_start - start :
                ]
                if (clipped_start, clipped_end) == (start, end):
                    values_by_kind.setdefault(kind, []).append(text[start:end])
        tagged_snippets.append((text, tags))

    def sample_example() -> tuple[str, list[int]]:
        text, tags = rng.choice(tagged_snippets)
        start = rng.randint(0, max(0, len(text) - EXAMPLE_LENGTH * 3 // 4))
        text, tags = (
            text[start : start + EXAMPLE_LENGTH],
            tags[start : start + EXAMPLE_LENGTH],
        )
        insertion_points = [
            i
            for i in range(min(len(text), EXAMPLE_LENGTH // 2))
            if text[i] == " " and not tags[i]
        ]
        if insertion_points and (draw := rng.random()) < 0.7:
            if draw < 0.45 and values_by_kind:
                kind = rng.choice(list(values_by_kind))
                value = rng.choice(values_by_kind[kind])
                value = rng.choice(
                    [value, value, *filter(None, _spelling_variants(kind, value))]
                )
                value_tags = _span_tags(kind, len(value))
            else:
                value = rng.choice(_NON_PII_NUMBERS)
                value_tags = [0] * len(value)
            insert_at = rng.choice(insertion_points)
            suffix = rng.choice(["", "", "", ".", ",", _PADDING * 8])
            text = f"{text[:insert_at]} {value}{suffix}{text[insert_at:]}"
            tags = (
                tags[:insert_at]
                + [0]
                + value_tags
                + [0] * len(suffix)
                + tags[insert_at:]
            )
            if rng.random() < 0.1:
                text, tags = text[insert_at + 1 :], tags[insert_at + 1 :]
        return (
            text[:EXAMPLE_LENGTH].ljust(EXAMPLE_LENGTH, _PADDING),
            (tags + [0] * EXAMPLE_LENGTH)[:EXAMPLE_LENGTH],
        )

    while True:
        texts, tags = zip(*(sample_example() for _ in range(_EXAMPLES_PER_BATCH)))
        symbols = _encode_symbols(
            np.frombuffer("".join(texts).encode(), np.uint8)
        ).reshape(len(texts), -1)
        yield np.ascontiguousarray(symbols.T, np.intp), np.array(tags).T
