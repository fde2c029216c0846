"""Regex patterns and validators for common personal data (PII) formats."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class _Pattern:
    # Prefilter regex that matches part of every full match. Arrow evaluates it quickly over a whole batch.
    sign: str
    # Full regex, written to scan long alphanumeric runs only once. A match counts only if its last group matched.
    shape: str
    fits: Callable[[str], bool] = bool
    checks_out: Callable[[str], bool] = bool


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = _digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


_PATTERNS = {
    "email": _Pattern(
        "@[A-Za-z0-9-]", r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": _Pattern(
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        _has_valid_octets,
    ),
    "card": _Pattern(
        "[0-9]([ -]?[0-9]){12}",
        "([0-9](?:[ -]?[0-9])++)",
        lambda text: 13 <= len(_digits(text)) <= 19,
        _passes_luhn,
    ),
    "phone": _Pattern(
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}


# What each kind must contain regardless of format: an "@" or "at" separator, or a minimum number of digits.
_PLAUSIBILITY_PATTERNS = {
    "email": r"\w\W*(?:@|\bat\b)\W*\w",
    "ip": r"[0-9]\W+(?:[0-9]+\W+){2}[0-9]",
    "card": r"(?:[0-9]\W*){12}",
    "phone": r"(?:[0-9]\W*){7}",
}


def is_plausible(span: Span, text: str) -> bool:
    """Return whether a span meets its kind's minimum requirements and is not part of a longer word or number."""
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    match = re.search(
        _PLAUSIBILITY_PATTERNS[span.kind], text[span.start : span.end], re.IGNORECASE
    )
    return bool(match) and not any(map(str.isalnum, adjacent_chars))


def find_pattern_spans(
    texts: pa.Array, checksums: bool = True
) -> dict[int, list[Span]]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, keyed by row index."""
    spans_by_row: dict[int, list[Span]] = {}
    for kind, pattern in _PATTERNS.items():
        regex = re.compile(pattern.shape)
        is_candidate = (
            pc.match_substring_regex(texts, pattern.sign)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for row in np.flatnonzero(is_candidate).tolist():
            for match in regex.finditer(texts[row].as_py()):
                if (
                    match.lastindex
                    and pattern.fits(match[0])
                    and (not checksums or pattern.checks_out(match[0]))
                ):
                    spans_by_row.setdefault(row, []).append(Span(kind, *match.span()))
    return spans_by_row
