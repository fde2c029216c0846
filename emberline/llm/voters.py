"""Lexicon and regex labelling functions that either label a text as toxic or abstain. Each may be noisy on its own."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.arrays import dictionary_encode_words, lengths_to_offsets, utf8_bytes

STEM_WILDCARD = "*"
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text as toxic if it matches the RE2 ``pattern`` or contains enough of the ``terms``.

    A term is a lowercase word, or a prefix followed by ``*``. The terms must match at least ``min_words`` distinct
    words, whose occurrences make up at least ``min_share`` of the text's word count.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_words: int = 1
    min_share: float = 0.0


def _lexicon(name: str, terms: str) -> LabellingFunction:
    return LabellingFunction(name, tuple(terms.split()))


# Common abusive terms by category, and writing patterns that correlate with abuse.
DEFAULT_LABELLING_FUNCTIONS = (
    _lexicon(
        "stupidity",
        "cretin dimwit dumb dumbass idiot idiotic idiots imbecile moron moronic morons stupid",
    ),
    _lexicon("contempt", "loser losers lowlife pathetic spineless useless worthless"),
    _lexicon(
        "dehumanising", "filth garbage parasite scum scumbag subhuman trash vermin"
    ),
    _lexicon("mockery", "buffoon clown clowns fool fools freak jerk"),
    _lexicon("disgust", "despicable disgusting repulsive revolting sickening"),
    _lexicon("profanity", "asshole* bastard* bitch* bullshit fuck* shit"),
    _lexicon(
        "other_languages",
        "abruti* abschaum arschloch connard* dummkopf estúpid* gilipollas idiota imbécil*",
    ),
    LabellingFunction(
        "name_calling",
        pattern=r"(?i)you(?:'re| are) (?:such an?|nothing but|a (?:complete|total|little)) ",
    ),
    LabellingFunction(
        "dismissal",
        pattern=r"(?i)shut up|get lost|go to hell|nobody likes you|i hate you",
    ),
    LabellingFunction(
        "threat",
        pattern=r"(?i)kill yourself|hope you die|(?:'ll|will|gonna) (?:kill|hurt|destroy) you",
    ),
    LabellingFunction("masked_word", pattern=r"[A-Za-z][*#$%]{2,}[A-Za-z]"),
    LabellingFunction("shouting", pattern=r"(?:[A-Z]{3,}[ ,.!?]+){4}"),
    LabellingFunction("exclaiming", pattern=r"[!?]{3}"),
)


def build_intensity_functions(
    lfs: Sequence[LabellingFunction],
) -> list[LabellingFunction]:
    """Build labelling functions over all terms to distinguish sustained abuse from an isolated match in a long text."""
    terms = tuple(sorted({term for lf in lfs for term in lf.terms}))
    return [
        LabellingFunction("recurring", terms, min_words=2, min_share=0.005),
        LabellingFunction("dense", terms, min_share=0.01),
        LabellingFunction("sustained", terms, min_words=2, min_share=0.01),
    ]


def encode_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract lowercase alphanumeric words and encode them with :func:`emberline.llm.arrays.dictionary_encode_words`."""
    data, offsets = utf8_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " "))
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACES)),
    ]
    return dictionary_encode_words(
        pa.Array.from_buffers(pa.string(), len(texts), buffers)
    )


def apply_labelling_functions(
    texts: pa.Array, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labelling function."""
    words, codes, word_counts = encode_normalised_words(texts)
    terms = {term for lf in lfs for term in lf.terms}
    terms_regex = "|".join(
        re.escape(term[:-1]) if term.endswith(STEM_WILDCARD) else f"{re.escape(term)}$"
        for term in terms
    )
    is_match = pc.match_substring_regex(words, f"^(?:{terms_regex or '$'})").to_numpy(
        zero_copy_only=False
    )
    codes_by_term = defaultdict(list)
    for code, word in zip(
        np.flatnonzero(is_match).tolist(), words.filter(is_match).to_pylist()
    ):
        stems = (
            word[:length] + STEM_WILDCARD for length in range(1, min(len(word), 64) + 1)
        )
        for term in terms.intersection([word, *stems]):
            codes_by_term[term].append(code)

    hits = np.flatnonzero(is_match[codes])
    hit_rows = lengths_to_offsets(word_counts).searchsorted(hits, side="right") - 1
    pairs, pair_counts = np.unique(
        hit_rows * len(words) + codes[hits], return_counts=True
    )
    rows, matched_codes = np.divmod(pairs, max(1, len(words)))
    votes = np.zeros((len(texts), len(lfs)), bool)
    for lf_index, lf in enumerate(lfs):
        in_lexicon = np.isin(
            matched_codes, [code for term in lf.terms for code in codes_by_term[term]]
        )
        has_min_words = (
            np.bincount(rows[in_lexicon], minlength=len(texts)) >= lf.min_words
        )
        votes[:, lf_index] = has_min_words & (
            np.bincount(rows[in_lexicon], pair_counts[in_lexicon], len(texts))
            >= lf.min_share * word_counts
        )
        if lf.pattern:
            votes[:, lf_index] |= (
                pc.match_substring_regex(texts, lf.pattern)
                .fill_null(False)
                .to_numpy(False)
            )
    return votes
