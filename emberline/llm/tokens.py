"""Text tokenization within a Spark task."""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from emberline.llm.arrays import (
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

_MAX_CACHED_WORDS = 600_000
_TEXTS_PER_CALL = 512
# A rare token used as a delimiter between words in one tokenizer call, to mark where each word's ids end.
_DIVIDER = "^"
_LETTER, _SIGN = 1, 2
_BYTE_KINDS = bytes(
    _LETTER * (chr(n) in string.ascii_letters) + _SIGN * (chr(n) in "!#$%&*,.:;?")
    for n in range(256)
)


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from a file. The directory defaults to ``$TOKENIZER_DIR``."""
    return (Path(directory or os.environ["TOKENIZER_DIR"]) / filename).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Caches token ids per word. Requires a tokenizer that drops whitespace and splits on it and on punctuation."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._divider_ids, _ = self._encode_each([_DIVIDER])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, word_counts = dictionary_encode_words(
            _separate_punctuation(texts)
        )
        cache_indices = self._entries_of(words)
        starts = self._bounds[cache_indices][codes]
        lengths = (self._bounds[cache_indices + 1] - self._bounds[cache_indices])[codes]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        # The cache is the larger side, so build the hash table on the input words and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        batches = (
            new_words[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(new_words) + 1, _TEXTS_PER_CALL)
        )
        ids, lengths = zip(
            *(self._encode_together(batch.to_pylist()) for batch in batches)
        )
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(np.concatenate(lengths))
        )
        self._ids = np.concatenate([self._ids, *ids])
        return cache_indices

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string to avoid per-word overhead, or individually if any contains the delimiter."""
        ids, _ = self._encode_each([f" {_DIVIDER} ".join([*words, ""])])
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation, so punctuated forms of a word share a cache entry."""
    data, offsets = utf8_bytes(texts)
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    punct_positions = 1 + np.flatnonzero((kinds[:-1] == _LETTER) & (kinds[1:] == _SIGN))
    buffers = [
        None,
        pa.py_buffer(offsets + punct_positions.searchsorted(offsets)),
        pa.py_buffer(np.insert(data, punct_positions, 0x20)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
