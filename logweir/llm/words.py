"""Tokenize a batch of texts without creating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    hash_values,
    segment_ids,
)

WHITE_SPACE = string.whitespace.encode()
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd 64-bit multiplier of Knuth's linear congruential generator.
_HASH_MULTIPLIER = 6364136223846793005


class Words:
    """The words of ``texts``, split on ``separators``, ASCII-lowercased and indexed consecutively across texts.

    Text ``i`` contains words ``bounds[i]:bounds[i + 1]``. Word ``j`` is ``vocabulary[codes[j]]`` and occupies
    bytes ``starts[j]:stops[j]`` of ``data``, the concatenated texts.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_bounds = flatten_binary(texts)
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        word_bytes = self.data.translate(bytes(range(256)).lower(), separators)
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return hash_values(self.vocabulary).take(self.codes)

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word. Only valid at positions returned by :meth:`fit`."""
        hashes = self.hashes.copy()
        for offset in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes[:-offset] += self.hashes[offset:]
        return hashes

    def fit(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Keep the start positions whose ``size``-word shingle stays within a single text."""
        return positions[positions + size <= self.bounds[self.text_of[positions] + 1]]

    def byte_spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word range ``[first, stop)``, relative to its text."""
        text_start = self.text_bounds[self.text_of[first]]
        return self.starts[first] - text_start, self.stops[stop - 1] - text_start

    def character_spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each word range ``[first, stop)``, relative to its text."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)
        offsets = np.stack(
            [
                self.text_bounds[self.text_of[first]],
                self.starts[first],
                self.stops[stop - 1],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(continuations, offsets)
        return start - text_start, end - text_start
