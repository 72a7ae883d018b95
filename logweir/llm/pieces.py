"""A tokenization cache that encodes each distinct chunk of text only once.

Byte-level BPE pre-tokenizes text with :data:`SPLIT_PATTERN` and never merges across the splits. Some of those splits
can be detected from two adjacent bytes. Splitting there gives roughly word-sized chunks, which repeat frequently.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import to_binary_array, flatten_binary, hash_values

# The pre-tokenization pattern of the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def _build_split_table() -> np.ndarray:
    """Build a byte-pair lookup table: bit 0 if the pattern always splits between the two, bit 1 if before the first."""
    letters = list(string.ascii_letters.encode())
    other_ascii = [code for code in range(128) if code not in letters]
    # Bytes C2 and E1 to E3 are excluded because they are also UTF-8 lead bytes of non-ASCII whitespace.
    non_whitespace = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    split_flags = np.zeros((256, 256), np.uint8)
    split_flags[np.ix_(letters, other_ascii)] = 1
    split_flags[ord(" "), non_whitespace] = 2
    split_flags[ord("\n"), non_whitespace] = 3
    return split_flags.ravel()


_SPLIT_TABLE = _build_split_table()

# Maps a list of chunks to the packed token ids of each.
EncodeFunction = Callable[[list[bytes]], Iterable[bytes]]


class ChunkCache:
    """A cache of chunks and their packed token ids, stored in two flat arrays with a sorted hash index.

    When the arrays exceed ``capacity`` bytes, the most recently added half is evicted, since those chunks are rarer.
    """

    def __init__(self, capacity: int = 40 * 1024**2):
        self._capacity = capacity
        self._stretches = self._ids = pa.array([b""])
        self._hashes = hash_values(self._stretches)
        self._entries = np.zeros(1, np.int32)

    def encode(
        self,
        texts: pa.Array,
        encode_fn: EncodeFunction,
        unsplit_indices: Iterable[int] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and their offsets. Texts at ``unsplit_indices`` are encoded as one chunk."""
        data, text_offsets = flatten_binary(texts)
        split_offsets = _find_split_offsets(
            np.frombuffer(data, np.uint8), text_offsets, unsplit_indices
        )
        chunks = to_binary_array(data, split_offsets).dictionary_encode()
        entries = self._find_or_add(chunks.dictionary.cast(pa.binary()), encode_fn)
        ids, id_offsets = flatten_binary(
            self._ids.take(entries).cast(pa.large_binary()).take(chunks.indices)
        )
        self._shrink()
        # Release the old cache buffers, which are too small for later allocations to reuse.
        pa.default_memory_pool().release_unused()
        return (
            np.frombuffer(ids, TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _find_or_add(self, chunks: pa.Array, encode_fn: EncodeFunction) -> np.ndarray:
        hashes = hash_values(chunks)
        hash_order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.intp)
        positions[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        entries = self._entries.take(positions, mode="clip")
        is_miss = pc.not_equal(self._stretches.take(entries), chunks).to_numpy(
            zero_copy_only=False
        )
        misses = hash_order[is_miss[hash_order]]
        new_chunks = chunks.take(misses)
        ids = pa.array(
            encode_fn(new_chunks.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )

        entries[misses] = len(self._stretches) + np.arange(len(misses))
        self._stretches = pa.concat_arrays([self._stretches, new_chunks])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return entries

    def _shrink(self) -> None:
        while (
            len(self._ids) > 1
            and self._stretches.nbytes + self._ids.nbytes > self._capacity
        ):
            half = len(self._ids) // 2
            self._stretches, self._ids = self._stretches[:half], self._ids[:half]
            self._hashes, self._entries = (
                self._hashes[self._entries < half],
                self._entries[self._entries < half],
            )


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, unsplit_indices: Iterable[int]
) -> np.ndarray:
    split_flags = _SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = split_flags & 1
    is_split[:-2] |= split_flags > 1
    # Don't split before a text's last byte: the next byte belongs to another text, so that pair is meaningless.
    is_split[text_offsets - 1] = False
    for index in unsplit_indices:
        is_split[text_offsets[index] : text_offsets[index + 1]] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
