"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000), with random access."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.pieces import TOKEN_ID_DTYPE


class Grammar(NamedTuple):
    """A compressed symbol ``sequence``. The lowest symbol ids map to the token ids in ``terminals``; each nonterminal
    has a row in ``rules`` with the two earlier symbols it expands to. ``lengths`` holds each symbol's token count.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, using ``lengths`` to expand only the symbols covering that range."""
        offsets = np.concatenate(
            ([0], np.cumsum(self.lengths.take(self.sequence), dtype=np.int64))
        )
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:end]
        positions = offsets[first:end] - offsets[first]
        leaves = np.empty(offsets[end] - offsets[first], symbols.dtype)
        while len(symbols):
            leaves[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols.take(nonterminal_idx).astype(np.intp) - len(self.terminals),
                axis=0,
            ).T
            positions = positions.take(nonterminal_idx)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.terminals.take(
            leaves[start - offsets[first] : stop - offsets[first]]
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian integers: 16-bit for symbols if they all fit, otherwise 32-bit."""
        dtypes = (TOKEN_ID_DTYPE, _symbol_type(len(self.lengths))) * 2
        return {
            name: values.astype(dtype).tobytes()
            for name, values, dtype in zip(self._fields, self, dtypes)
        }

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        symbol_dtype = _symbol_type(len(lengths) // TOKEN_ID_DTYPE.itemsize)
        return cls(
            np.frombuffer(terminals, TOKEN_ID_DTYPE),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, TOKEN_ID_DTYPE),
            np.frombuffer(sequence, symbol_dtype),
        )


def compress(
    token_ids: np.ndarray, min_uses: int = 5, min_gain: float = 0.03
) -> Grammar:
    """Replace frequent pairs with new symbols until a round's relative length reduction is at most ``min_gain``.

    Each round replaces every occurrence of a pair that is more frequent than the two pairs it overlaps, which locally
    matches replacing one pair at a time. A rule takes as much space as four symbols, hence the ``min_uses`` threshold.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype(TOKEN_ID_DTYPE)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(len(terminals), np.uint32)
    while len(sequence) > 1:
        prev_length = len(sequence)
        sequence, pairs = _replace_pairs(sequence, len(lengths), min_uses)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])
        if prev_length - len(sequence) <= min_gain * prev_length:
            break
    return Grammar(terminals, rules, lengths, sequence)


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and the pair each new symbol expands to."""
    pairs = (
        sequence[:-1].astype(np.uint32 if n_symbols <= 2**16 else np.uint64) * n_symbols
        + sequence[1:]
    )
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent_idx = np.flatnonzero(counts >= min_uses)
    frequent_pairs = unique_pairs[
        frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]
    ]
    rank = (
        pc.index_in(pa.array(pairs), pa.array(frequent_pairs))
        .fill_null(len(frequent_pairs))
        .to_numpy()
    )

    # All pairs in a run of identical symbols have the same rank, so break ties in favor of even positions.
    priority = np.full(len(sequence) + 1, 2 * len(frequent_pairs) + 2, np.int32)
    priority[1:-1] = 2 * rank
    priority[2::2] += 1
    replace_idx = np.flatnonzero(
        (priority[1:-1] < np.minimum(priority[:-2], priority[2:]))
        & (rank < len(frequent_pairs))
    )
    rank = rank.take(replace_idx).astype(np.intp)
    meets_min_uses = np.bincount(rank, minlength=len(frequent_pairs)) >= min_uses
    replace_mask = meets_min_uses.take(rank)
    replace_idx = replace_idx.compress(replace_mask)

    sequence[replace_idx] = (
        n_symbols - 1 + np.cumsum(meets_min_uses, dtype=np.uint32)
    ).take(rank.compress(replace_mask))
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][replace_idx] = False
    return sequence.compress(keep_mask), np.column_stack(
        np.divmod(frequent_pairs[meets_min_uses], n_symbols)
    ).astype(np.uint32)


def _symbol_type(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols <= 2**16 else "<u4")
