"""A fixed-size Bloom filter for dropping non-matching rows before the shuffle of an exact join.

The filter takes 64-bit hashes and uses at most 2**20 64-bit words regardless of input size, so it is always safe to
broadcast. Beyond roughly ten million hashes the false positive rate climbs, leaving more work to the downstream join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from logweir.operators.joins import skew_join

_WORDS = 2**20
# Offsets within a hash of the two 6-bit fields that select its filter bits.
_BIT_SHIFTS = (40, 52)


def bloom_semi_join(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Return the rows whose hash ``column`` appears in ``members``, possibly with false positives."""
    return _bloom_join(rows, members, column, "left_semi")


def bloom_anti_join(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Return the rows that :func:`bloom_semi_join` filters out."""
    return _bloom_join(rows, members, column, "left_anti")


def exact_semi_join(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Prefilter with the Bloom filter, then semi-join to remove false positives. ``members`` is read twice."""
    return skew_join(
        bloom_semi_join(rows, members, column),
        members.select(column),
        column,
        "left_semi",
    )


class BloomFilter:
    """A NumPy-backed version of the same filter, for use in Python tasks."""

    def __init__(self, members: DataFrame, column: str):
        nonzero_words = _build_filter_words(members, column).toArrow()
        self._words = np.zeros(_WORDS, np.int64)
        self._words[nonzero_words["filter_word"].to_numpy()] = nonzero_words[
            "filter_bits"
        ].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self._words.take(hashes & (_WORDS - 1))
        first_bit, second_bit = (
            words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS
        )
        return (first_bit & second_bit & 1).astype(bool)


def _bloom_join(
    rows: DataFrame, members: DataFrame, column: str, how: str
) -> DataFrame:
    words = broadcast(_build_filter_words(members, column))
    bits_match = col("filter_bits").bitwiseAND(_bit_mask(column)) == _bit_mask(column)
    return rows.join(
        words, (_word_index(column) == col("filter_word")) & bits_match, how
    )


def _build_filter_words(members: DataFrame, column: str) -> DataFrame:
    return members.groupBy(_word_index(column).alias("filter_word")).agg(
        bit_or(_bit_mask(column)).alias("filter_bits")
    )


def _word_index(column: str) -> Column:
    return col(column).bitwiseAND(_WORDS - 1)


def _bit_mask(column: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
