"""A hidden Markov language model trained with Baum-Welch on a full corpus, plus an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Hidden states emit symbols. The
end token and each frequent word have their own symbol. Any other word is drawn from its suffix bucket's symbol, in
proportion to its training count plus one, so every corpus word has its own probability and unseen words have a nonzero
one. Word counts stay in a DataFrame; only a lexicon and matrices of bounded size are collected to the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from logweir.llm.arrays import (
    to_binary_array,
    flatten_binary,
    to_list_array,
    segment_sums,
    to_struct_array,
)
from logweir.llm.chains import ForwardPass
from logweir.llm.documents import text_bytes
from logweir.llm.tasks import map_partition_batches, map_binary_column, iter_slices
from logweir.llm.words import Words
from logweir.operators.joins import skew_join
from logweir.workspace import checkpoint, interim_tables

# Symbol ids are assigned in this order: hashed suffix buckets, the end token, then the frequent words.
_SUFFIX_BUCKETS = 1024
_SUFFIX_BYTES = 3
_END_SYMBOL = _SUFFIX_BUCKETS
_SYMBOL_DTYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 400_000
# Added to every expected count to avoid zero probabilities.
_PSEUDO_COUNT = 0.1


class HiddenMarkov(NamedTuple):
    """An HMM's start, transition and emission parameters, as probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalised(self) -> HiddenMarkov:
        smoothed = [counts + _PSEUDO_COUNT for counts in self]
        return HiddenMarkov(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in smoothed)
        )

    def forward(self, symbols: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        emission = np.ascontiguousarray(self.emission)
        return ForwardPass(
            self.start,
            self.transition,
            lambda idx: emission.take(symbols.take(idx), axis=1),
            offsets,
        )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``, descending; the first ``n_frequent`` have their own symbols.

    ``ending_totals`` holds each suffix bucket's normalizer: the add-one counts of all other corpus words in the bucket,
    plus one for unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    n_frequent: int
    ending_totals: np.ndarray

    def read(
        self, texts: Iterator[pa.Array]
    ) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Yield each batch's words, their lexicon indices (-1 if missing) and their symbols."""
        for words in map(Words, texts):
            distinct = words.vocabulary.to_numpy(zero_copy_only=False)
            indices = np.fromiter(
                map(self._place_of.get, distinct, repeat(-1)), np.int64, len(distinct)
            )
            symbols = self._symbols.take(indices)
            symbols[indices < 0] = _hash_suffixes(distinct[indices < 0])
            yield words, indices.take(words.codes), symbols.take(words.codes)

    @cached_property
    def _place_of(self) -> dict[bytes, int]:
        return {
            word: index
            for index, word in enumerate(self.words.to_numpy(zero_copy_only=False))
        }

    @cached_property
    def _symbols(self) -> np.ndarray:
        """The symbol of each lexicon word, with a trailing placeholder for index -1."""
        buckets = _hash_suffixes(islice(self._place_of, self.n_frequent, None))
        return np.concatenate(
            [_END_SYMBOL + 1 + np.arange(self.n_frequent), buckets, [0]]
        ).astype(_SYMBOL_DTYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A model from :func:`train_language_model`. ``history`` holds the corpus log10 likelihood before each update."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast[Lexicon]
    chain: HiddenMarkov
    history: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        The scores are the text's exact log10 probability under the unigram baseline and under the HMM. A null or
        empty text consists of the end token only. Counts for words outside the lexicon are looked up with a join.
        Rows are scored independently, so ids may be null or duplicated. Other columns are ignored, and empty input
        returns an empty result.
        """
        scored = checkpoint(self._without_unlisted_words(docs))
        min_lexicon_count = int(
            self.lexicon.value.counts.min(initial=np.iinfo(np.int64).max)
        )
        unlisted = scored.select("row", explode("unlisted").alias("word"))
        corrections = (
            skew_join(
                unlisted,
                self.word_counts.filter(col("uses") < min_lexicon_count),
                "word",
            )
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(col("uses") + 1)).alias("more_weight"),
            )
        )
        extra_weight = zeroifnull("more_weight")
        weight = col("weight") + extra_weight + np.log10(self.n_texts + 1).item()
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + zeroifnull("more_known") + min(self.n_texts, 1)).alias(
                "n_known"
            ),
            (
                weight
                - col("n_tokens") * np.log10(self.n_tokens + self.n_distinct + 1).item()
            ).alias("base_score"),
            (col("score") + extra_weight).alias("score"),
        )

    def _without_unlisted_words(self, docs: DataFrame) -> DataFrame:
        """Score documents treating out-of-lexicon words as unseen, and return those words in ``unlisted``."""
        lexicon_bc = self.lexicon
        hmm_bc = docs.sparkSession.sparkContext.broadcast(self.chain)

        def score_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = lexicon_bc.value
            log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
            for words, indices, symbols in lexicon.read(texts):
                word_weights = log_counts[indices]
                bucket_weights = np.log10(lexicon.ending_totals).take(
                    symbols, mode="clip"
                )
                word_log_probs = np.where(
                    symbols < _SUFFIX_BUCKETS, word_weights - bucket_weights, 0
                )
                hmm_log_probs = hmm_bc.value.forward(
                    *_append_end_symbols(symbols, words.bounds)
                ).log_weights / np.log(10)
                unlisted = np.flatnonzero(indices < 0)
                unlisted_offsets = np.searchsorted(unlisted, words.bounds)
                yield to_struct_array(
                    n_tokens=np.diff(words.bounds) + 1,
                    n_listed=np.diff(words.bounds - unlisted_offsets),
                    weight=segment_sums(word_weights, words.bounds),
                    score=hmm_log_probs + segment_sums(word_log_probs, words.bounds),
                    unlisted=to_list_array(
                        words.vocabulary.take(words.codes[unlisted]), unlisted_offsets
                    ),
                )

        schema = "n_tokens BIGINT, n_listed BIGINT, weight DOUBLE, score DOUBLE, unlisted ARRAY<BINARY>"
        scored = docs.select(
            "doc_id",
            map_binary_column(
                docs.sparkSession, text_bytes(), score_batches, schema
            ).alias("scored"),
        )
        return scored.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
        )


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    frequent_words: int = 16_000,
    min_count: int = 5,
    lexicon_words: int = 400_000,
    seed: int = 1,
) -> LanguageModel:
    """Count all words in ``docs`` and run ``iterations`` Baum-Welch passes over the full text of every document.

    Up to ``frequent_words`` words that occur at least ``min_count`` times get their own symbol. Up to ``lexicon_words``
    are broadcast with their counts. Duplicate rows are each counted. Empty input gives a model in which all symbols
    are equally likely.
    """
    if not frequent_words <= min(
        lexicon_words, np.iinfo(_SYMBOL_DTYPE).max - _END_SYMBOL
    ):
        raise ValueError(
            "The frequent words must fit into the lexicon and into 16-bit symbols."
        )
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    word_counts = checkpoint(
        map_partition_batches(texts, _count_words, "word BINARY, uses BIGINT")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    suffix_bucket = (
        crc32(substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % _SUFFIX_BUCKETS
    )
    bucket_tokens, bucket_words = np.zeros((2, _SUFFIX_BUCKETS), np.int64)
    for bucket, counts, words in (
        word_counts.groupBy(suffix_bucket).agg(F.sum("uses"), count("*")).collect()
    ):
        bucket_tokens[bucket], bucket_words[bucket] = counts, words
    n_texts = texts.count()
    n_tokens = int(bucket_tokens.sum()) + n_texts
    n_distinct = int(bucket_words.sum()) + min(n_texts, 1)

    words, counts = _most_frequent_words(word_counts, lexicon_words)
    n_frequent = min(frequent_words, int(np.count_nonzero(counts >= min_count)))
    frequent_word_buckets = _hash_suffixes(words[:n_frequent].to_pylist())
    np.subtract.at(bucket_tokens, frequent_word_buckets, counts[:n_frequent])
    np.subtract.at(bucket_words, frequent_word_buckets, 1)
    lexicon_bc = spark.sparkContext.broadcast(
        Lexicon(words, counts, n_frequent, bucket_tokens + bucket_words + 1)
    )

    def to_symbols(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_words, _, symbols in lexicon_bc.value.read(batches):
            yield to_binary_array(*_append_end_symbols(symbols, batch_words.bounds))

    hmm = _initialize_hmm(
        np.concatenate([bucket_tokens, [n_texts], counts[:n_frequent]]), states, seed
    )
    history = []
    with interim_tables(spark) as materialize:
        sequences = materialize(
            texts.select(
                map_binary_column(spark, col("text"), to_symbols, "BINARY").alias(
                    "symbols"
                )
            )
        )
        for _ in range(iterations):
            expected, log_likelihood = _expected_counts(sequences, hmm)
            hmm = expected.normalised()
            history.append(log_likelihood)
    return LanguageModel(
        word_counts, n_texts, n_tokens, n_distinct, lexicon_bc, hmm, tuple(history)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for words in map(Words, iter_slices(batch[0] for batch in batches)):
        yield {"word": words.vocabulary, "uses": np.bincount(words.codes)}


def _most_frequent_words(
    word_counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect all words at or above a count threshold, chosen so that at most ``limit`` qualify.

    The threshold comes from a histogram, which avoids sorting the whole table.
    """
    count_bin = floor(log2("uses") * 8)
    min_bin, remaining = float("inf"), limit
    for bin_index, n_words in sorted(
        word_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) < 0:
            break
        min_bin = bin_index
    top_words = (
        word_counts.filter(count_bin >= min_bin)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    return top_words["word"].combine_chunks(), top_words["uses"].to_numpy()


def _hash_suffixes(words) -> np.ndarray:
    return (
        np.array([zlib.crc32(word[-_SUFFIX_BYTES:]) for word in words], np.int64)
        % _SUFFIX_BUCKETS
    )


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], _END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def _initialize_hmm(symbol_counts: np.ndarray, states: int, seed: int) -> HiddenMarkov:
    """Initialize sticky states with randomly perturbed emissions, which quickly converge to languages and topics."""
    noise = (
        np.random.default_rng(seed)
        .dirichlet(np.full(states, 2.0), len(symbol_counts))
        .T
    )
    return HiddenMarkov(
        np.ones(states), 10.0 * states * np.eye(states), symbol_counts * noise
    ).normalised()


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkov
) -> tuple[HiddenMarkov, float]:
    """Run the E-step and return the expected counts and the log10 likelihood.

    Each partition accumulates one matrix with a column per state, and Spark sums the matrices by row. The rows hold
    the log10 likelihood, the start counts, the transitions from each state, and the emissions of each symbol.
    """
    states, n_symbols = hmm.emission.shape
    shape = (2 + states + n_symbols, states)
    state_cols = [f"state_{state}" for state in range(states)]
    # Single precision halves memory traffic, and its rounding error is far below the noise in the counts.
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(
        HiddenMarkov(*(param.astype(np.float32) for param in hmm))
    )

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = np.zeros(shape)
        # Sort by length so that sequences of similar length are processed together without being split.
        sorted_batches = (
            batch[0].take(pc.sort_indices(pc.binary_length(batch[0])))
            for batch in batches
        )
        for batch_slice in iter_slices(
            sorted_batches, _TOKENS_PER_BATCH * _SYMBOL_DTYPE.itemsize
        ):
            data, offsets = flatten_binary(batch_slice)
            symbols = np.frombuffer(data, _SYMBOL_DTYPE).astype(np.intp)
            forward_pass = hmm_bc.value.forward(
                symbols, offsets // _SYMBOL_DTYPE.itemsize
            )
            posterior = forward_pass.posterior()
            emitted = symbols.take(posterior.positions)
            emissions = np.column_stack(
                [
                    np.bincount(emitted, marginal, n_symbols)
                    for marginal in posterior.marginals
                ]
            )
            sums[0, 0] += forward_pass.log_weights.sum() / np.log(10)
            sums[1:] += np.vstack([posterior.starts, posterior.transitions, emissions])
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield {"row": nonzero_rows, **dict(zip(state_cols, sums[nonzero_rows].T))}

    schema = ", ".join(["row BIGINT", *(f"{name} DOUBLE" for name in state_cols)])
    rows, *columns = (
        map_partition_batches(sequences, accumulate_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    hmm_bc.destroy()
    sums = np.zeros(shape)
    sums[rows.to_numpy()] = np.column_stack(columns)
    return HiddenMarkov(
        sums[1], sums[2 : 2 + states], sums[2 + states :].T.copy()
    ), float(sums[0, 0])
