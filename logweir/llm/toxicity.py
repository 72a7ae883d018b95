"""Toxic span tagging and document scoring with a linear-chain conditional random field (Lafferty et al., ICML 2001).

Each word is tagged clean or toxic. Forward-backward computes each word's marginal probability of being toxic. Runs of
high-probability words form the toxic spans, and the two highest marginals are calibrated into the document score.
Scores depend only on the text.

Labels are usually document-level, so word labels are derived by weak supervision: a word in a toxic document is toxic
if the word or its prefix is a cue, meaning it occurs in toxic documents far more often than expected by chance. Cues
are detected either by document frequency or by the number of distinct contexts they appear in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64

from logweir.llm.arrays import flatten_binary, to_list_array, to_struct_array
from logweir.llm.chains import ForwardPass
from logweir.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    text_bytes,
    unpack_documents,
)
from logweir.llm.tasks import map_binary_column, row_ranges
from logweir.llm.words import NOT_ALPHANUMERIC, Words
from logweir.operators.joins import skew_join
from logweir.workspace import interim_tables

THRESHOLD = 0.7

_WEIGHT_BITS = 19
# The 64-bit multiplier for Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTES = (4, 5)
_BATCH_BYTES = 128 * 1024
# Minimum fraction of the labelled documents containing a cue that must be toxic.
_CUE_PRECISION = 0.7
# Number of most toxic words used to score a text; the second distinguishes abuse from a single isolated word.
_TOP_K_WORDS = 2


class Tagger(NamedTuple):
    """CRF parameters: hashed feature weights for the toxic tag, start weights and transition weights."""

    features: np.ndarray
    start: np.ndarray
    transition: np.ndarray

    def forward(self, feature_ids: np.ndarray, bounds: np.ndarray) -> ForwardPass:
        potentials = np.ones((2, feature_ids.shape[1]))
        potentials[1] = np.exp(
            self.features.take(feature_ids).sum(axis=0).clip(-50, 50)
        )
        return ForwardPass(
            np.exp(self.start),
            np.exp(self.transition),
            partial(potentials.take, axis=1),
            bounds,
        )

    def toxic_marginals(self, words: Words) -> np.ndarray:
        return (
            self.forward(feature_indices(words), words.bounds).posterior().of_state(1)
        )

    def gradient(
        self, feature_ids: np.ndarray, bounds: np.ndarray, tags: np.ndarray
    ) -> Tagger:
        """Compute the gradient of the tags' conditional log likelihood: observed minus expected counts."""
        expected = self.forward(feature_ids, bounds).posterior()
        text_starts = bounds[:-1][np.diff(bounds) > 0]
        tag_pairs = np.delete(2 * tags[:-1] + tags[1:], text_starts[1:] - 1)
        return Tagger(
            np.bincount(
                feature_ids.ravel(),
                np.tile(tags - expected.of_state(1), len(feature_ids)),
                len(self.features),
            ),
            np.bincount(tags[text_starts], minlength=2) - expected.starts,
            np.bincount(tag_pairs, minlength=4).reshape(2, 2) - expected.transitions,
        )


class ToxicityModel(NamedTuple):
    """A tagger plus calibration weights that map the top word-level log odds to document-level log odds."""

    tagger: Tagger
    slopes: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and toxic ``spans`` as zero-based character offsets.

        A text with no words, including a null text, gets no spans and the minimum score. Rows are scored independently,
        so ids may be null or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        return docs.select(
            "doc_id", self._verdict(docs.sparkSession).alias("verdict")
        ).select("doc_id", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
        scored = docs.select(
            struct("*").alias("doc"), self._verdict(docs.sparkSession).alias("verdict")
        )
        return unpack_documents(scored.filter(col("verdict.score") < threshold))

    def _verdict(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tagger, slopes, intercept = broadcast_model.value
            for words in (Words(batch, NOT_ALPHANUMERIC) for batch in batches):
                marginals = tagger.toxic_marginals(words)
                score = _logistic(
                    _top_k_log_odds(marginals, words) @ slopes + intercept
                )
                yield to_struct_array(
                    score=score, spans=_toxic_spans(words, marginals >= 0.5)
                )

        return map_binary_column(
            spark,
            text_bytes(),
            score_batches,
            "score DOUBLE, spans ARRAY<STRUCT<start INT, stop INT>>",
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 3000,
    sample_bytes: int = 8 * 1024**2,
    steps: int = 260,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``doc_id`` appears in ``labels`` with ``toxic`` 0 or 1.

    For each label, the sample holds at most ``sample_docs`` distinct, untruncated texts totalling at most
    ``sample_bytes``. Texts larger than 1/32 of that budget are sampled last, so a few cannot crowd out the rest.
    A text with both labels counts as toxic. With no toxic examples, the model flags nothing as toxic.
    Half of the gradient ``steps`` fit the final tagger; the rest fit two calibration taggers on half the texts each.
    """
    texts, toxic, sample_weights = _stratified_sample(
        docs, labels, sample_docs, sample_bytes
    )
    ranges = _batch_ranges(texts, 0, len(texts))

    def tokenize_batch(rows: slice) -> tuple[Words, np.ndarray]:
        """Return the words in a slice of the sample, along with the sample index of each word's text."""
        words = Words(texts[rows], NOT_ALPHANUMERIC)
        return words, words.text_of + rows.start

    cues = []
    if toxic.any():
        cues += _find_cues(map(tokenize_batch, ranges), toxic, sample_weights)
        cues += _find_diverse_context_cues(
            map(tokenize_batch, ranges), toxic, sample_weights
        )

    def fit(batch_ranges: list[slice], n_steps: int) -> Tagger:
        return fit_tagger(
            (words, np.isin(_cue_candidates(words), cues).any(axis=0) & toxic[text_ids])
            for words, text_ids in map(
                tokenize_batch, islice(cycle(batch_ranges), n_steps)
            )
        )

    # A tagger overfits its training texts, so calibrate on out-of-fold predictions.
    midpoint = len(texts) // 2
    folds = [
        _batch_ranges(texts, 0, midpoint),
        _batch_ranges(texts, midpoint, len(texts)),
    ]
    top_log_odds = [np.empty((0, _TOP_K_WORDS))]
    for holdout_fold, train_fold in zip(folds, reversed(folds)):
        fold_tagger = fit(train_fold, steps // 4)
        top_log_odds += [
            _top_k_log_odds(fold_tagger.toxic_marginals(words), words)
            for words, _ in map(tokenize_batch, holdout_fold)
        ]
    tagger = fit(ranges, steps // 2)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(
        tagger, *_calibrate(np.vstack(top_log_odds), toxic, sample_weights)
    )


def fit_tagger(
    batches: Iterable[tuple[Words, np.ndarray]], learning_rate: float = 1.0
) -> Tagger:
    """Maximise the likelihood of the given tags (true for toxic words) with one AdaGrad step per batch."""
    prior_weights = np.array([0.0, -7.0])
    tagger = Tagger(
        np.zeros(2**_WEIGHT_BITS), prior_weights.copy(), np.tile(prior_weights, (2, 1))
    )
    accumulators = [np.full_like(weights, 0.1) for weights in tagger]
    for words, tags in batches:
        gradients = tagger.gradient(
            feature_indices(words), words.bounds, tags.astype(np.int8)
        )
        for weights, accumulator, gradient in zip(tagger, accumulators, gradients):
            nonzero = np.nonzero(gradient != 0)
            accumulator[nonzero] += gradient[nonzero] ** 2
            weights[nonzero] += (
                learning_rate * gradient[nonzero] / np.sqrt(accumulator[nonzero])
            )
    return tagger


def feature_indices(words: Words) -> np.ndarray:
    """Hash each word's features to weight indices: the word, its prefixes, its suffix, and the adjacent words."""
    prev_hashes = np.roll(words.hashes, 1)
    next_hashes = np.roll(words.hashes, -1)
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    prev_hashes[text_starts], next_hashes[text_starts - 1] = 0, 0
    features = np.vstack(
        [_cue_candidates(words), _affixes(words, -3), prev_hashes + 1, next_hashes + 2]
    ).view(np.uint64)
    return (features * _GOLDEN_RATIO_MULTIPLIER >> 64 - _WEIGHT_BITS).astype(np.int32)


def _cue_candidates(words: Words) -> np.ndarray:
    return np.stack([words.hashes, *(_affixes(words, size) for size in _PREFIX_BYTES)])


def _affixes(words: Words, size: int) -> np.ndarray:
    """Pack ``size`` and each word's ``size``-byte prefix (or suffix, if negative) into a single integer."""
    data, bounds = flatten_binary(words.vocabulary)
    word_bytes = np.frombuffer(data, np.uint8)
    lengths = np.minimum(np.diff(bounds), abs(size))
    starts = bounds[:-1] if size > 0 else bounds[1:] - lengths
    affixes = np.full(len(lengths), size)
    for offset in range(abs(size)):
        affixes = affixes << 8 | word_bytes.take(starts + offset, mode="clip") * (
            offset < lengths
        )
    return affixes.take(words.codes)


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sampled texts, evenly interleaved by label, with their toxic labels and sample weights."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    doc_sizes = select_with_doc_key(
        docs,
        "doc_id",
        xxhash64("text").alias("draw"),
        length(text_bytes()).alias("size"),
    )
    sampled_rows = []
    is_oversized = col("size") > max_bytes // 32
    with interim_tables(docs.sparkSession) as interim:
        unique_docs = interim(
            skew_join(
                doc_sizes.filter(col("size") <= max_bytes), valid_labels, "doc_id"
            )
            .groupBy("draw", "size")
            .agg(
                F.max("toxic").alias("toxic"),
                F.min(struct(*DOC_KEY_COLUMNS)).alias("key"),
            )
        )
        for label, total in unique_docs.groupBy("toxic").count().collect():
            rows = (
                unique_docs.filter(col("toxic") == label)
                .orderBy(is_oversized, "draw")
                .limit(max_docs)
                .collect()
            )
            rows = [
                row
                for row, used_bytes in zip(rows, accumulate(row.size for row in rows))
                if used_bytes <= max_bytes
            ]
            sampled_rows += [(*row.key, bool(label), total / len(rows)) for row in rows]
    sampled_keys = docs.sparkSession.createDataFrame(
        sampled_rows, "doc_rank LONG, doc_tag LONG, toxic BOOLEAN, stands_for DOUBLE"
    )
    sampled_docs = (
        select_with_doc_key(docs, text_bytes().alias("text"))
        .join(broadcast(sampled_keys), DOC_KEY_COLUMNS)
        .distinct()
    )
    sample = sampled_docs.toArrow().sort_by(
        [("toxic", "ascending"), ("doc_tag", "ascending")]
    )
    relative_ranks = [
        (np.arange(size) + 0.5) / size
        for size in np.bincount(sample["toxic"].to_numpy(), minlength=2)
    ]
    sample = sample.take(np.argsort(np.concatenate(relative_ranks), kind="stable"))
    return (
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        sample["stands_for"].to_numpy(),
    )


def _batch_ranges(texts: pa.Array, start: int, stop: int) -> list[slice]:
    return [
        slice(start + rows.start, start + rows.stop)
        for rows in row_ranges(texts[start:stop], _BATCH_BYTES)
    ]


def _candidate_presence(
    batches: Iterable[tuple[Words, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct candidates, plus the candidate and text indices of each distinct (candidate, text) pair."""
    columns = ["cue", "text"]
    pairs = pa.concat_tables(
        pa.table([candidates, text_ids.astype(np.int32)], columns)
        .group_by(columns, use_threads=False)
        .aggregate([])
        for words, text_ids in batches
        for candidates in _cue_candidates(words)
    )
    encoded = pairs["cue"].dictionary_encode().combine_chunks()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        pairs["text"].to_numpy(),
    )


def _find_cues(
    batches: Iterable[tuple[Words, np.ndarray]],
    toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> list[int]:
    """Select the candidates that indicate toxic texts, based on document frequency.

    Near-duplicates of one toxic text make all of its rare words look toxic. A candidate is therefore credited only with
    texts not covered by the stronger cue it co-occurs with most often, or with texts not yet covered by any cue.
    """
    candidates, candidate_ids, text_ids = _candidate_presence(batches)
    pa.default_memory_pool().release_unused()
    in_toxic = toxic[text_ids]
    n_texts = np.bincount(candidate_ids)
    n_toxic = np.bincount(candidate_ids[in_toxic], minlength=len(candidates))
    weighted_toxic = n_toxic * sample_weights[toxic].max()
    weighted_clean = (n_texts - n_toxic) * sample_weights[~toxic].max(initial=0)
    precision = weighted_toxic / (weighted_toxic + weighted_clean)
    is_precise = (precision >= _CUE_PRECISION) & (n_toxic > 1)
    postings = np.flatnonzero(is_precise[candidate_ids] & in_toxic)
    postings = text_ids[postings[np.argsort(candidate_ids[postings], kind="stable")]]
    inverted_index = dict(
        zip(
            np.flatnonzero(is_precise),
            np.split(postings, np.cumsum(n_toxic[is_precise])),
        )
    )

    candidates_per_text = np.bincount(text_ids, minlength=len(toxic))
    n_comparisons = np.cumsum(np.bincount(n_texts)[::-1])[::-1]

    def is_significant(hits: int, misses: int, text_mask: np.ndarray) -> bool:
        """Check that fewer than 0.1 candidates at least this frequent are expected to hit ``text_mask`` this often."""
        hit_probability = candidates_per_text[text_mask].sum() / max(
            1, candidates_per_text[text_mask | ~toxic].sum()
        )
        log_combinations = np.log(
            np.arange(hits + 1, hits + misses + 1) / np.arange(1, misses + 1)
        ).sum()
        return (
            hits > 1
            and np.log(10 * n_comparisons[hits + misses])
            + log_combinations
            + hits * np.log(hit_probability)
            < 0
        )

    cues = []
    coverage = np.zeros((1, len(toxic)), bool)
    for candidate_id in sorted(
        inverted_index, key=lambda i: -n_toxic[i] * precision[i] ** 4
    ):
        matched_texts, misses = inverted_index[candidate_id], int(
            n_texts[candidate_id] - n_toxic[candidate_id]
        )
        uncovered = toxic & ~coverage[0]
        n_non_overlapping = len(matched_texts) - coverage[1:, matched_texts].sum(
            axis=1
        ).max(initial=0)
        is_standalone_cue = 4 * n_non_overlapping >= len(
            matched_texts
        ) and is_significant(len(matched_texts), misses, toxic)
        if is_standalone_cue or is_significant(
            uncovered[matched_texts].sum(), misses, uncovered
        ):
            cues.append(candidates[candidate_id])
            coverage = np.vstack([coverage, np.zeros(len(toxic), bool)])
            coverage[0, matched_texts] = coverage[-1, matched_texts] = True
    return cues


def _count_novel_contexts(
    batches: Iterable[tuple[Words, np.ndarray]], toxic: np.ndarray
) -> Iterator[pa.Table]:
    """Yield each candidate's ``toxic`` and ``clean`` occurrence counts, and the number of toxic ``texts`` involved.

    An occurrence counts only if both of the word's neighbours are new for that label, so near-duplicates add almost
    nothing. Words tend to repeat within a text, so each text contributes the square root of its count.
    """
    seen = np.zeros(1, np.int64)
    for words, text_ids in batches:
        bigrams, first_positions = np.unique(
            words.shingle_hashes(2) + toxic[text_ids], return_index=True
        )
        insertion_points = np.searchsorted(seen, bigrams)
        unseen = seen.take(insertion_points, mode="clip") != bigrams
        seen = np.insert(seen, insertion_points[unseen], bigrams[unseen])
        novel_positions = np.intersect1d(
            first_positions[unseen], first_positions[unseen] + 1, assume_unique=True
        )
        for candidates in _cue_candidates(words):
            cues, inverse = np.unique(candidates[novel_positions], return_inverse=True)
            pair_keys, counts = np.unique(
                inverse * len(toxic) + text_ids[novel_positions], return_counts=True
            )
            cue_ids, in_toxic = pair_keys // len(toxic), toxic[pair_keys % len(toxic)]
            weights = {
                "toxic": np.sqrt(counts) * in_toxic,
                "clean": np.sqrt(counts) * ~in_toxic,
                "texts": in_toxic,
            }
            sums = {
                name: np.bincount(cue_ids, weight).astype(np.float32)
                for name, weight in weights.items()
            }
            yield pa.table({"cue": cues, **sums})


def _find_diverse_context_cues(
    batches: Iterable[tuple[Words, np.ndarray]],
    toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> list[int]:
    """Select the candidates with enough distinct toxic contexts to be significant even if few texts contain them."""
    counts = pa.concat_tables(_count_novel_contexts(batches, toxic))
    candidates, candidate_ids = np.unique(counts["cue"].to_numpy(), return_inverse=True)
    hits, misses, n_texts = (
        np.bincount(candidate_ids, counts[name].to_numpy())
        for name in ("toxic", "clean", "texts")
    )
    if not hits.any() or not misses.any():
        return []
    weighted_toxic = hits * sample_weights[toxic].max()
    weighted_clean = misses * sample_weights[~toxic].max()
    total = hits + misses
    # By the Chernoff bound, the probability of a split this uneven arising by chance is at most exp(-divergence).
    divergence = sum(
        observed * np.log(observed.clip(1e-9) / total * total.sum() / observed.sum())
        for observed in (hits, misses)
    )
    n_comparisons = len(total) - np.searchsorted(np.sort(total), total)
    is_precise = (
        weighted_toxic >= _CUE_PRECISION * (weighted_toxic + weighted_clean)
    ) & (hits / hits.sum() > misses / misses.sum())
    return candidates[
        is_precise & (n_texts > 1) & (divergence > np.log(10 * n_comparisons))
    ].tolist()


def _top_k_log_odds(marginals: np.ndarray, words: Words) -> np.ndarray:
    """Return one row per text with the log odds of its most toxic words, in descending order."""
    top_probs = np.zeros((len(words.bounds) - 1, _TOP_K_WORDS))
    has_words = np.diff(words.bounds) > 0
    remaining = marginals.copy()
    text_starts = words.bounds[:-1][has_words]
    for max_probs in top_probs.T:
        max_probs[has_words] = np.maximum.reduceat(remaining, text_starts)
        max_positions = np.flatnonzero(remaining == max_probs[words.text_of])
        remaining[max_positions[np.searchsorted(max_positions, text_starts)]] = 0
    top_probs = top_probs.clip(1e-9, 1 - 1e-9)
    return np.log(top_probs) - np.log1p(-top_probs)


def _calibrate(
    top_log_odds: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select the Platt scaling with the lowest weighted error. Extra top words are used only if they reduce it."""
    scalings = [
        _fit_platt_scaling(top_log_odds * mask, toxic, sample_weights)
        for mask in np.tri(_TOP_K_WORDS)
    ]
    errors = [
        sample_weights
        @ ((_logistic(top_log_odds @ slopes + intercept) >= THRESHOLD) != toxic)
        for slopes, intercept in scalings
    ]
    return scalings[np.argmin(errors)]


def _fit_platt_scaling(
    top_log_odds: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling with damped Newton steps, regularised towards the top word's uncalibrated log odds.

    A more toxic word must never lower the score, so negative slopes are clamped to 0.
    """
    inputs = np.column_stack([top_log_odds, np.ones(len(top_log_odds))])
    identity = np.eye(_TOP_K_WORDS + 1)
    coefs = identity[0].copy()
    weights = sample_weights * len(toxic) / max(1.0, sample_weights.sum())
    for _ in range(100):
        predicted = _logistic(inputs @ coefs)
        gradient = inputs.T @ (weights * (toxic - predicted)) - (coefs - identity[0])
        hessian = (inputs.T * weights * predicted * (1 - predicted)) @ inputs + identity
        is_free = np.append((coefs > 0)[:-1] | (gradient > 0)[:-1], True)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefs[is_free] += step / max(1.0, 4 * np.abs(step).max())
        coefs[:-1] = coefs[:-1].clip(0)
    return coefs[:-1], float(coefs[-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _toxic_spans(words: Words, is_toxic: np.ndarray) -> pa.Array:
    """Return the character spans of consecutive toxic words in each text."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_toxic[1:] & is_toxic[:-1]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_toxic & ~continues_span[:-1])
    start, stop = words.character_spans(
        first_words, np.flatnonzero(is_toxic & ~continues_span[1:]) + 1
    )
    return to_list_array(
        to_struct_array(start=start, stop=stop),
        np.searchsorted(first_words, words.bounds),
    )
