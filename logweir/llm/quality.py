"""Quality filters with statistically guaranteed cutoffs, based on Learn then Test (Angelopoulos et al., 2021).

Two fixed base rules reject short and repetitive texts. Every other rule rejects a text whose signal exceeds the cutoff
for its stratum. Half of the labelled texts are used to fit increasingly strict candidate sets of cutoffs. The other
half is held out: a set is accepted only if the exact binomial bound on its holdout false rejection rate is low enough.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from logweir.llm.documents import text_bytes
from logweir.llm.tasks import map_binary_column, ship_library
from logweir.operators.joins import skew_join
from logweir.workspace import checkpoint, interim_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# SQL expression for each rule's signal. Values range from 0 to 1, and higher is worse.
SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_NON_WORD_START_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
# Signals are quantized to this many steps when generating candidate cutoffs.
_STEPS = 1000
# For each candidate set of cutoffs, the fraction of the false rejection budget that a single rule may use.
_STRICTNESS_LEVELS = [0.0, 0.01, 0.03, 0.1, 0.2, 0.4]


class TextCounts(NamedTuple):
    """Per-text statistics. Words are split on ASCII whitespace and lines on LF; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_digits: int
    n_capitals: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int

    @classmethod
    def of(cls, text: bytes) -> TextCounts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        char_classes = (
            _SYMBOLS,
            string.digits.encode(),
            string.ascii_uppercase.encode(),
        )
        return cls(
            len(words),
            len(text.translate(None, _NON_WORD_START_BYTES)),
            *(len(text) - len(text.translate(None, chars)) for chars in char_classes),
            len(lines),
            len(lines) - len(set(lines)),
            _count_words_in_repeated_trigrams(words),
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Run :func:`measure`, :func:`calibrate` and :func:`apply_cutoffs` in order, scanning the texts once.

    Every row is evaluated, including duplicates and rows with a null id; null or empty text fails the base rules.
    Without labels, only the base rules apply. Other columns are ignored, and empty input returns an empty result.
    """
    metrics = checkpoint(measure(docs, stratum))
    return apply_cutoffs(
        metrics, calibrate(metrics, labels, max_false_rejection, alpha)
    )


def measure(docs: DataFrame, stratum: Column | str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, the :class:`TextCounts` fields and ``base_failed`` for each row.

    Null or empty text has zero counts and fails the base rules. A null stratum becomes ``''``.
    """
    arrow_type = pa.struct([(name, pa.int64()) for name in TextCounts._fields])

    def compute_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(
                [TextCounts.of(text) for text in batch.to_pylist()], arrow_type
            )

    schema = ", ".join(f"{name} BIGINT" for name in TextCounts._fields)
    metrics = docs.select(
        "doc_id",
        concat_ws("", stratum).alias("stratum"),
        xxhash64("text").alias("text_hash"),
        map_binary_column(
            docs.sparkSession, text_bytes(), compute_counts, schema
        ).alias("counts"),
    ).select("doc_id", "stratum", "text_hash", "counts.*")
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics.withColumn("base_failed", expr(fails_base_rules))


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Return the per-rule ``cutoffs`` and their holdout ``false_rejection_bound`` for each ``stratum``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); rows with other values are ignored. Duplicate
    texts are not independent samples, so they count once, as good if any copy is good. With probability at least
    ``1 - alpha``, no stratum rejects more than ``max_false_rejection`` of its good texts that pass the base rules.
    ``alpha`` is split across strata (Bonferroni correction). Within a stratum the candidate sets are nested, so
    fixed-sequence testing needs no further correction and any passing set is valid; the one with the fewest errors is
    selected. Strata with too few labels to meet the bound are omitted.
    """
    with interim_tables(metrics.sparkSession) as materialize:
        valid_labels = (
            labels.select("doc_id", col("quality").cast("int"))
            .filter("quality IN (0, 1)")
            .distinct()
        )
        labelled = materialize(
            skew_join(metrics.filter("NOT base_failed"), valid_labels, "doc_id")
            .groupBy("stratum", "text_hash", *TextCounts._fields)
            .agg(F.max("quality").alias("good"))
            .select(
                "stratum",
                "good",
                _signals().alias("signals"),
                expr("pmod(text_hash, 2) = 1 AS held_out"),
            )
        )
        candidates = materialize(
            _candidate_cutoffs(labelled.filter("NOT held_out"), max_false_rejection)
        )
        stratum_alpha = alpha / max(1, candidates.select("stratum").distinct().count())
        ship_library(metrics.sparkSession)

        @arrow_udf("DOUBLE")
        def upper_bound_udf(failures: pa.Array, trials: pa.Array) -> pa.Array:
            outcomes = zip(failures.to_pylist(), trials.to_pylist())
            return pa.array(
                [binomial_upper_bound(*outcome, stratum_alpha) for outcome in outcomes],
                pa.float64(),
            )

        holdout_results = (
            skew_join(labelled.filter("held_out"), candidates, "stratum")
            .withColumn("rejected", size(_violated_rules(col("signals"))) > 0)
            .groupBy("stratum", "strictness")
            .agg(
                expr("count_if(good = 1) AS holdout_good"),
                expr("count_if(good = 1 AND rejected) AS holdout_rejected"),
                expr("count_if(rejected = (good = 1)) AS errors"),
            )
            .withColumn(
                "false_rejection_bound",
                upper_bound_udf("holdout_rejected", "holdout_good"),
            )
        )
        passing = holdout_results.filter(
            col("false_rejection_bound") <= max_false_rejection
        )
        result_struct = struct(
            "cutoffs", "holdout_good", "holdout_rejected", "false_rejection_bound"
        )
        best = min_by(result_struct, struct("errors", "strictness")).alias("best")
        selected = (
            passing.join(candidates, ["stratum", "strictness"])
            .groupBy("stratum")
            .agg(best)
        )
        return checkpoint(selected.select("stratum", "best.*"))


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``broken_rules`` and ``kept`` columns. In a stratum without cutoffs, only the base rules apply."""
    joined = skew_join(
        metrics,
        cutoffs.select("stratum", "cutoffs", "false_rejection_bound"),
        "stratum",
        "left",
    )
    evaluated = joined.withColumn(
        "broken_rules", coalesce(_violated_rules(_signals()), array())
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(broken_rules) = 0")
    ).drop("cutoffs", "text_hash")


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(at most ``failures`` in ``trials``) is ``alpha``."""
    k = np.arange(failures + 1)
    log_binom = np.concatenate(([0.0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))))
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(alpha) else (low, rate)
    return high


def _candidate_cutoffs(labelled: DataFrame, max_false_rejection: float) -> DataFrame:
    """For each stratum, strictness and rule, find the cutoff that best separates the labels within the rule's budget."""
    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(desc("step"))
    candidates = (
        labelled.select("stratum", "good", explode("signals").alias("rule", "signal"))
        .groupBy("stratum", "rule", F.round(col("signal") * _STEPS).alias("step"))
        .agg(F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad"))
        .select(
            "stratum",
            "rule",
            ((col("step") + lead("step").over(descending_window)) / 2 / _STEPS).alias(
                "cutoff"
            ),
            F.sum(col("bad") - col("good")).over(descending_window).alias("gain"),
            try_divide(
                F.sum("good").over(descending_window), F.sum("good").over(rule_window)
            ).alias("lost"),
        )
    )
    return (
        candidates.withColumn("strictness", explode(lit(_STRICTNESS_LEVELS)))
        .filter(
            f"cutoff IS NOT NULL AND gain > 0 AND lost <= strictness * {max_false_rejection}"
        )
        .groupBy("stratum", "strictness", "rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
        .groupBy("stratum", "strictness")
        .agg(
            map_from_entries(sort_array(collect_list(struct("rule", "cutoff")))).alias(
                "cutoffs"
            )
        )
    )


def _signals() -> Column:
    return map_from_arrays(lit(list(SIGNALS)), array(*map(expr, SIGNALS.values())))


def _violated_rules(signals: Column) -> Column:
    return map_keys(
        map_filter(
            signals, lambda rule, signal: signal > try_element_at("cutoffs", rule)
        )
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
