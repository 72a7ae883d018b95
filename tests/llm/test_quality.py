"""Test quality metrics against a pure-Python reference, and calibrated thresholds on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from logweir.llm.quality import binomial_upper_bound, evaluate_quality
from tests.llm.support import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, create_df, collect_records

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(n - 2, 0) : n + 1])
        for n in range(len(words))
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_only_base_rules_apply_without_labels(spark, sample_data):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 30)} {'x ' * 30}",
        f"{generate_text(2, 29)} {'x ' * 30}",
        generate_text(3, 90_000),
    ]
    rows = [
        *read_sample_rows(sample_data, "documents", "doc_id", "text"),
        *edge_case_documents(),
        *enumerate(boundary_texts),
    ]
    quality_df = evaluate_quality(
        create_corpus_df(spark, rows),
        create_df(spark, [(None, 1), (1, None)], LABELS_SCHEMA),
        lit(None),
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert_rows_equal(
        quality_df.select(columns),
        [(doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    rng, rows, labels = random.Random(1), [], []
    # Per stratum: the document count, and the mean symbol counts of high- and low-quality documents.
    for lang, n_docs, good_mean, bad_mean in [
        ("prose", 3000, 2, 30),
        (None, 3000, 30, 90),
        ("scarce", 100, 2, 30),
    ]:
        for _ in range(n_docs):
            doc_id, is_good = len(rows), rng.random() < 0.8
            n_symbols = max(0, round(rng.gauss(good_mean if is_good else bad_mean, 5)))
            rows.append(
                (doc_id, f"{generate_text(doc_id, 100)} {'#' * n_symbols}", lang)
            )
            labels.append((doc_id, int(is_good)))
    docs = create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    quality_df = evaluate_quality(docs, create_df(spark, labels[::2], LABELS_SCHEMA))
    held_out_rows = [row for row in collect_records(quality_df) if row["doc_id"] % 2]

    def rejection_rate(stratum: str, label: int) -> float:
        rejected_flags = [
            not row["kept"]
            for row in held_out_rows
            if (row["stratum"], labels[row["doc_id"]][1]) == (stratum, label)
        ]
        return sum(rejected_flags) / len(rejected_flags)

    assert max(rejection_rate("prose", 1), rejection_rate("", 1)) <= 0.05
    assert min(rejection_rate("prose", 0), rejection_rate("", 0)) >= 0.9
    assert rejection_rate("scarce", 1) == rejection_rate("scarce", 0) == 0
    assert all((row["false_rejection_bound"] or 0) <= 0.05 for row in held_out_rows)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 300), (3, 50), (40, 900)])
def test_binomial_upper_bound_is_exact(failures, trials):
    upper_bound = binomial_upper_bound(failures, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * upper_bound**k * (1 - upper_bound) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.01)
    assert binomial_upper_bound(trials, trials, 0.01) == 1


def test_empty_corpus(spark):
    assert_rows_equal(
        evaluate_quality(
            create_corpus_df(spark, []), create_df(spark, [], LABELS_SCHEMA), "key"
        ),
        [],
    )
