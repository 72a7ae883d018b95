"""Test language model scores against a per-token reference, and validate training with held-out likelihood."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from logweir.llm.language_model import train_language_model
from tests.llm.support import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows_equal, collect_records


@pytest.mark.parametrize("lexicon_words", [40, 100_000])
def test_scores_match_reference_regardless_of_lexicon_size(spark, lexicon_words):
    train_rows = [
        *[(n, f"the {generate_text(n, 10 * n)} of the end") for n in range(30)],
        *edge_case_documents(),
    ]
    eval_rows = [*train_rows, (100, f"THE unseen {generate_text(100, 3000)} unseen")]
    model = train_language_model(
        create_corpus_df(spark, train_rows),
        3,
        2,
        frequent_words=10,
        lexicon_words=lexicon_words,
    )

    token_counts = Counter(word for _, text in train_rows for word in words_of(text))
    top_tokens = [
        None,
        *sorted(token_counts, key=lambda word: (-token_counts[word], word.encode()))[
            :10
        ],
    ]
    token_counts[None] = len(train_rows)

    def to_symbol(token: str | None) -> int:
        return (
            1024 + top_tokens.index(token)
            if token in top_tokens
            else zlib.crc32(token.encode()[-3:]) % 1024
        )

    symbol_counts = Counter()
    for token, count in token_counts.items():
        symbol_counts[to_symbol(token)] += count + 1

    def reference_score(doc_id: int | None, text: str | None) -> tuple:
        tokens = [*words_of(text), None]
        state_probs = model.chain.start
        score = 0.0
        for token in tokens:
            token_prob = (
                1
                if token in top_tokens
                else (token_counts[token] + 1) / (symbol_counts[to_symbol(token)] + 1)
            )
            joint = state_probs * model.chain.emission[:, to_symbol(token)] * token_prob
            state_probs = joint / joint.sum() @ model.chain.transition
            score = score + math.log10(joint.sum())
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            base_score,
            score,
        )

    total_tokens = token_counts.total()
    assert model.n_tokens == total_tokens
    assert_rows_equal(
        model.score(create_corpus_df(spark, eval_rows)),
        [reference_score(*row) for row in eval_rows],
    )


def test_training_increases_likelihood_and_outperforms_single_state_baseline(
    spark, sample_data
):
    rows = read_sample_rows(sample_data, "documents", "doc_id", "text")
    train_df = create_corpus_df(spark, rows[200:])
    held_out_df = create_corpus_df(spark, rows[:200])
    model = train_language_model(train_df)
    baseline = train_language_model(train_df, states=1, iterations=1)
    assert (np.diff(model.history) > 0).all()
    assert np.concatenate(
        [np.atleast_1d(probs.sum(axis=-1)) for probs in model.chain]
    ) == pytest.approx(1)
    model_totals, baseline_totals = (
        lm.score(held_out_df).groupBy().sum("score", "n_tokens").first()
        for lm in (model, baseline)
    )
    assert (model_totals[0] - baseline_totals[0]) / model_totals[1] > 0.2


def test_empty_tables(spark):
    model = train_language_model(create_corpus_df(spark, []), iterations=1)
    assert_rows_equal(model.score(create_corpus_df(spark, [])), [])
    (row,) = collect_records(model.score(create_corpus_df(spark, [(1, "two words")])))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / 1025))
