"""Test the conditional random field's gradient and its accuracy on unseen documents. The insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.toxicity import feature_indices, fit_tagger, train_toxicity_model
from logweir.llm.words import Words
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_records,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["grobnik", "zwäck", "snerf"]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with label noise and near-duplicates that spuriously correlate 'bystander' with a toxic word."""
    rng = random.Random(1)
    rows = edge_case_documents()
    labels = [(9001, 0), (9002, 1), (9006, None), (None, 1)]
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randint(5, 80)).split()
        is_toxic = doc_id % 5 == 0
        if is_toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic != (rng.random() < 0.02))))
    for doc_id in range(600, 625):
        rows.append(
            (
                doc_id,
                f"bystander {generate_text(0, 20)} snerf {generate_text(doc_id, 1)}",
            )
        )
        labels.append((doc_id, 1))
    return train_toxicity_model(
        create_corpus_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_scores_and_span_offsets_on_unseen_documents(spark, model):
    rows = [
        (
            1,
            f"😀 {generate_text(701, 30)} Grobnik, {generate_text(702, 9)}\n(zwäck) {generate_text(703, 5)}",
        ),
        (2, f"{generate_text(704, 100_000)} snerf {generate_text(705, 3)}"),
        (3, generate_text(704, 100_000)),
        (4, f"bystander {generate_text(706, 20)}"),
        *edge_case_documents(),
    ]
    scored_rows = collect_records(model.score(create_corpus_df(spark, rows)))
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert {row["doc_id"] for row in scored_rows if row["score"] >= 0.7} == {1, 2}
    span_texts_by_doc = {
        row["doc_id"]: [
            dict(rows)[row["doc_id"]][slice(*span.values())] for span in row["spans"]
        ]
        for row in scored_rows
    }
    assert {doc_id: spans for doc_id, spans in span_texts_by_doc.items() if spans} == {
        1: ["Grobnik", "zwäck"],
        2: ["snerf"],
    }


def test_drop_toxic_removes_only_toxic_rows(spark, model):
    filtered_df = model.drop_toxic(
        create_corpus_df(
            spark,
            [
                *edge_case_documents(),
                (9007, f"{generate_text(1, 9)} grobnik {generate_text(2, 9)}"),
            ],
        )
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_extra_columns_preserved(filtered_df)
    assert_rows_equal(filtered_df.select("doc_id", "text"), edge_case_documents())
    assert_rows_equal(
        model.drop_toxic(create_corpus_df(spark, [(1, None), (2, "")])).select(
            "doc_id"
        ),
        [(1,), (2,)],
    )


def test_log_likelihood_gradient_matches_finite_differences():
    words = Words(pa.array([b"you grobnik snerf there", b"", b"snerf off"]))
    tags = np.array([0, 1, 1, 0, 1, 0])
    tagger = fit_tagger([(words, tags)] * 2)
    feature_ids = feature_indices(words)

    def log_likelihood() -> float:
        path_score = (
            tagger.features[feature_ids[:, tags == 1]].sum()
            + tagger.start[tags[[0, 4]]].sum()
        )
        path_score += tagger.transition[tags[[0, 1, 2, 4]], tags[[1, 2, 3, 5]]].sum()
        return path_score - tagger.forward(feature_ids, words.bounds).log_weights.sum()

    for weights, gradient in zip(
        tagger, tagger.gradient(feature_ids, words.bounds, tags)
    ):
        for index in zip(*np.nonzero(gradient)):
            baseline = log_likelihood()
            weights[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_tagger_learns_context_dependent_tags():
    words = Words(pa.array([b"you wet sock go", b"my wet hat", b"my red sock"]))
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0, 0, 0], bool)
    assert (
        (fit_tagger([(words, tags)] * 60).toxic_marginals(words) > 0.5) == tags
    ).all()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1)]])
def test_flags_no_documents_with_insufficient_labels(spark, labels):
    docs = create_corpus_df(spark, [(1, "grobnik here"), (2, None)])
    untrained_model = train_toxicity_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), steps=5
    )
    assert untrained_model.drop_toxic(docs).count() == 2
    assert_rows_equal(untrained_model.score(create_corpus_df(spark, [])), [])


def test_learns_toxic_word_repeated_in_only_two_documents(spark):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)]
    rows += [
        (doc_id, " snerf ".join(generate_text(100 * doc_id + n, 10) for n in range(30)))
        for doc_id in (30, 31)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id >= 30)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    held_out_df = create_corpus_df(
        spark,
        [
            (1, f"{generate_text(701, 30)} snerf {generate_text(702, 9)}"),
            (2, generate_text(703, 300)),
        ],
    )
    assert_rows_equal(
        train_toxicity_model(create_corpus_df(spark, rows), labels_df)
        .drop_toxic(held_out_df)
        .select("doc_id"),
        [(2,)],
    )


def test_long_documents_do_not_dominate_training_sample(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {'snerf' * (doc_id % 4 == 0)} {generate_text(-doc_id, 5)}",
        )
        for doc_id in range(80)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 9000)[:19_990]) for doc_id in range(80, 400, 4)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    trained_model = train_toxicity_model(
        create_corpus_df(spark, rows), labels_df, sample_bytes=25_000
    )
    held_out_df = create_corpus_df(
        spark,
        [
            (1, f"{generate_text(701, 30)} snerf {generate_text(702, 9)}"),
            (2, generate_text(703, 300)),
        ],
    )
    assert_rows_equal(trained_model.drop_toxic(held_out_df).select("doc_id"), [(2,)])


def test_single_toxic_word_is_not_flagged_when_labelled_non_toxic(spark):
    def make_text(seed: int, n_toxic_words: int) -> str:
        return " snerf ".join(
            generate_text(100 * seed + n, 40 // (n_toxic_words + 1))
            for n in range(n_toxic_words + 1)
        )

    toxic_word_counts = {
        doc_id: {0: 4, 1: 3, 2: 4, 3: 5, 4: 1}.get(doc_id % 20, 0)
        for doc_id in range(600)
    }
    labels_df = create_df(
        spark,
        [(doc_id, int(count > 1)) for doc_id, count in toxic_word_counts.items()],
        LABELS_SCHEMA,
    )
    trained_model = train_toxicity_model(
        create_corpus_df(
            spark, [(n, make_text(n, count)) for n, count in toxic_word_counts.items()]
        ),
        labels_df,
    )
    held_out_df = create_corpus_df(
        spark, [(count, make_text(700 + count, count)) for count in (0, 1, 4)]
    )
    assert_rows_equal(
        trained_model.drop_toxic(held_out_df).select("doc_id"), [(0,), (1,)]
    )
