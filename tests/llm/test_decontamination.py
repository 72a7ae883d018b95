"""Test benchmark contamination detection against brute-force n-gram matching."""

from __future__ import annotations

import random

import pytest

from logweir.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    Document,
    assert_extra_columns_preserved,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(
    document: Document, benchmark_items: list[Document], ngram_size: int
) -> tuple:
    words = words_of(document[1], WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, text in benchmark_items:
        item_words = words_of(text, WORD_PATTERN)
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    starts = sorted(n for n in hit_positions if n - 1 not in hit_positions)
    stops = sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions)
    spans = [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]
    return (
        document[0],
        len(words),
        len(hit_positions),
        spans,
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("size", [13, 2])
def test_matches_brute_force_reference(spark, size):
    rng = random.Random(1)
    passage = generate_text(1, 30).split()
    benchmark_items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (20, " ".join(passage[10:25])),
        (3, "ONE"),
        (4, "b; c\u0085d"),
        (5, None),
        (6, "?!"),
        (None, generate_text(9009, 20)),
        *[
            (100 + n, " ".join(rng.choices("xy", k=rng.randint(7, 16))))
            for n in range(30)
        ],
    ]
    rows = [
        (1, ", ".join(passage[:13])),
        (2, " ".join(passage[:12])),
        (3, " ".join(passage[12:24])),
        (4, f"{generate_text(2, 247)}\n{'-'.join(passage[5:18])}"),
        (5, f"{' '.join(passage[5:18])} {generate_text(3, 248)}"),
        (6, f"{generate_text(4, 20_000)} {' '.join(passage * 2)}"),
        *[
            (100 + n, " ".join(rng.choices("xy", k=rng.randint(1, 200))))
            for n in range(40)
        ],
        *edge_case_documents(),
    ]
    result_df = find_contamination(
        create_corpus_df(spark, rows),
        create_df(spark, benchmark_items, BENCHMARK_SCHEMA),
        size,
    )
    assert_rows_equal(
        result_df, [reference_contamination(row, benchmark_items, size) for row in rows]
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        create_corpus_df(spark, edge_case_documents()),
        create_df(spark, [(1, generate_text(9007, 20))], BENCHMARK_SCHEMA),
    )
    assert_extra_columns_preserved(clean_df)
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in edge_case_documents() if row[1] != generate_text(9007, 60)],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(
            create_corpus_df(spark, []),
            create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        ),
        [],
    )
    result_df = find_contamination(
        create_corpus_df(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df, [(1, 2, 0, [], [], False)])
