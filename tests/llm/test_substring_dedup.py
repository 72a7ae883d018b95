"""Test substring deduplication against an in-memory reference that tracks every line and word n-gram."""

from __future__ import annotations

import random
import re

import pytest

from logweir.llm.substring_dedup import dedup_substrings
from tests.llm.support import (
    Document,
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_distinct_documents,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows_equal, collect_records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_duplicate_word_positions(
    rows: list[Document], ngram_size: int, min_line_words: int
) -> dict[Document, set[int]]:
    seen_lines = set()
    seen_ngrams = set()
    positions_by_doc = {}
    for row in sort_distinct_documents(rows):
        words, duplicate_positions = [], set()
        for line in map(tuple, map(words_of, (row[1] or "").split("\n"))):
            if len(line) >= min_line_words and line in seen_lines:
                duplicate_positions.update(range(len(words), len(words) + len(line)))
            seen_lines.add(line)
            words += line
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions.update(
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(ngram_size)
        )
        seen_ngrams.update(ngrams)
        positions_by_doc[row] = duplicate_positions
    return positions_by_doc


def assert_dedup_matches_reference(
    spark, rows: list[Document], ngram_size: int, min_line_words: int
) -> None:
    docs = create_corpus_df(spark, rows)
    actual = collect_records(
        dedup_substrings(
            docs.withColumn("original", docs.text), ngram_size, min_line_words
        )
    )
    expected = find_duplicate_word_positions(rows, ngram_size, min_line_words)
    assert len(actual) == len(rows) and any(expected.values())
    for row in actual:
        text = row["original"]
        removed_char_offsets = {
            offset
            for span in row["removed_spans"]
            for offset in range(span["start"], span["stop"])
        }
        removed_word_positions = {
            position
            for position, word in enumerate(WORD_PATTERN.finditer(text or ""))
            if word.start() in removed_char_offsets
        }
        assert removed_word_positions == expected[row["doc_id"], text]
        assert row["text"] == (
            text
            and "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_char_offsets
            )
        )
        assert words_of(row["text"]) == [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed_word_positions
        ]


def test_matches_reference_on_sample_documents(spark, sample_data):
    long_text = generate_text(1, 30_000)
    extra_rows = [(9100, long_text), (9101, f"Changed {long_text[1000:-1000]} edges")]
    assert_dedup_matches_reference(
        spark,
        [
            *read_sample_rows(sample_data, "documents", "doc_id", "text"),
            *edge_case_documents(),
            *extra_rows,
        ],
        50,
        25,
    )


@pytest.mark.parametrize("size", [1, 9])
def test_matches_reference_on_heavily_overlapping_texts(spark, size):
    rng = random.Random(size)
    fragments = ["a ", "A  ", "é ", "c\t", "a\n", "c ", "é \r\n"]
    assert_dedup_matches_reference(
        spark,
        [
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
            for n in range(150)
        ],
        size,
        5,
    )


def test_removes_whitespace_adjacent_to_duplicate_spans(spark):
    rows = [
        (1, "p q r\nx y"),
        (2, "é p q r é\nx y\nend"),
        (3, "P Q\nR and\nso p q r\nz"),
    ]
    deduped_df = dedup_substrings(
        create_corpus_df(spark, rows), passage_words=3, line_words=2
    )
    assert_extra_columns_preserved(deduped_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [rows[0], (2, "é é\nend"), (3, "and\nso\nz")],
    )


def test_empty_corpus(spark):
    assert_rows_equal(dedup_substrings(create_corpus_df(spark, [])), [])
