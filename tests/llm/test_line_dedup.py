"""Test line deduplication against a brute-force pairwise edit distance reference."""

from __future__ import annotations

import random
import re

import pytest

from logweir.llm.line_dedup import dedup_lines
from tests.llm.support import (
    Document,
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_distinct_documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def reference_line_dedup(rows: list[Document], max_edits: int) -> list[tuple]:
    seen_lines, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            is_blank = not line.encode().strip()
            if not is_blank and any(
                is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen_lines
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_lines.update([] if is_blank else [line])
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def generate_near_duplicate_documents(seed: int) -> list[Document]:
    rng = random.Random(seed)
    lines = [
        "".join(rng.choices("abé😀 ", k=size))
        for size in [*range(1, 27), 35, 36, 37, 48, 49, 50]
    ]
    for _ in range(500):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            position = rng.choice(
                [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
            )
            line = (
                line[:position]
                + rng.choice(["", *"abé😀"])
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_reference(spark, edits):
    rows = generate_near_duplicate_documents(edits) + (
        edge_case_documents() if edits < 2 else []
    )
    result_df = dedup_lines(create_corpus_df(spark, rows), edits)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_extra_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(rows, edits),
    )


def test_handles_long_lines_many_lines_and_large_near_duplicate_cluster(spark):
    long_line = generate_text(1, 150_000)
    rows = [
        (1, f"{long_line}\n{'a' * 50_000}"),
        (
            2,
            f"{long_line[:50_000]}#{long_line[50_000:]}\n{'a' * 50_001}\n#{long_line}#",
        ),
        (3, "\n".join(["footer"] * 50_000)),
        *[(10 + i, f"Page {chr(0x4E00 + i)} of the book") for i in range(2000)],
    ]
    expected = [
        rows[0],
        (2, f"#{long_line}#"),
        (3, "footer"),
        rows[3],
        *[(doc_id, "") for doc_id, _ in rows[4:]],
    ]
    assert_rows_equal(
        dedup_lines(create_corpus_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_prefix_of_earlier_line_still_matches_later_near_duplicates(spark):
    rows = [(1, "abcdefghijk!"), (2, "abcdefghijk"), (3, "abcdefghi-jk")]
    assert_rows_equal(
        dedup_lines(create_corpus_df(spark, rows)).select("doc_id", "text"),
        [rows[0], (2, ""), (3, "")],
    )


def test_empty_corpus(spark):
    assert_rows_equal(dedup_lines(create_corpus_df(spark, [])), [])
