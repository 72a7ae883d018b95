"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from logweir.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import (
    assert_rows_equal,
    broadcast_joins,
    create_df,
    collect_sorted_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    fingerprint = int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )
    return fingerprint - (fingerprint >> 63 << 64)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_hamming_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_reference(spark, sample_data):
    rows = [
        *read_sample_rows(sample_data, "documents", "doc_id", "text"),
        *edge_case_documents(),
        (9100, generate_text(1, 70_000)),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(set(fingerprints), 4)
    )
    assert len(set(roots.values())) < len(roots), "the sample has no near copies"
    doc_ids_by_root = {
        root: [
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if roots[fingerprint] == root
        ]
        for root in roots.values()
    }
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    member_id
                    for member_id in doc_ids_by_root[roots[fingerprint]]
                    if member_id is not None
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_rows_equal(near_duplicate_groups(create_corpus_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "method",
    [SimHash(shelf_size=7), SimHash(max_distance=6, segments=3), SimHash(4, 1, 5)],
)
def test_hamming_links_yield_same_components_as_brute_force(spark, method):
    rng, fingerprints = random.Random(1), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), method.max_distance + rng.randint(0, 1)
                )
            )
            fingerprints.add(fingerprint - 2**63)
    # Create a skewed bucket: these fingerprints differ only in their high bits.
    fingerprints |= {rng.getrandbits(22) << 41 for _ in range(80)}
    edges = collect_sorted_tuples(
        hamming_links(create_df(spark, zip(fingerprints), "fingerprint BIGINT"), method)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints,
        find_pairs_within_hamming_distance(fingerprints, method.max_distance),
    )


def test_edge_count_is_subquadratic_for_dense_group(spark):
    edges = collect_sorted_tuples(
        hamming_links(spark.range(256).selectExpr("shiftleft(id, 40) AS fingerprint"))
    )
    assert (
        len(edges)
        < 10 * 256
        < len(find_pairs_within_hamming_distance(range(256), 4)) // 8
    )


def test_neighbour_search_avoids_broadcast_joins(spark):
    with broadcast_joins(spark) as joins:
        edges = collect_sorted_tuples(
            hamming_links(create_df(spark, zip([0, 7, -1]), "fingerprint BIGINT"))
        )
    assert reference_connected_components([0, 7, -1], edges) == {0: 0, 7: 0, -1: -1}
    assert joins == []


def test_group_labelling_avoids_broadcast_joins(spark, tmp_path):
    text = generate_text(1, 400)
    output_dir = str(tmp_path / "groups")
    with broadcast_joins(spark) as joins:
        near_duplicate_groups(
            create_corpus_df(
                spark, [(3, text), (2, f"{text} more"), (4, generate_text(2, 400))]
            )
        ).write.parquet(output_dir)
    assert_rows_equal(
        spark.read.parquet(output_dir).select("doc_id", "component_id"),
        [(2, 2), (3, 2), (4, 4)],
    )
    assert joins == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 400)
    deduped_df = drop_near_duplicates(
        create_corpus_df(
            spark,
            [(3, text), (2, f"{text} more"), (4, text.upper()), *edge_case_documents()],
        )
    )
    assert_extra_columns_preserved(deduped_df)
    expected_ids = [2, 4, 9001, 9004, 9005, 9006, 9007, 9007, None, -(2**63), 2**63 - 2]
    assert_rows_equal(deduped_df.select("doc_id"), zip(expected_ids))


def test_empty_corpus(spark):
    assert_rows_equal(near_duplicate_groups(create_corpus_df(spark, [])), [])
