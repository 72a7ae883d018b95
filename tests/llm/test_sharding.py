"""Test shard balance, slot numbering and deterministic shard assignment."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from logweir.llm.queries import read_corpus_table
from logweir.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)


def assert_balanced(rows: list[dict], n_shards: int) -> None:
    doc_sizes = [len((row["text"] or "").encode()) + 1 for row in rows]
    shard_sizes = [0] * n_shards
    slots_by_shard = defaultdict(list)
    for row, size in zip(rows, doc_sizes):
        shard_sizes[row["shard"]] += size
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sum(doc_sizes) / n_shards
    for shard_number, boundary in enumerate(accumulate(shard_sizes), 1):
        assert abs(boundary - shard_number * target_size) <= max(
            0.001 * target_size, max(doc_sizes) / 2
        )


@pytest.mark.parametrize("shards", [1, 16])
def test_shard_assignment_is_balanced_and_deterministic(spark, sample_data, shards):
    rows = [
        *read_sample_rows(sample_data, "documents", "doc_id", "text"),
        *edge_case_documents(),
    ]
    sharded_df = assign_shards(create_corpus_df(spark, rows), shards)
    assert_extra_columns_preserved(sharded_df)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_balanced(collect_records(sharded_df), shards)
    assert_rows_equal(
        assign_shards(create_corpus_df(spark, rows[::-1]).coalesce(1), shards),
        collect_sorted_tuples(sharded_df),
    )


def test_large_duplicate_groups_are_split_across_shards_and_partitions(spark):
    rows = [
        (n, [None, generate_text(0, 30), generate_text(n, 20)][n % 3])
        for n in range(6000)
    ]
    sharded_df = assign_shards(create_corpus_df(spark, rows), 5)
    assert_balanced(collect_records(sharded_df), 5)
    partition_counts_df = (
        sharded_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1.5 * 6000 / 8


def test_small_duplicate_groups_are_not_split_across_shards(spark):
    rows = [
        *[(n, generate_text(n // 3, 20)) for n in range(600)],
        (600, generate_text(600, 200)),
    ]
    assert (
        assign_shards(create_corpus_df(spark, rows), 16)
        .select("text", "shard")
        .distinct()
        .count()
        == 201
    )


def test_fewer_documents_than_shards(spark):
    assert_balanced(
        collect_records(
            assign_shards(create_corpus_df(spark, [(1, "a" * 1_000_000), (2, "")]), 16)
        ),
        16,
    )
    assert_rows_equal(assign_shards(create_corpus_df(spark, []), 16), [])


def test_shuffles_once_without_python_udfs_and_writes_sorted_files(
    spark, sample_data, tmp_path
):
    docs = read_corpus_table(spark, sample_data)
    plan = get_physical_plan(assign_shards(docs, 3))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    write_shards(docs, 3, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == docs.count()
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
