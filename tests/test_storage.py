"""Tests for idempotent appends, result publishing and the shared working directory."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from logweir.jobs.backfill import merge_daily_loads
from logweir.jobs.dashboards import LOG_PANELS, refresh_dashboards
from logweir.operators.logs.rollups import PER_ENDPOINT
from logweir.operators.metrics.panels import LOADED_ROWS, PANELS
from logweir.sources.files import Location
from logweir.sources.ledger import load_once
from logweir.sources.results import MergeSpec, MergedTable, ResultFolder
from logweir.streaming.rollups import read_minute_table
from logweir.workspace import (
    checkpoint,
    iterate,
    create_scratch_folder,
    get_shared_folder,
)
from tests.awkward_tables import build_edge_case_rows
from tests.made_up import log, make_metric_samples
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    append_parquet_file,
    create_df,
    collect_sorted_tuples,
)

SUMS_TABLE = MergedTable("sums", MergeSpec(["key"], "sum({})"), lambda: col("key") % 2)


def test_interrupted_load_is_retried_with_same_keys_and_name(spark, tmp_path):
    load_calls = []

    def flaky_load(keys_df, load_name):
        load_calls.append((collect_sorted_tuples(keys_df), load_name))
        if len(load_calls) == 1:
            raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        load_once(spark.range(2), str(tmp_path), flaky_load)
    with pytest.raises(ValueError, match="part of its input"):
        load_once(spark.range(1), str(tmp_path), flaky_load)
    load_once(spark.range(3), str(tmp_path), flaky_load)
    assert load_calls[1] == load_calls[0] and [keys for keys, _ in load_calls[1:]] == [
        [(0,), (1,)],
        [(2,)],
    ]


def test_daily_loads_are_merged_once_and_not_reread(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "output")

    def append_and_merge(*rows) -> list[tuple]:
        merge_daily_loads(
            spark,
            append_parquet_file(logs_dir, rows, "stored_logs"),
            PER_ENDPOINT,
            output_dir,
        )
        return collect_sorted_tuples(
            read_minute_table(spark, output_dir, PER_ENDPOINT, "loads").drop(
                "minute_start", "interface"
            )
        )

    assert append_and_merge(log(0, response_time=1.0)) == [(1, 1.0, 1.0, 1.0, 1)]
    assert append_and_merge(log(0, response_time=2.0)) == [(2, 1.5, 1.0, 2.0, 1)]
    for file in logs_dir.iterdir():
        # Corrupt the file but preserve its size and mtime, so the merge fails if it rereads it.
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert (
        append_and_merge(log(2, 86_400, response_time=6.0))
        == append_and_merge()
        == [(3, 3.0, 1.0, 6.0, 2)]
    )


def test_small_merge_does_not_rewrite_large_or_unaffected_partitions(spark, tmp_path):
    results = ResultFolder(spark, str(tmp_path))
    for num_rows in (50_000, 1, 1):
        with results.next_edition() as staged_version:
            staged_version.merge(
                SUMS_TABLE, spark.range(num_rows).selectExpr("id AS key", "1L AS n")
            )
        if num_rows > 1:
            large_segments = staged_version.pieces("sums")
    assert results.current().pieces("sums")[:-1] == large_segments
    assert collect_sorted_tuples(results.read(SUMS_TABLE).filter("key < 2")) == [
        (0, 3),
        (1, 1),
    ]
    assert results.current().read(SUMS_TABLE, {"1"}).count() == 25_000
    assert_rows_equal(
        ResultFolder(spark, str(tmp_path)).read("sums"), results.read(SUMS_TABLE)
    )


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    other_writer_version = ResultFolder(spark, str(tmp_path)).publish(
        {"t": spark.range(1)}
    )
    results = ResultFolder(spark, str(tmp_path), keep_editions=2)
    for num_rows in range(2, 6):
        results.publish({"t": spark.range(num_rows)})
    assert len(list((tmp_path / "t").iterdir())) == 3
    assert (other_writer_version.read("t").count(), results.read("t").count()) == (1, 5)


def test_writer_retains_referenced_partitions(spark, tmp_path):
    results = ResultFolder(spark, str(tmp_path), keep_editions=1)
    for num_rows in (2, 1, 1):
        with results.next_edition() as staged_version:
            staged_version.merge(
                SUMS_TABLE, spark.range(num_rows).selectExpr("id AS key", "1L AS n")
            )
    assert sorted(path.name for path in tmp_path.glob("sums/*/part=*")) == [
        "part=0",
        "part=1",
    ]
    assert (
        len(list(tmp_path.glob("sums/*"))),
        collect_sorted_tuples(results.read(SUMS_TABLE)),
    ) == (2, [(0, 3), (1, 1)])


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), ResultFolder(
        spark, str(tmp_path)
    ).next_edition():
        ResultFolder(spark, str(tmp_path)).publish({"t": spark.range(1)})


def test_refresh_overwrites_all_panels(spark, tmp_path):
    for num_rows in (2, 0):
        samples_df = create_df(
            spark,
            make_metric_samples(LOADED_ROWS, [(10, 1), (20, 2)][:num_rows]),
            "metric_samples",
        )
        refresh_dashboards(
            samples_df,
            create_df(spark, [log()] * num_rows, "stored_logs"),
            str(tmp_path),
        )
        version = ResultFolder(spark, str(tmp_path)).current()
        assert all(name in version for name in (*PANELS, *LOG_PANELS))
        assert version.read("count_logs").first().row_count == num_rows
        assert version.read("ingestion_throughput").count() == num_rows // 2


def test_time_range_refresh_matches_full_refresh_within_range(spark, tmp_path):
    samples_df = create_df(
        spark, build_edge_case_rows()["metric_samples"], "metric_samples"
    )
    start = timestamp_at(120)
    end = timestamp_at(300)
    version = refresh_dashboards(
        samples_df, create_df(spark, [], "stored_logs"), str(tmp_path), start, end
    )
    for name in ("container_cpu_percent", "container_memory_mb"):
        assert not version.read(name).isEmpty()
        assert_rows_equal(
            version.read(name),
            PANELS[name](samples_df).filter(col("t").between(start, end)),
        )


def test_checkpoint_keeps_size_estimates_bounded_across_self_joins(spark):
    df = spark.range(10)
    for _ in range(5):
        df = checkpoint(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100_000
    )


def test_iterate_retains_only_last_checkpoint(spark):
    shared_dir = Location(spark, get_shared_folder(spark))
    initial_count = len(shared_dir.glob("pass-*"))
    result_df = iterate(
        spark.range(5),
        lambda df: df.selectExpr("id DIV 2 AS id").distinct(),
        lambda df: df.count() == 1,
    )
    assert (collect_sorted_tuples(result_df), len(shared_dir.glob("pass-*"))) == (
        [(0,)],
        initial_count + 1,
    )


def test_scratch_folders_are_created_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(
        spark, "test"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
