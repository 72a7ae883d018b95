"""Tests for log table compaction and quarantine recovery under failures and concurrent jobs."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from logweir.operators.sorting import repartition_and_sort
from logweir.sources.files import Location
from tests.made_up import log
from tests.support import assert_rows_equal, create_df, settings

ROWS = [log(30), log(10, param=None), log(10, param=None), log(86_400, user_agent="")]


def inject_move_failure(monkeypatch, target_substring: str) -> None:
    original_move = Location.move_to
    failed_sources = []

    def fail_first_matching_move(source, target):
        if (
            target_substring in target.path
            and target.name.startswith("part-")
            and not failed_sources
        ):
            failed_sources.append(source)
            raise OSError("stopped")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", fail_first_matching_move)


@pytest.mark.parametrize("files", [1, 3])
def test_repartition_and_sort_produces_globally_sorted_files(spark, tmp_path, files):
    logs_df = create_df(
        spark,
        ROWS * 50 + [log(n * 37 % 400, param=str(n)) for n in range(3000)],
        "stored_logs",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        repartition_and_sort(
            logs_df, files, "log_time", slice_bytes=40_000
        ).write.parquet(str(tmp_path / "logs"))
    part_files = sorted(tmp_path.glob("logs/part-*"))
    log_times = [
        log_time
        for part_file in part_files
        for log_time in pq.ParquetFile(part_file).read()["log_time"].to_pylist()
    ]
    assert len(part_files) == files and log_times == sorted(log_times)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "logs")), logs_df)
