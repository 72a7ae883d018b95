"""Tests that streaming table results are independent of batching, arrival order and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from logweir.plans.catalog import QUERIES
from logweir.sources.results import ResultFolder
from logweir.streaming import metrics, rollups
from logweir.streaming.contacts import REJECTED_CALLS
from tests import expectations
from tests.awkward_tables import build_edge_case_rows
from tests.made_up import (
    make_api_call,
    make_contact,
    log,
    make_metric_samples,
    user,
    make_uuid,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    append_parquet_file,
    remove_last_commit,
    collect_sorted_tuples,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_minute_rollups": "stored_logs",
    "stream_live_totals": "stored_logs",
    "stream_counter_rates": "metric_samples",
    "stream_threshold_changes": "metric_samples",
    "stream_contact_updates": "api_calls",
}


def make_stream_runner(
    spark, data_dir: Path, name: str, static_tables: dict | None = None
) -> Callable:
    """Return a function that appends rows as a new source file, restarts the query and returns its result."""
    for table, rows in (static_tables or {}).items():
        append_parquet_file(data_dir / f"{table}.parquet", rows, table)

    def run_batch(rows):
        append_parquet_file(
            data_dir / f"{SOURCE_TABLE_BY_QUERY[name]}.parquet",
            rows,
            SOURCE_TABLE_BY_QUERY[name],
        )
        return QUERIES[name].run(spark, str(data_dir), output=str(data_dir / "output"))

    return run_batch


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_out_of_order_stream_matches_batch_result_after_crash(spark, tmp_path, name):
    tables = build_edge_case_rows()
    rows = tables.pop(SOURCE_TABLE_BY_QUERY[name])
    random.Random(1).shuffle(rows)
    run_batch = make_stream_runner(spark, tmp_path, name, tables)
    run_batch(rows[::3])
    run_batch(rows[1::3])
    remove_last_commit(tmp_path / "output" / "progress")
    result_df = run_batch(rows[2::3])
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, tmp_path)
    else:
        getattr(expectations, name)(result_df, str(tmp_path))


@pytest.mark.parametrize(
    ("read", "rows"),
    [
        (rollups.read_minute_tables, []),
        (rollups.read_live_totals, [(0, *[None] * 6)]),
        (metrics.read_counter_rates, []),
        (metrics.read_level_changes, []),
    ],
)
def test_tables_can_be_read_before_the_first_batch(spark, tmp_path, read, rows):
    assert_rows_equal(read(spark, str(tmp_path)), rows)


def test_late_sample_recomputes_level_changes_on_later_days(spark, tmp_path):
    run_batch = make_stream_runner(spark, tmp_path, "stream_threshold_changes")
    day = 86_400
    batches = [
        ([(0, 10), (3 * day, 90)], [(3 * day, "red")]),
        ([(day, 95)], [(day, "red")]),
        ([(2 * day, 5)], [(day, "red"), (2 * day, "green"), (3 * day, "red")]),
        ([(2 * day, 80)], [(day, "red")]),
    ]
    for points, expected in batches:
        changes_df = run_batch(make_metric_samples(metrics.MONITORED_GAUGES[0], points))
        assert_rows_equal(
            changes_df.select("ts", "level"),
            [(timestamp_at(seconds), level) for seconds, level in expected],
        )


def test_stale_update_does_not_overwrite_newer_update(spark, tmp_path):
    def make_update_call(
        call_id: int, caller: str, email: str = "a@mail.example"
    ) -> dict:
        body = {"first_name": f"call {call_id}", "email": email}
        return make_api_call(
            call_id, "update_contact", caller, contact_id=make_uuid(1), body=body
        )

    static_tables = {
        "app_users": [user("ann"), user("bo")],
        "contacts": [make_contact(1, "ann")],
        "addresses": [],
    }
    run_batch = make_stream_runner(
        spark, tmp_path, "stream_contact_updates", static_tables
    )
    run_batch([make_update_call(5, "ann"), make_update_call(6, "bo")])
    contacts_df = run_batch(
        [
            make_update_call(4, "ann"),
            make_update_call(6, "bo"),
            make_update_call(7, "ann", email=""),
            make_update_call(8, "nobody"),
        ]
    )
    assert collect_sorted_tuples(contacts_df.select("first_name", "last_call_id")) == [
        ("call 5", 5)
    ]
    rejected_df = ResultFolder(spark, str(tmp_path / "output")).read(REJECTED_CALLS)
    assert_rows_equal(
        rejected_df.select("call_id", "reason"),
        [(6, "not_found"), (7, "invalid"), (8, "unauthorized")],
    )
