"""Tests for the web tier's JSON request records. All payloads are synthetic."""

from __future__ import annotations

from logweir.operators.logs.records import flatten_records
from logweir.plans.records import reconcile_logs
from tests.support import assert_rows_equal, create_df, get_physical_plan


def test_numbers_in_string_columns_preserve_original_formatting(spark):
    cases = {
        "[1741478400.25]": "[1741478400.25]",
        '{ "a" : [0.0001, -0, "x 1.50"], "b": true }': '{"a":[0.0001,-0,"x 1.50"],"b":true}',
        "0.12345678901234567890123": "0.12345678901234567890123",
        "1e999": "1e999",
        '"[1.50, \\"2\\"]"': '[1.50, "2"]',
        '"1.0E-4"': "1.0E-4",
    }
    rows = [
        (n, f'{{"x": 1, "x": 2.0, "msg": {value}}}') for n, value in enumerate(cases)
    ]
    flattened_df = flatten_records(create_df(spark, rows, "request_records"))
    assert_rows_equal(
        flattened_df.select("record_id", "msg"), enumerate(cases.values())
    )


def test_empty_record_uses_defaults_for_all_columns(spark):
    string_columns = """ts remote_ip host http_method request_uri url_path url_query http_version user_agent device_family
        country referrer request_id msg level"""
    numeric_columns = """encoded_http_method encoded_http_version response_status encoded_status response_size encoded_device
        encoded_country latency_us record_id"""
    record = (
        flatten_records(create_df(spark, [(0, "{}")], "request_records"))
        .first()
        .asDict()
    )
    assert record == dict.fromkeys(string_columns.split(), "") | dict.fromkeys(
        numeric_columns.split(), 0
    )


def test_reconciliation_pushes_down_record_time_range(spark, sample_data):
    plan = get_physical_plan(reconcile_logs(spark, sample_data))
    assert (
        "GreaterThanOrEqual(log_time," in plan and "LessThanOrEqual(log_time," in plan
    )
