"""Validate named queries that have no SQL equivalent, using brute-force references and error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter
from statistics import fmean
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

from logweir.operators.logs.clients import FEATURES
from logweir.operators.logs.latency import PERCENTILES
from logweir.plans.contact_reads import EXPORT_CONTACT_DOCUMENTS_SQL
from logweir.plans.records import FLATTEN_REQUEST_RECORDS_SQL
from logweir.sources.tables import table_path
from tests.one_by_one import ReferenceService, responses_by_call
from tests.support import assert_matches_sql, assert_rows_equal, collect_records


def _read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _group_logs_by_period(data_dir: str, seconds: int) -> dict[float, list[dict]]:
    logs_by_period = {}
    for row in _read_table_rows(data_dir, "stored_logs"):
        logs_by_period.setdefault(
            row["log_time"].timestamp() // seconds * seconds, []
        ).append(row)
    return logs_by_period


def _compute_latencies(logs: list[dict]) -> list[int]:
    return [
        int((row["ingestion_time"] - row["log_time"]).total_seconds()) for row in logs
    ]


def _assert_rank_errors(row: dict, latencies: list[int]) -> None:
    assert row["row_count"] == len(latencies)
    for name, quantile in PERCENTILES.items():
        assert sum(value < row[name] for value in latencies) <= (
            quantile + 0.001
        ) * len(latencies)
        assert sum(value <= row[name] for value in latencies) >= (
            quantile - 0.001
        ) * len(latencies)


def latency_percentiles_approx(result_df, data_dir):
    logs_by_hour = _group_logs_by_period(data_dir, 3600)
    rows = collect_records(result_df)
    assert sorted(row["hour_start"].timestamp() for row in rows) == sorted(logs_by_hour)
    for row in rows:
        _assert_rank_errors(
            row, _compute_latencies(logs_by_hour[row["hour_start"].timestamp()])
        )


def stream_live_totals(result_df, data_dir):
    (row,), latencies = collect_records(result_df), _compute_latencies(
        _read_table_rows(data_dir, "stored_logs")
    )
    _assert_rank_errors(row, latencies)
    expected = (
        (min(latencies), max(latencies), fmean(latencies))
        if latencies
        else (None, None, None)
    )
    assert_rows_equal(
        result_df.select(
            "min_latency_seconds", "max_latency_seconds", "avg_latency_seconds"
        ),
        [expected],
    )


def distinct_clients_approx(result_df, data_dir):
    rows = collect_records(result_df)
    periods_by_grain = {
        "hour": _group_logs_by_period(data_dir, 3600),
        "day": _group_logs_by_period(data_dir, 86_400),
    }
    assert len(rows) == sum(map(len, periods_by_grain.values()))
    for row in rows:
        logs = periods_by_grain[row["grain"]][row["period_start"].timestamp()]
        assert row["requests"] == len(logs)
        for estimate_col, source_col in (
            ("distinct_clients", "ip"),
            ("distinct_paths", "url"),
        ):
            exact_count = len({log[source_col] for log in logs})
            assert abs(row[estimate_col] - exact_count) <= max(2, 0.05 * exact_count)


def parse_search_params(result_df, data_dir):
    def parse_query_string(query_string: str) -> tuple:
        values = {}
        for pair in query_string.split("&"):
            if not re.search(";|%(?![0-9A-Fa-f]{2})", pair):
                key, _, value = pair.partition("=")
                values.setdefault(unquote_plus(key), unquote_plus(value))

        def get_int(key: str) -> int:
            return (
                int(values[key])
                if re.fullmatch("[+-]?[0-9]{1,18}", values.get(key, ""))
                else 0
            )

        return (
            *[values.get(key, "") for key in ("name", "email", "phone")],
            get_int("page") or 1,
            get_int("size") or 10,
        )

    logs = _read_table_rows(data_dir, "stored_logs")
    search_rows = [
        row
        for row in logs
        if (row["http_method"], row["url"]) == ("GET", "/api/contacts")
    ]
    counts = Counter(
        "-" if row["param"] is None else row["param"] for row in search_rows
    )
    assert_rows_equal(
        result_df,
        [(param, count, *parse_query_string(param)) for param, count in counts.items()],
    )


def assert_clusters_converged(clients: list[dict]) -> None:
    """Assert that the client clustering has converged.

    There must be four clusters, or one per distinct point if there are fewer. Clients with identical
    features must share a cluster, and at least 95% of clients must be assigned to their nearest centroid.
    """
    assignments = [
        (tuple(row[name] for name in FEATURES), row["cluster"]) for row in clients
    ]
    distinct_points = {point for point, _ in assignments}
    assert len(set(assignments)) == len(distinct_points)
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(distinct_points)))
    )
    centroids = {
        cluster_id: [
            fmean(axis)
            for axis in zip(
                *[point for point, cluster in assignments if cluster == cluster_id]
            )
        ]
        for cluster_id in range(min(4, len(distinct_points)))
    }
    num_converged = sum(
        math.dist(point, centroids[cluster])
        <= min(math.dist(point, centroid) for centroid in centroids.values()) + 1e-12
        for point, cluster in assignments
    )
    assert num_converged >= 0.95 * len(assignments)


def cluster_client_behaviour(result_df, data_dir):
    sql = """
        SELECT ip, count(*) AS requests, avg((response_code >= 400)::INTEGER) AS error_share,
            avg((http_method != 'GET')::INTEGER) AS write_share, count(DISTINCT url) / count(*) AS path_variety
        FROM stored_logs GROUP BY ip"""
    assert_matches_sql(result_df.drop("cluster"), sql, data_dir)
    assert_clusters_converged(collect_records(result_df))


def score_request_anomalies(result_df, data_dir):
    assert_matches_sql(
        result_df.select("record_id"),
        f"SELECT record_id FROM ({FLATTEN_REQUEST_RECORDS_SQL})",
        data_dir,
    )
    rows = sorted(collect_records(result_df), key=lambda row: row["anomaly_score"])
    flags = [row["is_anomaly"] for row in rows]
    assert all(0 <= row["anomaly_score"] < math.inf for row in rows)
    assert flags == sorted(flags) and sum(flags) <= 0.011 * len(rows)


def export_contact_document_parts(result_df, data_dir):
    assert_matches_sql(
        result_df.filter("parts = 1").drop("part", "parts"),
        EXPORT_CONTACT_DOCUMENTS_SQL,
        data_dir,
    )


def replay_api_calls(result_df, data_dir):
    service = ReferenceService(
        {
            name: _read_table_rows(data_dir, name)
            for name in ("app_users", "contacts", "addresses", "api_calls")
        }
    )
    assert responses_by_call(result_df) == service.responses


def replay_session_calls(result_df, data_dir):
    service = ReferenceService(
        {
            name: _read_table_rows(data_dir, name)
            for name in ("app_users", "contacts", "addresses", "api_calls")
        }
    )
    service.serve_all(_read_table_rows(data_dir, "session_calls"))
    assert responses_by_call(result_df) == service.responses
