"""Tests for latency, rollup, route and traffic analytics using hand-computed expected values."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logweir.operators import bloom
from logweir.operators.logs import audit, latency, routes, traffic
from logweir.operators.logs.rollups import OVERALL
from logweir.sources.tables import read_table
from tests.made_up import log
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    count_shuffled_rows_with_column,
    settings,
    collect_sorted_tuples,
)


def create_logs_df(spark, rows):
    return create_df(spark, rows, "stored_logs")


def test_latency_summary_skips_first_two_ingested_rows(spark):
    rows = [
        log(ingested_at - delay, delay)
        for ingested_at, delay in enumerate([90, 80, 1, 2, 3, 10])
    ]
    assert_rows_equal(
        latency.latency_summary(create_logs_df(spark, rows)),
        [(1, 10, 4.0, 2.5, 8.95, 9.79)],
    )


def test_latency_summary_is_null_with_only_two_valid_rows(spark):
    assert_rows_equal(
        latency.latency_summary(
            create_logs_df(spark, [log(), log(), log(log_time=None)])
        ),
        [(None,) * 6],
    )


@pytest.mark.parametrize(("skip", "limit"), [(0, 1), (2, 150), (70, 5), (130, 10**6)])
def test_latency_histogram_matches_sort_with_offset_and_limit(spark, skip, limit):
    rng = random.Random(1)
    times = [(rng.randrange(300), rng.randrange(-3, 9)) for _ in range(200)] + [
        (100, 2)
    ] * 100
    expected_times = sorted(times, key=lambda pair: (pair[0], -pair[1]))[
        skip : skip + limit
    ]
    logs_df = create_logs_df(
        spark, [log(ingested_at - delay, delay) for ingested_at, delay in times]
    )
    histogram_df = latency.compute_latency_histogram(logs_df, skip, limit)
    assert_rows_equal(
        histogram_df.groupBy("latency").sum("copies"),
        Counter(delay for _, delay in expected_times).items(),
    )


def test_latency_summary_prunes_columns_and_pushes_down_upper_bound(spark, sample_data):
    plan = get_physical_plan(
        latency.latency_summary(
            read_table(spark, sample_data, "stored_logs"), limit=100
        )
    )
    assert "ReadSchema: struct<log_time:timestamp,ingestion_time:timestamp>" in plan
    assert "LessThan(ingestion_time" in plan


def test_exact_percentiles_interpolate_and_approximate_percentiles_do_not(spark):
    logs_df = create_logs_df(spark, [log(0, delay) for delay in (1, 2, 3, 10)])
    medians = [
        latency.compute_latency_percentiles(logs_df, ["ip"], exact)
        .first()
        .p50_latency_seconds
        for exact in (True, False)
    ]
    assert medians == [2.5, 2.0]


def test_slow_request_bucket_boundaries(spark):
    logs_df = create_logs_df(
        spark,
        [
            log(response_time=seconds)
            for seconds in (0.999, 1.0, 4.999, 5.0, 10.0, 10.001)
        ],
    )
    assert collect_sorted_tuples(
        OVERALL.stats(logs_df).select("request_count", *OVERALL.bands)
    ) == [(6, 2, 2, 1)]


def test_match_routes_accepts_custom_routes(spark):
    custom_routes = [
        routes.Route("/v1.0/:shopId/items", ("GET", "PUT"), guest_methods=("GET",))
    ]
    logs_df = create_logs_df(
        spark, [log(url="/v1.0/7/items"), log(url="/v1x0/7/items")]
    )
    matched_df = routes.match_routes(logs_df, custom_routes).select(
        "route", "shop_id", "needs_token"
    )
    assert_rows_equal(
        matched_df, [("/v1.0/:shopId/items", "7", False), (None, None, None)]
    )


def test_gap_equal_to_timeout_continues_session(spark):
    sessions_df = traffic.sessionize_requests(
        create_logs_df(
            spark, [log(seconds) for seconds in (-1800, 0, 1800, 3601, 3601)]
        )
    )
    expected = [
        (timestamp_at(-1800), timestamp_at(1800), 3),
        (timestamp_at(3601), timestamp_at(3601), 2),
    ]
    assert_rows_equal(
        sessions_df.select("session_start", "session_end", "requests"), expected
    )


@pytest.mark.parametrize(
    ("requests", "flagged"), [(4, []), (5, [(timestamp_at(0), 5, 1.0, 1.0)])]
)
def test_spike_must_exceed_threshold_from_baseline_in_previous_day(
    spark, requests, flagged
):
    baseline_rows = [log(-120 * n) for n in range(1, 31)] * 2
    assert_rows_equal(
        traffic.detect_traffic_spikes(
            create_logs_df(spark, baseline_rows + [log(0)] * requests)
        ),
        flagged,
    )


def test_top_clients_applies_partial_limit_before_shuffle(spark, sample_data):
    plan = get_physical_plan(
        traffic.get_hourly_top_clients(read_table(spark, sample_data, "stored_logs"))
    )
    assert "row_number(), 10, Partial" in plan


def test_hourly_sketches_merge_into_longer_periods(spark):
    logs_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(id) AS log_time", "string(id % 20000) AS ip", "'' AS url"
    )
    sketches_df = traffic.build_hourly_sketches(logs_df)
    ((_, request_count, client_count, path_count),) = collect_sorted_tuples(
        traffic.estimate_distinct(sketches_df, 7 * 86_400)
    )
    assert (request_count, path_count) == (60_000, 1)
    assert client_count == pytest.approx(20_000, rel=0.03)
    with pytest.raises(ValueError, match="whole number of hours"):
        traffic.estimate_distinct(sketches_df, 90)


def test_reconciliation_reports_only_sent_requests(spark):
    sent_rows = [log(0), log(1), log(1), log(2)]
    stored_rows = [log(0), log(1), log(2), log(2), log(3)]
    findings_df = audit.reconcile_logs(
        create_logs_df(spark, sent_rows), create_logs_df(spark, stored_rows)
    )
    expected = [(timestamp_at(1), 2, 1, "lost"), (timestamp_at(2), 1, 2, "duplicated")]
    assert_rows_equal(
        findings_df.select("log_time", "sent", "stored", "finding"), expected
    )


def test_duplicates_with_same_ingestion_time_are_not_replays(spark):
    replayed_df = audit.find_replayed_log_rows(
        create_logs_df(spark, [log(0), log(0), log(5), log(5), log(5, 99)])
    )
    assert collect_sorted_tuples(
        replayed_df.select("log_time", "copies", "store_times")
    ) == [(timestamp_at(5), 3, 2)]


def test_replay_detection_shuffles_full_rows_only_for_candidates(spark):
    logs_df = create_logs_df(spark, [*map(log, range(2000)), log(5, 99)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows_with_column(
            audit.find_replayed_log_rows(logs_df), "url"
        ) in range(2, 10)


@pytest.mark.parametrize("filter_words", [1, bloom._WORDS])
def test_replay_detection_distinguishes_nulls_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "_WORDS", filter_words)
    rows = [log(n, delay) for n in range(10, 300) for delay in (1, 99)]
    rows += [
        log(0, 1, param=None),
        log(0, 1, param=None),
        log(0, -7, param=None),
        log(0, 3, param=""),
    ]
    rows += [
        log(1, 1, log_time=None),
        log(1, 2, log_time=None),
        log(2, 1),
        log(2, 1.000001),
    ]
    rows += [
        log(3),
        log(3, ingestion_time=None),
        log(4),
        log(4, 2),
        log(4, ingestion_time=None),
    ]
    # These two requests collide because the hash function skips nulls.
    rows += [log(5, 1, url="x", param=None), log(5, 2, url=None, param="x")]
    replayed_df = audit.find_replayed_log_rows(create_logs_df(spark, rows))
    expected = [
        (timestamp_at(0), None, 3, 2, timestamp_at(-7), timestamp_at(1)),
        (None, "-", 2, 2, timestamp_at(2), timestamp_at(3)),
    ]
    expected += [
        (timestamp_at(2), "-", 2, 2, timestamp_at(3), timestamp_at(3.000001)),
        (timestamp_at(4), "-", 3, 2, timestamp_at(5), timestamp_at(6)),
    ]
    expected += [
        (timestamp_at(n), "-", 2, 2, timestamp_at(n + 1), timestamp_at(n + 99))
        for n in range(10, 300)
    ]
    assert_rows_equal(
        replayed_df.select(
            "log_time", "param", "copies", "store_times", "first_stored", "last_stored"
        ),
        expected,
    )
