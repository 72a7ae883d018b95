"""Tests for counter rates, gauges, series selection and metric relabelling."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, format_string, lit

from logweir.functions.labels import label_value, series_name
from logweir.functions.thresholds import range_level, threshold_level
from logweir.operators.metrics import panels, series
from logweir.operators.metrics.rates import compute_counter_rate
from logweir.operators.metrics.relabel import (
    BROKER_RULES,
    SHIPPER_RULES,
    RelabelRule,
    relabel_beans,
)
from logweir.operators.metrics.scrapes import detect_scrape_outages
from logweir.plans import dashboards
from logweir.plans.series import bean_scrapes_to_rates, load_metric_scrapes
from logweir.sources.results import ResultFolder
from logweir.sources.tables import read_table
from tests.made_up import make_metric_samples
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    append_parquet_file,
    create_df,
    get_physical_plan,
)


def create_points_df(spark, points):
    return series.to_points(
        create_df(spark, make_metric_samples("m", points), "metric_samples")
    )


def make_irregular_points() -> list[tuple[float, float]]:
    rng = random.Random(1)
    times = sorted(
        {rng.randrange(-4000, 4000) / 4 for _ in range(150)} | {0, 60, 2500, 2503}
    )
    return [(seconds, float(index * 7 % 100)) for index, seconds in enumerate(times)]


def reference_rate(
    window: list[tuple[float, float]], start: float, end: float
) -> float:
    (first_ts, first_value), (last_ts, _) = window[0], window[-1]
    increase = sum(
        curr - prev if curr >= prev else curr
        for (_, prev), (_, curr) in zip(window, window[1:])
    )
    span = last_ts - first_ts
    num_intervals = len(window) - 1
    start_extrapolation, end_extrapolation = (
        gap if 10 * gap * num_intervals < 11 * span else span / num_intervals / 2
        for gap in (first_ts - start, end - last_ts)
    )
    if increase > 0:
        start_extrapolation = min(start_extrapolation, span * first_value / increase)
    return (
        increase
        * (span + start_extrapolation + end_extrapolation)
        / span
        / (end - start)
    )


@pytest.mark.parametrize(
    ("pairs", "rates"),
    [
        ([(15, 100), (30, 130), (45, 160), (60, 190)], [2.0]),
        ([(15, 100), (30, 130), (45, 10), (60, 40)], [14 / 9]),
        ([(15, 0), (30, 30), (30, 5), (45, 60), (60, 90)], [1.5]),
        ([(30, 7), (40, 7)], [0.0]),
        ([(0, 1), (60, 2)], []),
    ],
    ids=["steady", "reset", "starts at zero", "idle", "window start excluded"],
)
def test_counter_rates_match_hand_computed_values(spark, pairs, rates):
    assert_rows_equal(
        compute_counter_rate(create_points_df(spark, pairs)).select("t", "rate"),
        [(timestamp_at(60), rate) for rate in rates],
    )


@pytest.mark.parametrize(
    ("width", "step"), [(60, 60), (60, 5), (300, 60), (45, 20), (30, 120), (40, 60)]
)
def test_counter_rates_match_reference_implementation(spark, width, step):
    points = make_irregular_points()
    windows = {
        end: [point for point in points if end - width < point[0] <= end]
        for end in range(-1200, 3600, step)
    }
    expected = [
        (timestamp_at(end), reference_rate(window, end - width, end))
        for end, window in windows.items()
        if len(window) > 1
    ]
    assert_rows_equal(
        compute_counter_rate(create_points_df(spark, points), width, step).select(
            "t", "rate"
        ),
        expected,
    )


@pytest.mark.parametrize(("step", "lookback"), [(60, 300), (60, 10), (20, 50)])
def test_sample_at_steps_uses_latest_point_within_lookback(spark, step, lookback):
    points = make_irregular_points()
    windows = {
        end: [point for point in points if end - lookback < point[0] <= end]
        for end in range(-1200, 3600, step)
    }
    expected = [
        (timestamp_at(end), window[-1][1], timestamp_at(window[-1][0]))
        for end, window in windows.items()
        if window
    ]
    assert_rows_equal(
        series.sample_at_steps(create_points_df(spark, points), step, lookback).drop(
            "metric", "series"
        ),
        expected,
    )


def test_label_patterns_require_full_match(spark):
    rows = [
        row
        for user in ("root", "admin2", None)
        for row in make_metric_samples("m", [(0, 1)], user=user)
    ]
    selected_df = series.select_series(
        create_df(spark, rows, "metric_samples"),
        "m",
        not_matching={"user": "root|admin"},
    )
    assert_rows_equal(
        selected_df.select(label_value("user").alias("user")), [("admin2",), ("",)]
    )


def test_label_sets_with_same_display_name_are_distinct_series(spark):
    rows = make_metric_samples(panels.OPERATOR_RECORDS, [(20, 1)], a="1,b=2")
    rows += make_metric_samples(panels.OPERATOR_RECORDS, [(40, 9)], a="1", b="2")
    assert panels.PANELS["job_throughput"](
        create_df(spark, rows, "metric_samples")
    ).isEmpty()


def test_divide_series_drops_unmatched_and_returns_null_for_zero_denominator(spark):
    rows = [
        ("sum", "a", 6.0),
        ("n", "a", 3.0),
        ("sum", "b", 1.0),
        ("n", "b", 0.0),
        ("sum", "c", 1.0),
    ]
    steps_df = create_df(spark, rows, "metric STRING, series STRING, x DOUBLE")
    assert_rows_equal(
        series.divide_series(steps_df, "x", "sum", "n"), [("a", 2.0), ("b", None)]
    )


def test_level_thresholds_are_inclusive(spark):
    values_df = create_df(spark, [(69.9,), (70.0,), (80.0,), (85.0,)], "value DOUBLE")
    value_col = col("value")
    levels_df = values_df.select(
        threshold_level(value_col).alias("a"),
        range_level(value_col, lit(0), lit(100)).alias("b"),
    )
    assert_rows_equal(
        levels_df,
        [("green", "green"), ("green", "orange"), ("red", "orange"), ("red", "red")],
    )


def test_panel_pushes_down_metric_filter(spark, sample_data):
    plan = get_physical_plan(dashboards.ingestion_throughput(spark, sample_data))
    assert f"EqualTo(metric,{panels.LOADED_ROWS})" in plan


@pytest.mark.parametrize("name", panels.PANELS)
def test_time_range_is_pushed_down_without_changing_step_values(
    spark, sample_data, name
):
    query = getattr(dashboards, name)
    filtered_df = query(
        spark, sample_data, start=timestamp_at(0), end=timestamp_at(120)
    )
    assert "GreaterThanOrEqual(ts," in get_physical_plan(
        filtered_df
    ) and "LessThanOrEqual(ts," in get_physical_plan(filtered_df)
    assert not filtered_df.isEmpty()
    assert_rows_equal(
        filtered_df,
        query(spark, sample_data).filter(
            col("t").between(timestamp_at(0), timestamp_at(120))
        ),
    )


def test_metric_queries_use_single_scan_and_expected_shuffle_count(spark, sample_data):
    samples_df = read_table(spark, sample_data, "metric_samples")
    for df, expected_exchanges in [
        (panels.summarize_by_minute(samples_df, panels.PANELS.values()), 1),
        (compute_counter_rate(series.to_points(samples_df)), 1),
        (compute_counter_rate(series.to_points(samples_df), 60, 5), 2),
    ]:
        assert (
            get_physical_plan(df).count("FileScan"),
            get_physical_plan(df).count("Exchange"),
        ) == (1, expected_exchanges)


def test_memory_panel_shows_exactly_the_monitored_containers(spark):
    monitored = """flink-jobmanager flink-taskmanager flink-app kafka-broker zookeeper flume-shipper doris-be doris-fe
        api-app api-db edge-nginx grafana""".split()
    names = [*monitored, "Grafana", "grafana-2", "redis", None]
    rows = [
        row
        for name in names
        for row in make_metric_samples(
            "container_memory_usage_bytes", [(0, 2**21)], name=name
        )
    ]
    panel_df = panels.PANELS["container_memory_mb"](
        create_df(spark, rows, "metric_samples"), end=timestamp_at(0)
    )
    assert_rows_equal(
        panel_df.select("container", "memory_mb"), [(name, 2.0) for name in monitored]
    )


def test_load_tolerates_label_collisions_and_out_of_range_timestamps(spark, tmp_path):
    body = 'a{job="own",exported_job="older"} 1\nb 1 99999999999999999999\nc 1 9223372036854775807\n'
    append_parquet_file(
        tmp_path / "scrape_pages.parquet",
        [(1, "j", "i", timestamp_at(0), "text", body)],
        "scrape_pages",
    )
    load_metric_scrapes(spark, str(tmp_path), str(tmp_path))
    (sample,) = ResultFolder(spark, str(tmp_path)).read("metric_samples").collect()
    assert sample.labels == {
        "job": "j",
        "instance": "i",
        "exported_exported_job": "own",
        "exported_job": "older",
    }
    assert_rows_equal(
        ResultFolder(spark, str(tmp_path)).read("untimed_samples").select("metric"),
        [("b",), ("c",)],
    )


def test_outage_requires_gap_across_all_series_of_target(spark):
    rows = make_metric_samples(
        "a", [(0, 1), (30, 1), (90, 1), (86_500, 1)], job="j"
    ) + make_metric_samples("b", [(59.5, None)], job="j")
    outages_df = detect_scrape_outages(
        create_df(
            spark,
            rows + make_metric_samples("a", [(70, 1)], job="other"),
            "metric_samples",
        )
    )
    resolved_outages = [
        ("j", "", timestamp_at(59.5), timestamp_at(90), 30.5),
        ("j", "", timestamp_at(90), timestamp_at(86_500), 86_410.0),
    ]
    assert_rows_equal(
        outages_df, [*resolved_outages, ("other", "", timestamp_at(70), None, 86_430.0)]
    )


def test_bean_scrapes_load_idempotently_and_populate_panels(spark, tmp_path):
    bean = "kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=Logs><>Count"
    output_dir = tmp_path / "out"
    for scrape_times in ([15, 30], [30, 45, 60], []):
        pages = [
            (
                time,
                "kafka",
                "b:1",
                timestamp_at(time),
                "beans",
                f"{bean}: {100 + 2 * time}\njunk\n",
            )
            for time in scrape_times
        ]
        append_parquet_file(tmp_path / "scrape_pages.parquet", pages, "scrape_pages")
        rates_df = bean_scrapes_to_rates(
            spark, str(tmp_path), str(output_dir), start=timestamp_at(60)
        )
    assert read_table(spark, str(output_dir), "metric_samples").count() == 4
    assert_rows_equal(
        rates_df.drop("metric"),
        [("instance=b:1,job=kafka,topic=Logs", timestamp_at(60), 2.0)],
    )
    assert_rows_equal(
        dashboards.broker_throughput(spark, str(output_dir)).drop("series"),
        [(timestamp_at(60), "Logs", 2.0)],
    )


# One JMX bean per relabel rule, each followed by its expected metric sample.
BROKER_BEANS = """
kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=T><>Count
    COUNTER kafka_server_brokertopicmetrics_bytesin_total{topic=T}
kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>Count
    COUNTER kafka_server_brokertopicmetrics_bytesin_total{}
kafka.consumer<type=consumer-fetch-manager-metrics, client-id=C-1><>records-lag
    GAUGE kafka_consumer_fetch_manager_records_lag{client_id=C-1}
kafka.producer<type=producer-metrics, client-id=P><>send-rate
    GAUGE kafka_producer_send_rate{client_id=P}
kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Fetch><>Mean
    GAUGE kafka_network_requestmetrics_totaltimems_mean{request=Fetch}
kafka.log<type=LogSize, name=Size, topic=T, partition=3><>Value
    GAUGE kafka_log_size_bytes{partition=3,topic=T}
kafka.server<type=ReplicaManager, name=LeaderCount><>Value
    GAUGE kafka_server_replicamanager_leadercount{}
kafka.controller<type=KafkaController, name=Active><>Value
    GAUGE kafka_controller_active{}
java.lang<type=Memory><NonHeapMemoryUsage>used
    GAUGE kafka_jvm_memory_used{area=NonHeapMemoryUsage}
java.lang<type=GarbageCollector, name=G1 Old><>CollectionTime
    GAUGE kafka_jvm_gc_collectiontime{gc_name=G1 Old}
kafka.server<type=Fetcher, name=MaxLag><>Value
    GAUGE kafka_server_fetcher_maxlag{}
"""
SHIPPER_BEANS = """
org.apache.flume.channel<type=Mem, name=C1><>ChannelSize
    GAUGE flume_channel_channelsize{name=C1,type=Mem}
org.apache.flume.source<type=Exec, name=R1><>EventReceivedCount
    GAUGE flume_source_eventreceivedcount{name=R1,type=Exec}
org.apache.flume.sink<type=Topic, name=K1><>Drain-Count
    GAUGE flume_sink_drain_count{name=K1,type=Topic}
java.lang<type=Memory><HeapMemoryUsage>Max
    GAUGE jvm_memory_heap_max{}
java.lang<type=GarbageCollector, name=G1 Old><>CollectionCount
    GAUGE jvm_gc_collectioncount{name=G1 Old}
"""


@pytest.mark.parametrize(
    ("rules", "cases"),
    [(BROKER_RULES, BROKER_BEANS), (SHIPPER_RULES, SHIPPER_BEANS)],
    ids="bs",
)
def test_each_relabel_rule_produces_expected_sample(spark, rules, cases):
    lines = [line.strip() for line in cases.strip().splitlines()]
    beans_df = create_df(
        spark,
        [(bean, bean, "1") for bean in lines[::2]],
        "source STRING, bean STRING, number STRING",
    )
    formatted_sample = format_string(
        "%s %s{%s}", "metric_type", "metric", series_name()
    )
    assert_rows_equal(
        relabel_beans(beans_df, rules).select("source", formatted_sample),
        zip(lines[::2], lines[1::2]),
    )


def test_relabel_beans_applies_first_matching_rule(spark):
    beans = [
        (
            "kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=Logs><>Count",
            "3",
        ),
        ("pool<size=8>Max-Idle", "1"),
        ("unknown<>", "1"),
    ]
    pool_size_rule = RelabelRule(
        r"pool<size=(\d+)>(.+)", "pool_$2", {"Kind": "$2"}, value="$1"
    )
    rules = [*BROKER_RULES, pool_size_rule, RelabelRule("pool.*", "late")]
    relabelled_df = relabel_beans(
        create_df(spark, beans, "bean STRING, number STRING"), rules
    )
    assert sorted(map(tuple, relabelled_df.collect())) == [
        (panels.BROKER_MESSAGES, {"topic": "Logs"}, "COUNTER", 3.0),
        ("pool_max_idle", {"kind": "Max-Idle"}, "GAUGE", 8.0),
    ]
