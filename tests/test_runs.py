"""Tests for parsing, comparing, importing and archiving load-test measurements."""

from __future__ import annotations

from logweir.functions.text import parse_memory
from logweir.jobs.runs import compare_runs, import_run_folders
from logweir.operators.runs import (
    comparison,
    containers,
    counters,
    load,
    measurements,
    snapshots,
)
from logweir.sources.run_folders import (
    archive_runs,
    read_archive,
    read_collected,
    read_collected_lines,
)
from logweir.sources.tables import read_table
from tests.awkward_tables import build_edge_case_rows
from tests.made_up import make_run_lines
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    settings,
    collect_sorted_tuples,
)


def test_memory_is_converted_to_mebibytes(spark):
    usage_df = create_df(spark, [("1.5GiB / 8GiB",)], "text STRING")
    parsed_df = usage_df.select(
        parse_memory("text").alias("converted"),
        parse_memory("text", False).alias("bare"),
    )
    assert collect_sorted_tuples(parsed_df) == [(1536, 1.5)]


def test_container_can_match_multiple_components_or_none(spark):
    rows = [
        ("baseline_t", "Flink-Kafka-bridge"),
        ("baseline_t", "zookeeper"),
        ("candidate_t", "redis"),
    ]
    tagged_df = containers.tag_components(
        create_df(spark, rows, "run STRING, container STRING")
    )
    assert_rows_equal(tagged_df.select("component"), [("messaging",), ("processing",)])


def test_write_throughput_is_zero_for_zero_interval_and_negative_on_counter_decrease(
    spark,
):
    lines = [
        f"{time},1,1,1,1,1,1,{written_rows}"
        for time, written_rows in [(0, 0), (10, 100), (10, 150), (20, 50)]
    ]
    file_spec = measurements.QUERY_VOLUMES
    rates_df = measurements.compute_write_throughput(
        file_spec.read(
            create_df(spark, make_run_lines("r", file_spec.path, lines), "run_lines")
        )
    )
    assert_rows_equal(
        rates_df.select("written_rows", "rows_per_second"),
        [(100, 10.0), (150, 0.0), (50, -10.0)],
    )


def test_io_rates_convert_units_and_handle_counter_reset(spark):
    net_io_samples = [
        (0, "900kB / 1B"),
        (10, "1.1MB / --"),
        (15, "--"),
        (20, "50kB / --"),
    ]
    rows = [
        {"run": "r", "container": "c", "epoch_s": seconds, "net_io": text}
        for seconds, text in net_io_samples
    ]
    stats_df = create_df(spark, rows, "container_stats")
    assert collect_sorted_tuples(counters.compute_container_io_rates(stats_df)) == [
        ("r", "c", "network_in", 250_000, 20, 1, 12_500)
    ]


def test_dropped_lines_are_reported_with_a_reason(spark):
    file_spec = measurements.DASHBOARD_METRICS
    lines_df = create_df(
        spark,
        make_run_lines("r", file_spec.path, ["timestamp,a,b,c,d", "1,a,2,0,0", "2,a"]),
        "run_lines",
    )
    assert_rows_equal(
        file_spec.dropped(lines_df).select("line_no", "reason"),
        [(1, "time"), (3, "field_count")],
    )


def test_faster_verdict_requires_strictly_lower_time(spark):
    means_by_test = {
        "a": (200.0, 150.0),
        "b": (200.0, 200.0),
        "c": (0.0, 5.0),
        "d": (1.0, None),
    }
    rows = [
        (f"{variant}_{test}", "query_time", mean)
        for test, means in means_by_test.items()
        for variant, mean in zip(("baseline", "candidate"), means)
    ]
    comparison_df = comparison.compare_runs(
        create_df(spark, rows, "run STRING, measure STRING, mean DOUBLE")
    )
    expected = [("a", -25.0, "faster"), ("b", 0.0, "slower"), ("c", None, None)]
    assert_rows_equal(comparison_df.select("test", "percent_diff", "verdict"), expected)


def test_reordered_timings_are_not_reported_as_faster(spark):
    timings_by_run = {"baseline_t": (0.1, 0.2, 0.3), "candidate_t": (0.3, 0.2, 0.1)}
    path = measurements.QUERY_METRICS.path
    lines = [
        row
        for run, values in timings_by_run.items()
        for row in make_run_lines(run, path, [f"1,1,1,{v},1,1,0" for v in values])
    ]
    stats_df = containers.parse_container_stats(create_df(spark, [], "container_stats"))
    comparison_df = comparison.compare_runs(
        comparison.aggregate_run_measures(
            stats_df, create_df(spark, lines, "run_lines")
        )
    )
    assert collect_sorted_tuples(comparison_df.select("percent_diff", "verdict")) == [
        (0.0, "slower")
    ]


def test_missing_and_header_only_files_are_reported(spark, tmp_path):
    lines = make_run_lines(
        "baseline_t", measurements.QUERY_METRICS.path, ["timestamp,a,b,c,d,e,f"]
    )
    lines += make_run_lines(
        "baseline_t", measurements.DASHBOARD_METRICS.path, ["1,a,2,0,0"]
    )
    results = compare_runs(
        create_df(spark, [], "container_stats"),
        create_df(spark, lines, "run_lines"),
        str(tmp_path),
    )
    assert results.read("comparison").isEmpty()
    expected = [
        ("container", 0, "missing"),
        ("topic", 0, "missing"),
        ("database", 0, "empty"),
        ("dashboard", 1, "ok"),
    ]
    assert_rows_equal(results.read("inputs").drop("run"), expected)


def test_union_runs_fills_missing_columns_with_null(spark):
    union_df = comparison.union_runs(
        {"a": create_df(spark, [(1,)], "x INT"), "b": create_df(spark, [(2,)], "y INT")}
    )
    assert_rows_equal(union_df, [("a", 1, None), ("b", None, 2)])


def test_pivot_db_counters_accepts_custom_mapping(spark):
    path = f"database/clickhouse_events_{timestamp_at(0).timestamp():.0f}.txt"
    lines_df = create_df(
        spark, make_run_lines("r", path, ["SelectedRows\t7"]), "run_lines"
    )
    assert collect_sorted_tuples(
        snapshots.pivot_db_counters(lines_df, {"read_rows": ("events", "SelectedRows")})
    ) == [("r", timestamp_at(0), 7)]


def test_archive_round_trip_preserves_values(spark, tmp_path):
    tables = {
        name: create_df(spark, build_edge_case_rows()[name], name)
        for name in ("container_stats", "load_results")
    }
    archive_runs(spark, str(tmp_path), tables)
    for name, df in tables.items():
        assert_rows_equal(
            read_archive(spark, str(tmp_path), name).fillna(""), df.fillna("")
        )


def test_rearchiving_overwrites_only_that_run(spark, tmp_path):
    for rows in ([("a", 1, 0), ("a", 1, 1), ("A", 2, 0)], [("a", 3, 0)]):
        archive_runs(
            spark,
            str(tmp_path),
            {"load_results": create_df(spark, rows, "load_results")},
        )
    assert_rows_equal(
        read_archive(spark, str(tmp_path), "load_results").select("run", "epoch_s"),
        [("a", 3), ("A", 2)],
    )
    assert read_archive(spark, str(tmp_path), "container_stats").isEmpty()


def test_read_archive_finds_files_recursively(spark, tmp_path):
    archive_runs(
        spark,
        str(tmp_path),
        {"load_results": create_df(spark, [("a", 1, 0)], "load_results")},
    )
    (csv_path,) = tmp_path.glob("run_folder=a/*/*.csv")
    (csv_path.parent / "more").mkdir()
    (csv_path.parent / "more" / "copy.csv").write_bytes(csv_path.read_bytes())
    assert csv_path.read_text().startswith('"run","epoch_s"')
    assert read_archive(spark, str(tmp_path), "load_results").count() == 2


def test_read_archive_ignores_uncommitted_revision(spark, tmp_path):
    for epoch in (1, 2):
        archive_runs(
            spark,
            str(tmp_path),
            {"load_results": create_df(spark, [("a", epoch, 0)], "load_results")},
        )
    max((tmp_path / "_complete").glob("revision=*")).unlink()
    assert collect_sorted_tuples(
        read_archive(spark, str(tmp_path), "load_results").select("epoch_s")
    ) == [(1,)]


def test_run_folders_are_imported_recursively(spark, tmp_path):
    lines = [f"key{number}:{number}\r" for number in range(300)]
    files = {
        "a+b c/inner/docker_stats_continuous.csv": "timestamp,name,a,b,c,d,e,pids\n5,web,1%,1B / 2B,2%,x,y,3\n6,cut",
        "a+b c/soak_20250301_120000.csv": "timestamp,requests_sent,http_status,response_time_ms\n5,0,000,12\n",
        "a+b c/inner/redis/info_5.txt": "\n".join(lines) + "\n",
        "other/summary.md": "not a measurement",
    }
    for name, text in files.items():
        path = tmp_path / "all runs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    data_dir = str(tmp_path / "data")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        import_run_folders(spark, str(tmp_path / "all runs"), data_dir)

    stats_df = read_table(spark, data_dir, "container_stats").select(
        "run", "epoch_s", "container", "pids"
    )
    assert_rows_equal(stats_df, [("a+b c", 5, "web", 3), ("a+b c", 6, "cut", None)])
    assert_rows_equal(
        read_table(spark, data_dir, "load_results"), [("a+b c", 5, 0, "000", 12)]
    )
    assert_rows_equal(
        read_table(spark, data_dir, "run_lines"),
        make_run_lines("a+b c", "redis/info_5.txt", lines),
    )


def test_missing_folder_returns_empty_dataframe(spark, tmp_path):
    assert read_collected(spark, str(tmp_path / "none"), "load_results").isEmpty()
    assert read_collected(spark, str(tmp_path), "container_stats").isEmpty()
    assert read_collected_lines(spark, str(tmp_path / "none")).isEmpty()


def test_requests_with_null_response_time_are_counted(spark):
    rows = [
        ("a", 0, 0, "000", None),
        ("a", 0, 1, "503", None),
        ("a", 0, 2, "200", 8),
        ("b", 0, 0, None, None),
    ]
    summary_df = load.summarize_response_times(create_df(spark, rows, "load_results"))
    assert_rows_equal(
        summary_df, [("a", 3, 1, 1, 8.0, 8.0, 8.0, 8.0, 8), ("b", 1, 0, 0, *[None] * 5)]
    )


def test_samples_with_out_of_range_timestamps_are_not_merged_or_dropped(spark):
    out_of_range_epochs = (1741478400000, 1741478410000)
    lines = make_run_lines(
        "r",
        "kafka/consumer_metrics.csv",
        [f"{epoch},t,t,g,1,2,{lag}" for lag, epoch in enumerate(out_of_range_epochs)],
    )
    lines += [
        ("r", f"redis/info_{epoch}.txt", 1, f"used_memory:{used_memory}")
        for used_memory, epoch in enumerate(out_of_range_epochs)
    ]
    lines_df = create_df(spark, lines, "run_lines")
    lag_df = measurements.compute_consumer_lag(
        measurements.CONSUMER_METRICS.read(lines_df)
    )
    assert_rows_equal(lag_df.select("ts", "total_lag"), [(None, 0), (None, 1)])
    assert_rows_equal(
        snapshots.pivot_cache_status(lines_df).select("ts", "used_memory"),
        [(None, 0), (None, 1)],
    )


def test_consumer_group_rates_compare_samples_with_same_partition_count(spark):
    offsets = [
        (0, 10),
        (0, 10),
        (10, 99),
        (20, "-"),
        (20, 30),
        (4000, 60),
        (4000, 40),
        (4010, 0),
        (4010, 50),
    ]
    lines = make_run_lines(
        "r",
        "kafka/consumer_metrics.csv",
        [f"{time},t,t,g,{offset},0,0" for time, offset in offsets],
    )
    rates_df = measurements.compute_consumer_group_rates(
        measurements.CONSUMER_METRICS.read(create_df(spark, lines, "run_lines"))
    )
    assert_rows_equal(
        rates_df,
        [
            ("r", "g", "t", 4000, 2, 4000, 80, 0.02),
            ("r", "g", "t", 4010, 2, 10, -50, -5.0),
        ],
    )


def test_end_to_end_latency_uses_reported_totals(spark):
    lines = make_run_lines(
        "a",
        "e2e_latency/latency.csv",
        [f"1,x,1,2,3,4,{total}" for total in (-10, 30, "", " 5")],
    )
    lines += make_run_lines(
        "b", "e2e_latency/latency.csv", ["time,a,b,c,d,e,f", "1,x,1,2,3,4,-"]
    )
    summary_df = measurements.summarize_end_to_end_latency(
        measurements.LATENCY_PROBES.read(create_df(spark, lines, "run_lines"))
    )
    assert_rows_equal(
        summary_df,
        [("a", 4, 2, -10, 30, 10.0, 10.0, 28.0, 29.6), ("b", 1, 1, *[None] * 6)],
    )


def test_snapshot_parsing_tolerates_duplicate_keys_and_non_object_elements(spark):
    jobs_json = r"""{"jobs":[{"jid":"a","duration":"1","start-time":5},
        "{\"jid\":\"no\"}",[],null,{"jid":"b","x":1,"x":2}]}"""
    dashboards_json = """[{"x":{"y":1,"y":2}},7,{"type":"dash-db","uid":8},{"type":"dash-db","z":1,"z":2,"uid":"main"}]"""
    rows = [
        ("r", "flink/jobs_1.json", 1, jobs_json),
        ("r", "grafana/dashboards_1.json", 1, dashboards_json),
    ]
    lines_df = create_df(spark, rows, "run_lines")
    jobs_df = snapshots.flatten_job_snapshots(lines_df).select(
        "job_id", "start_time", "duration"
    )
    assert_rows_equal(jobs_df, [("a", 5, None), ("b", None, None)])
    assert_rows_equal(
        snapshots.extract_dashboard_ids(lines_df).select("dashboard_id"), [("main",)]
    )


def test_all_cache_keys_and_db_counters_are_pivoted_to_columns(spark):
    keys = """connected_clients used_memory used_memory_rss used_memory_peak used_cpu_sys used_cpu_user
        rejected_connections keyspace_hits keyspace_misses expired_keys evicted_keys total_commands_processed
        instantaneous_ops_per_sec""".split()
    lines = make_run_lines(
        "r",
        "redis/info_1.txt",
        [*(f"{key}:{n}\r" for n, key in enumerate(keys)), "db0:keys=1,ttl=0"],
    )
    lines += make_run_lines(
        "r",
        "database/clickhouse_metrics_1.txt",
        ["Query\t1", "QueryPerSecond\t2", "MemoryTracking\t3"],
    )
    events = [
        "ReadBufferFromFileDescriptorRead\t4",
        "WriteBufferFromFileDescriptorWrite\t5",
    ]
    lines += make_run_lines(
        "r",
        "database/clickhouse_events_1.txt",
        [*events, "ReadCompressedBytes\t6", "WrittenRows\t7"],
    )
    lines_df = create_df(spark, lines, "run_lines")
    status = snapshots.pivot_cache_status(lines_df).drop("run", "ts").first().asDict()
    assert status == {key: n for n, key in enumerate(keys)} | {
        "keyspace_db0": "keys=1;ttl=0"
    }
    columns = "query_count qps memory_usage read_bytes written_bytes read_rows written_rows".split()
    assert snapshots.pivot_db_counters(lines_df).drop(
        "run", "ts"
    ).first().asDict() == dict(zip(columns, range(1, 8)))
