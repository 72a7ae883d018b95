"""Metrics for load-test runs and comparisons between baseline and candidate runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from logweir.jobs.runs import compare_runs
from logweir.operators.projection import union_by_name
from logweir.operators.runs import comparison, containers, counters, load, measurements
from logweir.plans.outputs import resolve_output_folder, publish
from logweir.sources.run_folders import archive_runs, read_archive
from logweir.sources.tables import read_table

INTEGER_TEMPLATE = (
    r"if(regexp_full_match({0}, '[+-]?\d+'), try_cast({0} AS BIGINT), NULL)"
)
DECIMAL_TEMPLATE = r"if(regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast({0} AS DOUBLE), NULL)"
_integer = INTEGER_TEMPLATE.format
_decimal = DECIMAL_TEMPLATE.format


def _fields_sql(path: str, *field_counts: int) -> str:
    return f"""(
        SELECT run, f, {_integer("f[1]")} AS epoch_s, to_timestamp(epoch_s) AS ts
        FROM (SELECT run, string_split(line, ',') AS f FROM run_lines WHERE file_path = '{path}')
        WHERE len(f) IN {list(field_counts)} AND epoch_s IS NOT NULL)"""


_QUERY_FIELDS = _fields_sql("database/query_metrics.csv", 7, 8)
_DASHBOARD_TIMES = f"""(
    SELECT run, ts, f[2] AS dashboard_id, {_decimal("f[3]")} AS load_time
    FROM {_fields_sql("grafana/dashboard_metrics.csv", 5)})"""

READ_CONTAINER_STATS_SQL = rf"""
    SELECT run, to_timestamp(epoch_s) AS ts, container, {_decimal("rtrim(cpu_perc, '%')")} AS cpu_percent,
        {_decimal("rtrim(mem_perc, '%')")} AS mem_percent,
        try_cast(used.amount AS DOUBLE) * 1024.0 ** (list_position(['B', 'KiB', 'MiB', 'GiB', 'TiB'], used.unit) - 3)
            AS mem_usage_mb,
        pids
    FROM (
        SELECT *, regexp_extract(mem_usage, '^([+-]?(?:\d+\.?\d*|\.\d+))(B|[KMGT]iB)', ['amount', 'unit']) AS used
        FROM container_stats)"""


def read_container_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read container stats for all runs, parsing timestamps, percentages and memory usage in MiB."""
    return containers.parse_container_stats(
        read_table(spark, sf_dir, "container_stats")
    )


READ_TOPIC_METRICS_SQL = f"""
    SELECT run, ts, nullif(f[2], '') AS topic, {_integer("f[3]")} AS topic_partition, {_integer("f[4]")} AS leader,
        nullif(f[5], '') AS replicas, nullif(f[6], '') AS isr, {_integer("f[7]")} AS offsets, {_integer("f[8]")} AS lag
    FROM {_fields_sql("kafka/topic_metrics.csv", 8)}"""


def read_topic_metrics(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write topic and partition metrics for all runs to a typed table and report dropped lines."""
    return _publish_file(
        spark, sf_dir, "topic_metrics", measurements.TOPIC_METRICS, output
    )


READ_QUERY_METRICS_SQL = f"""
    SELECT run, ts, {_integer("f[2]")} AS query_count, {_decimal("f[3]")} AS qps,
        {_decimal("f[4]")} AS avg_query_time_ms, {_decimal("f[5]")} AS max_query_time_ms,
        {_decimal("f[6]")} AS min_query_time_ms, {_integer("f[7]")} AS failed_queries
    FROM {_QUERY_FIELDS} WHERE len(f) = 7
    UNION ALL BY NAME
    SELECT run, ts, {_integer("f[2]")} AS query_count, {_decimal("f[3]")} AS qps, {_integer("f[4]")} AS memory_usage,
        {_integer("f[5]")} AS read_bytes, {_integer("f[6]")} AS written_bytes, {_integer("f[7]")} AS read_rows,
        {_integer("f[8]")} AS written_rows
    FROM {_QUERY_FIELDS} WHERE len(f) = 8"""


def read_query_metrics(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write database metrics for all runs, in either CSV layout, to one table and report dropped lines."""
    return _publish_file(
        spark, sf_dir, "query_metrics", measurements.QUERY_METRICS, output
    )


READ_DASHBOARD_METRICS_SQL = f"""
    SELECT run, ts, nullif(f[2], '') AS dashboard_id, {_decimal("f[3]")} AS load_time_ms,
        {_decimal("f[4]")} AS query_time_ms, {_decimal("f[5]")} AS rendering_time_ms
    FROM {_fields_sql("grafana/dashboard_metrics.csv", 5)}"""


def read_dashboard_metrics(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write dashboard load times for all runs to a typed table and report dropped lines."""
    return _publish_file(
        spark, sf_dir, "dashboard_metrics", measurements.DASHBOARD_METRICS, output
    )


def _publish_file(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    file: measurements.MeasurementFile,
    output: str | None,
) -> DataFrame:
    lines = read_table(spark, sf_dir, "run_lines")
    return publish(
        name,
        file.read(lines).drop("line_no", "epoch_s"),
        output,
        dropped_lines=file.dropped(lines),
    )


_COMPONENT_SAMPLES = f"""(
    FROM ({READ_CONTAINER_STATS_SQL})
    JOIN (VALUES
        ('baseline_', 'ingestion', 'nginx|flume'), ('candidate_', 'ingestion', 'nginx|filebeat'),
        ('baseline_', 'messaging', 'kafka'), ('candidate_', 'messaging', 'kafka'),
        ('baseline_', 'processing', 'flink'), ('candidate_', 'processing', 'flink'),
        ('baseline_', 'storage', 'doris|redis'), ('candidate_', 'storage', 'clickhouse')) words(kind, component, word)
    ON starts_with(run, kind) AND regexp_matches(lower(container), word))"""

COMPONENT_USAGE_SQL = f"""
    SELECT run, component, count(*) AS samples, avg(cpu_percent) AS avg_cpu_percent, avg(mem_percent) AS avg_mem_percent
    FROM {_COMPONENT_SAMPLES} GROUP BY ALL"""


def component_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean CPU and memory usage per run and system component."""
    return containers.compute_component_usage(read_container_stats(spark, sf_dir))


DASHBOARD_LOAD_TIMES_SQL = f"""
    SELECT run, 'dashboard' AS scope, dashboard_id, count(load_time) AS samples, avg(load_time) AS avg_load_time_ms
    FROM {_DASHBOARD_TIMES} WHERE dashboard_id != '' GROUP BY ALL
    UNION ALL SELECT run, 'overall', '', count(load_time), avg(load_time) FROM {_DASHBOARD_TIMES} GROUP BY ALL"""


def dashboard_load_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean dashboard load time per run, by dashboard and overall."""
    lines = read_table(spark, sf_dir, "run_lines")
    return measurements.compute_dashboard_load_times(
        measurements.DASHBOARD_METRICS.read(lines)
    )


WRITE_THROUGHPUT_SQL = f"""
    SELECT run, ts, written_rows,
        coalesce((written_rows - lag(written_rows) OVER w) / nullif(epoch_s - lag(epoch_s) OVER w, 0), 0)
            AS rows_per_second
    FROM (SELECT *, {_integer("f[8]")} AS written_rows FROM {_QUERY_FIELDS} WHERE len(f) = 8)
    WINDOW w AS (PARTITION BY run ORDER BY epoch_s, written_rows NULLS FIRST)
    QUALIFY row_number() OVER w > 1"""


def write_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rows written per second between consecutive database samples in each run."""
    return measurements.compute_write_throughput(
        measurements.QUERY_VOLUMES.read(read_table(spark, sf_dir, "run_lines"))
    )


CONSUMER_LAG_SQL = f"""
    SELECT run, ts, f[4] AS consumer_group, f[2] AS topic, count(*) AS partition_count,
        sum({_integer("f[7]")})::BIGINT AS total_lag, max({_integer("f[7]")}) AS max_lag
    FROM {_fields_sql("kafka/consumer_metrics.csv", 7)} WHERE f[2] = f[3] GROUP BY ALL"""


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total and maximum consumer lag per run, consumer group, topic and sample timestamp."""
    return measurements.compute_consumer_lag(
        measurements.CONSUMER_METRICS.read(read_table(spark, sf_dir, "run_lines"))
    )


CONSUMER_GROUP_RATES_SQL = f"""
    SELECT run, consumer_group, topic, epoch_s, partition_count, epoch_s - lag(epoch_s) OVER w AS elapsed_seconds,
        try_cast(consumed - lag(consumed) OVER w AS BIGINT) AS messages,
        (consumed - lag(consumed) OVER w) / elapsed_seconds AS messages_per_second
    FROM (
        SELECT run, f[4] AS consumer_group, f[2] AS topic, epoch_s, count(*) AS partition_count,
            sum({_integer("f[5]")}) AS consumed
        FROM {_fields_sql("kafka/consumer_metrics.csv", 7)} WHERE f[2] = f[3]
        GROUP BY ALL HAVING count({_integer("f[5]")}) = count(*))
    WINDOW w AS (PARTITION BY run, consumer_group, topic, partition_count ORDER BY epoch_s)
    QUALIFY elapsed_seconds IS NOT NULL"""


def consumer_group_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute messages consumed per second between consecutive samples, by run, consumer group and topic."""
    return measurements.compute_consumer_group_rates(
        measurements.CONSUMER_METRICS.read(read_table(spark, sf_dir, "run_lines"))
    )


END_TO_END_LATENCY_SQL = f"""
    SELECT run, count(*) AS probes, count(*) - count(total) AS unmeasured, min(total) AS min_ms, max(total) AS max_ms,
        avg(total) AS avg_ms, quantile_cont(total, 0.5) AS p50_ms, quantile_cont(total, 0.95) AS p95_ms,
        quantile_cont(total, 0.99) AS p99_ms
    FROM (SELECT run, {_integer("f[7]")} AS total FROM {_fields_sql("e2e_latency/latency.csv", 7)}) GROUP BY run"""


def end_to_end_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize end-to-end probe latency per run and count probes with no measurement."""
    return measurements.summarize_end_to_end_latency(
        measurements.LATENCY_PROBES.read(read_table(spark, sf_dir, "run_lines"))
    )


STAGE_LATENCY_SQL = f"""
    SELECT run, stage, count(*) AS samples, min(delay) AS min_ms, max(delay) AS max_ms, avg(delay) AS avg_ms,
        quantile_cont(delay, 0.95) AS p95_ms
    FROM (
        SELECT run, stage, {_integer("f[field + 1]")} - {_integer("f[field]")} AS delay
        FROM {_fields_sql("e2e_latency/latency.csv", 7)},
            (VALUES ('shipping', 3), ('processing', 4), ('storing', 5)) stages(stage, field))
    WHERE delay IS NOT NULL GROUP BY ALL"""


def stage_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize latency per run for the shipping, processing and storing stages."""
    return measurements.summarize_stage_latency(
        measurements.LATENCY_PROBES.read(read_table(spark, sf_dir, "run_lines"))
    )


# Computes the increase of each counter in {readings}, a query with columns {keys}, ts and total.
GROWTH_TEMPLATE = """
    SELECT {keys}, sum(if(total < before, total, total - before))::DOUBLE AS increase,
        (epoch(max(ts)) - epoch(min(ts)))::BIGINT AS seconds, count(*) FILTER (total < before) AS resets,
        increase / seconds AS per_second
    FROM (
        SELECT {keys}, ts, max(total) AS total, lag(max(total)) OVER (PARTITION BY {keys} ORDER BY ts) AS before
        FROM ({readings}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {keys}, ts)
    GROUP BY {keys} HAVING count(*) > 1"""

CONTAINER_IO_RATES_SQL = GROWTH_TEMPLATE.format(
    keys="run, container, counter",
    readings=r"""
        SELECT run, container, counter, to_timestamp(epoch_s) AS ts,
            floor(0.5 + try_cast(size.amount AS DOUBLE)
                * 1000 ** (list_position(['', 'k', 'M', 'G', 'T', 'P'], size.unit) - 1)) AS total
        FROM (
            SELECT *, unnest(['network_in', 'network_out', 'disk_read', 'disk_write']) AS counter,
                regexp_extract(split_part(unnest([net_io, net_io, block_io, block_io]), ' / ', unnest([1, 2, 1, 2])),
                    '^([+-]?(?:\d+\.?\d*|\.\d+))([kMGTP]?)B', ['amount', 'unit']) AS size
            FROM container_stats)""",
)


def container_io_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute network and disk I/O in bytes per second by run and container, accounting for restarts."""
    return counters.compute_container_io_rates(
        read_table(spark, sf_dir, "container_stats")
    )


TOPIC_PRODUCTION_RATES_SQL = GROWTH_TEMPLATE.format(
    keys="run, topic, topic_partition",
    readings=f"SELECT run, topic, topic_partition, ts, offsets AS total FROM ({READ_TOPIC_METRICS_SQL})",
)


def topic_production_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute messages produced per second by run and topic partition."""
    return counters.compute_topic_production_rates(
        measurements.TOPIC_METRICS.read(read_table(spark, sf_dir, "run_lines"))
    )


LOAD_SUMMARY_SQL = """
    SELECT run, count(*) AS total_requests, max(epoch_s) - min(epoch_s) AS elapsed_seconds,
        total_requests / nullif(elapsed_seconds, 0) AS requests_per_second
    FROM load_results GROUP BY run"""


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the request count, duration and throughput of each load test."""
    return load.summarize_load_tests(read_table(spark, sf_dir, "load_results"))


LOAD_PROGRESS_SQL = """
    SELECT run, requests_sent + 1 AS requests, epoch_s - min(epoch_s) OVER (PARTITION BY run) AS elapsed_seconds,
        requests / nullif(elapsed_seconds, 0) AS requests_per_second
    FROM load_results QUALIFY requests > 0 AND requests % 1000 = 0"""


def load_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each load test's cumulative request rate every 1,000 requests."""
    return load.compute_load_test_progress(read_table(spark, sf_dir, "load_results"))


LOAD_RESPONSE_TIMES_SQL = """
    SELECT run, count(*) AS requests, count(*) FILTER (http_status = '000') AS unanswered,
        count(*) FILTER (http_status LIKE '5%') AS server_errors, avg(response_time_ms) AS avg_ms,
        quantile_cont(response_time_ms, 0.5) AS p50_ms, quantile_cont(response_time_ms, 0.95) AS p95_ms,
        quantile_cont(response_time_ms, 0.99) AS p99_ms, max(response_time_ms) AS max_ms
    FROM load_results GROUP BY run"""


def load_response_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize client-side results per load test: failed requests and exact response-time percentiles."""
    return load.summarize_response_times(read_table(spark, sf_dir, "load_results"))


FIT_CPU_LOAD_MODEL_SQL = f"""
    WITH per_second AS (SELECT run, epoch_s, count(*) AS n FROM load_results GROUP BY ALL),
    points AS (
        SELECT run, container, {_decimal("rtrim(cpu_perc, '%')")} AS y,
            (SELECT coalesce(sum(n), 0) FROM per_second p
                WHERE p.run = s.run AND p.epoch_s > s.epoch_s - 10 AND p.epoch_s <= s.epoch_s) / 10 AS x
        FROM container_stats s WHERE container IS NOT NULL AND y IS NOT NULL)
    SELECT run, container, count(*) AS samples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
    FROM points GROUP BY ALL HAVING count(DISTINCT x) > 1"""


def fit_cpu_load_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Regress CPU usage on request rate per run and container, and write the results for capacity planning."""
    stats = read_table(spark, sf_dir, "container_stats")
    requests = read_table(spark, sf_dir, "load_results")
    return publish("cpu_load_model", load.fit_cpu_load_model(stats, requests), output)


LATEST_RUNS_SQL = r"""
    SELECT name.kind, run, name.test_name, name.stamp
    FROM (
        SELECT run, regexp_extract(run, '(?s)^(baseline|candidate)_(.+)_(\d{8}_\d{6})$', ['kind', 'test_name', 'stamp'])
            AS name
        FROM (SELECT run FROM container_stats UNION SELECT run FROM load_results UNION SELECT run FROM run_lines))
    WHERE name.kind != ''
    QUALIFY row_number() OVER (PARTITION BY name.kind ORDER BY name.stamp DESC, run DESC) = 1"""


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest baseline and candidate runs, the default pair for comparison."""
    table_names = ("container_stats", "load_results", "run_lines")
    return comparison.get_latest_runs(
        *[read_table(spark, sf_dir, name) for name in table_names]
    )


COMPARE_BENCHMARK_RUNS_SQL = f"""
    WITH means(run, measure, mean) AS (
        SELECT run, 'cpu_' || component, avg_cpu_percent FROM ({COMPONENT_USAGE_SQL})
        UNION ALL SELECT run, 'memory_' || component, avg_mem_percent FROM ({COMPONENT_USAGE_SQL})
        UNION ALL SELECT run, 'query_time', avg(avg_query_time_ms) FROM ({READ_QUERY_METRICS_SQL}) GROUP BY run
        UNION ALL SELECT run, 'dashboard_load', avg(load_time) FROM {_DASHBOARD_TIMES} GROUP BY run)
    SELECT b.run[10:] AS test, b.measure, b.mean AS baseline, c.mean AS candidate,
        if(baseline > 0, (candidate - baseline) / baseline * 100, NULL) AS percent_diff,
        if(b.measure IN ('query_time', 'dashboard_load') AND baseline > 0,
            if(percent_diff < 0, 'faster', 'slower'), NULL) AS verdict
    FROM means b JOIN means c ON b.measure = c.measure AND c.run = 'candidate_' || b.run[10:]
    WHERE starts_with(b.run, 'baseline_') AND b.mean IS NOT NULL AND c.mean IS NOT NULL"""


def compare_benchmark_runs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a comparison of each candidate run to its baseline: resource usage, query time and dashboard load time."""
    stats = read_table(spark, sf_dir, "container_stats")
    lines = read_table(spark, sf_dir, "run_lines")
    return compare_runs(stats, lines, resolve_output_folder(spark, output)).read(
        "comparison"
    )


RUN_TIMELINES_SQL = f"""
    FROM (
        SELECT run, 'storage_cpu', ts, cpu_percent FROM {_COMPONENT_SAMPLES} WHERE component = 'storage'
        UNION ALL SELECT run, 'storage_memory', ts, mem_percent FROM {_COMPONENT_SAMPLES} WHERE component = 'storage'
        UNION ALL SELECT run, 'qps', ts, {_decimal("f[3]")} FROM {_QUERY_FIELDS}
        UNION ALL SELECT run, 'database_memory', ts, {_decimal("f[4]")} FROM {_QUERY_FIELDS} WHERE len(f) = 8
        UNION ALL SELECT run, 'dashboard_load', ts, load_time FROM {_DASHBOARD_TIMES}
    ) readings(run, measure, ts, reading)
    WHERE reading IS NOT NULL"""


def run_timelines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the time series for the five comparison charts to one long-format table covering all runs."""
    samples = read_container_stats(spark, sf_dir)
    lines = read_table(spark, sf_dir, "run_lines")
    return publish("timelines", comparison.build_run_timelines(samples, lines), output)


ARCHIVE_RUN_FOLDERS_SQL = """
    SELECT run, dataset, count(*) AS row_count, min(epoch_s) AS first_epoch, max(epoch_s) AS last_epoch,
        sum(len([t FOR t IN texts IF t IS NULL OR t = '']) + (number IS NULL)::INTEGER)::BIGINT AS missing_cells,
        sum(coalesce(list_sum([length(t) FOR t IN texts]), 0))::BIGINT AS text_chars
    FROM (
        SELECT run, 'container_stats' AS dataset, epoch_s, pids AS number,
            [container, cpu_perc, mem_usage, mem_perc, net_io, block_io] AS texts
        FROM container_stats
        UNION ALL SELECT run, 'load_results', epoch_s, response_time_ms, [http_status] FROM load_results)
    GROUP BY ALL"""


def archive_run_folders(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Archive run metrics as CSV, one folder per run, then read them back and return summary statistics."""
    root = resolve_output_folder(spark, output)
    table_names = ("container_stats", "load_results")
    archive_runs(
        spark, root, {name: read_table(spark, sf_dir, name) for name in table_names}
    )
    return union_by_name(
        _summarize_dataset(name, read_archive(spark, root, name))
        for name in table_names
    )


def _summarize_dataset(dataset: str, rows: DataFrame) -> DataFrame:
    dtypes = dict(rows.drop("run").dtypes)
    missing_count_sql = " + ".join(
        f"int(coalesce(string({name}), '') = '')" for name in dtypes
    )
    char_count_sql = " + ".join(
        f"coalesce(length({name}), 0)"
        for name, dtype in dtypes.items()
        if dtype == "string"
    )
    return rows.groupBy("run", lit(dataset).alias("dataset")).agg(
        expr("count(*) AS row_count"),
        expr("min(epoch_s) AS first_epoch"),
        expr("max(epoch_s) AS last_epoch"),
        expr(f"sum({missing_count_sql}) AS missing_cells"),
        expr(f"sum({char_count_sql}) AS text_chars"),
    )
