"""Dashboard panel queries, run individually or together. ``start`` and ``end`` bound the time steps returned."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import dashboards
from logweir.operators.metrics import panels
from logweir.plans.latency import COUNT_LOGS_SQL, LATENCY_SUMMARY_SQL
from logweir.plans.outputs import resolve_output_folder
from logweir.plans.series import LATEST_VALUES_TEMPLATE, RATES_TEMPLATE
from logweir.sources.tables import read_table

_NO_ADMINS = f"coalesce(labels['user'], '') NOT IN {panels.ADMIN_USERS}"
_WATCHED = f"labels['name'] IN {panels.MONITORED_CONTAINERS}"
_BROKER_WIDE = "coalesce(labels['topic'], '') = ''"


def _rates_sql(metric: str, condition: str = "true", seconds: int = 60) -> str:
    return RATES_TEMPLATE.format(
        condition=f"metric = '{metric}' AND {condition}", range=seconds, step=60
    )


def _gauges_sql(metric: str, condition: str = "true") -> str:
    return LATEST_VALUES_TEMPLATE.format(
        condition=f"metric = '{metric}' AND {condition}", range=300, step=60
    )


INGESTION_THROUGHPUT_SQL = (
    f"SELECT series, t, rate AS rows_per_second FROM ({_rates_sql(panels.LOADED_ROWS)})"
)


def ingestion_throughput(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the number of rows loaded into the log store per second."""
    return panels.PANELS["ingestion_throughput"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


READ_THROUGHPUT_SQL = f"SELECT series, t, rate AS rows_per_second FROM ({_rates_sql(panels.SCANNED_ROWS)})"


def read_throughput(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the number of rows scanned per second by log store queries."""
    return panels.PANELS["read_throughput"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


MEAN_QUERY_LATENCY_SQL = f"""
    SELECT series, t, total.rate / nullif(queries.rate, 0) AS latency_ms
    FROM ({_rates_sql(f"{panels.QUERY_LATENCY}_sum", _NO_ADMINS)}) total
    JOIN ({_rates_sql(f"{panels.QUERY_LATENCY}_count", _NO_ADMINS)}) queries USING (series, t)"""


def mean_query_latency(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the mean query latency over a trailing one-minute window, excluding admin users."""
    return panels.PANELS["mean_query_latency"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


REPORTED_QUERY_LATENCY_SQL = f"""
    SELECT series, t, sample_value AS latency_ms FROM ({_gauges_sql(panels.QUERY_LATENCY, _NO_ADMINS)})"""


def reported_query_latency(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the query latency reported by the log store, excluding admin users."""
    return panels.PANELS["reported_query_latency"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


BROKER_THROUGHPUT_SQL = f"""
    SELECT series, t, coalesce(labels['topic'], '') AS topic, rate AS messages_per_second
    FROM ({_rates_sql(panels.BROKER_MESSAGES)})"""


def broker_throughput(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the broker's incoming messages per second, per topic and broker-wide."""
    return panels.PANELS["broker_throughput"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


JOB_THROUGHPUT_SQL = f"""
    SELECT coalesce(labels['job_id'], '') AS job_id, t, max(rate) AS records_per_second
    FROM ({_rates_sql(panels.OPERATOR_RECORDS)}) GROUP BY ALL"""


def job_throughput(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the maximum one-minute input rate across each streaming job's operators."""
    return panels.PANELS["job_throughput"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


REPORTED_JOB_THROUGHPUT_SQL = f"""
    SELECT coalesce(labels['job_id'], '') AS job_id, t, max(sample_value) AS records_per_second
    FROM ({_gauges_sql(panels.OPERATOR_RECORD_RATE)}) GROUP BY ALL"""


def reported_job_throughput(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the maximum records-per-second gauge value across each streaming job's operators."""
    return panels.PANELS["reported_job_throughput"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


CONTAINER_CPU_PERCENT_SQL = f"""
    SELECT series, t, labels['name'] AS container, rate * 100 AS cpu_percent
    FROM ({_rates_sql(panels.CONTAINER_CPU, _WATCHED, 300)})"""


def container_cpu_percent(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the monitored containers' CPU usage in percent, over a trailing five-minute window."""
    return panels.PANELS["container_cpu_percent"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


CONTAINER_MEMORY_RATE_SQL = f"""
    SELECT series, t, labels['name'] AS container, rate / 1048576 AS mb_per_second
    FROM ({_rates_sql(panels.CONTAINER_MEMORY, _WATCHED, 300)})"""


def container_memory_rate(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the five-minute counter rate of the monitored containers' memory usage, in MB per second."""
    return panels.PANELS["container_memory_rate"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


CONTAINER_MEMORY_MB_SQL = f"""
    SELECT series, t, labels['name'] AS container, sample_value / 1048576 AS memory_mb
    FROM ({_gauges_sql(panels.CONTAINER_MEMORY, _WATCHED)})"""


def container_memory_mb(
    spark: SparkSession,
    sf_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the monitored containers' memory usage at each time step, in MB."""
    return panels.PANELS["container_memory_mb"](
        read_table(spark, sf_dir, "metric_samples"), start, end
    )


STAGE_THROUGHPUT_SQL = f"""
    SELECT t, broker_rate, load_rate,
        (SELECT count(*) FROM stored_logs WHERE ingestion_time > t - INTERVAL 1 MINUTE AND ingestion_time <= t) / 60
            AS stored_rate
    FROM (SELECT t, sum(rate) AS broker_rate FROM ({_rates_sql(panels.BROKER_MESSAGES, _BROKER_WIDE)}) GROUP BY t)
    FULL JOIN (SELECT t, sum(rate) AS load_rate FROM ({_rates_sql(panels.LOADED_ROWS)}) GROUP BY t) USING (t)"""


def stage_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the broker's input rate, the log store's reported load rate and the actual ingestion rate."""
    samples = read_table(spark, sf_dir, "metric_samples")
    logs = read_table(spark, sf_dir, "stored_logs")
    return panels.compute_stage_throughput(samples, logs)


REFRESH_DASHBOARDS_SQL = f"""
    WITH lines(panel, line, t, value) AS (
        SELECT 'ingestion_throughput', * FROM ({INGESTION_THROUGHPUT_SQL})
        UNION ALL SELECT 'read_throughput', * FROM ({READ_THROUGHPUT_SQL})
        UNION ALL SELECT 'mean_query_latency', * FROM ({MEAN_QUERY_LATENCY_SQL})
        UNION ALL SELECT 'reported_query_latency', * FROM ({REPORTED_QUERY_LATENCY_SQL})
        UNION ALL SELECT 'broker_throughput', * EXCLUDE (topic) FROM ({BROKER_THROUGHPUT_SQL})
        UNION ALL SELECT 'job_throughput', * FROM ({JOB_THROUGHPUT_SQL})
        UNION ALL SELECT 'reported_job_throughput', * FROM ({REPORTED_JOB_THROUGHPUT_SQL})
        UNION ALL SELECT 'container_cpu_percent', * EXCLUDE (container) FROM ({CONTAINER_CPU_PERCENT_SQL})
        UNION ALL SELECT 'container_memory_rate', * EXCLUDE (container) FROM ({CONTAINER_MEMORY_RATE_SQL})
        UNION ALL SELECT 'container_memory_mb', * EXCLUDE (container) FROM ({CONTAINER_MEMORY_MB_SQL})),
    delays AS (SELECT COLUMNS(*)::DOUBLE FROM ({LATENCY_SUMMARY_SQL}))
    SELECT panel, line, count(*) AS points, max(t) AS t, arg_max(value, t) AS reading
    FROM lines WHERE value IS NOT NULL GROUP BY panel, line
    UNION ALL SELECT 'count_logs', 'row_count', 1, NULL, row_count FROM ({COUNT_LOGS_SQL})
    UNION ALL SELECT 'latency_summary', line, 1, NULL, value
    FROM delays UNPIVOT INCLUDE NULLS (value FOR line IN (COLUMNS(*)))"""


def refresh_dashboards(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Overwrite all twelve panel tables and return the latest value of each series."""
    samples = read_table(spark, sf_dir, "metric_samples")
    logs = read_table(spark, sf_dir, "stored_logs")
    panel_tables = dashboards.refresh_dashboards(
        samples, logs, resolve_output_folder(spark, output), start, end
    )
    return dashboards.get_latest_readings(panel_tables)
