"""Queries for log table row counts and ingestion latency (the time from request to storage)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import HOUR, period_start
from logweir.operators.logs import latency
from logweir.operators.logs.parsing import check_lines, good_rows, stamp_ingestion_time
from logweir.plans.ingest import CHECKED_LINES_SQL
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.log_table import follow_logs
from logweir.sources.tables import read_table, table_path
from logweir.streaming.rollups import read_live_totals, start_live_totals

_LATENCY = "(epoch_us(ingestion_time) - epoch_us(log_time)) // 1000000"
_PERCENTILES = """
    quantile_cont(latency, 0.5) AS p50_latency_seconds, quantile_cont(latency, 0.95) AS p95_latency_seconds,
    quantile_cont(latency, 0.99) AS p99_latency_seconds"""

COUNT_LOGS_SQL = "SELECT count(*) AS row_count FROM stored_logs"


def count_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in the log table for the row count panel."""
    return latency.count_logs(read_table(spark, sf_dir, "stored_logs"))


LATENCY_SUMMARY_SQL = f"""
    SELECT min(latency) AS min_latency_seconds, max(latency) AS max_latency_seconds,
        avg(latency) AS avg_latency_seconds, {_PERCENTILES}
    FROM (SELECT {_LATENCY} AS latency FROM stored_logs ORDER BY ingestion_time, log_time LIMIT 1000000 OFFSET 2)"""


def latency_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the summary panel's min, max, mean and percentile latencies over the earliest million ingested rows."""
    return latency.latency_summary(read_table(spark, sf_dir, "stored_logs"))


INGEST_VOLUME_AND_DELAY_SQL = f"""
    SELECT hour_start, count(*) AS rows_added, (sum(count(*)) OVER (ORDER BY hour_start))::BIGINT AS rows_total,
        max(latency) AS max_latency_seconds, {_PERCENTILES}
    FROM (SELECT date_trunc('hour', ingestion_time) AS hour_start, {_LATENCY} AS latency FROM stored_logs)
    GROUP BY hour_start"""


def ingest_volume_and_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log table growth and exact latency percentiles per ingestion hour."""
    return latency.summarize_hourly_ingestion(read_table(spark, sf_dir, "stored_logs"))


SHIPPING_DELAY_BY_PARTITION_SQL = f"""
    WITH {CHECKED_LINES_SQL}
    SELECT topic_partition, count(*) AS row_count, {_PERCENTILES}
    FROM (
        SELECT topic_partition, strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS log_time,
            date_trunc('second', arrived_at) AS ingestion_time, {_LATENCY} AS latency
        FROM good)
    GROUP BY ALL"""


def shipping_delay_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact request-to-broker latency percentiles per topic partition from the raw log lines."""
    logs = good_rows(
        check_lines(read_table(spark, sf_dir, "access_lines"), apply_offset=True)
    )
    return latency.compute_latency_percentiles(
        stamp_ingestion_time(logs, logs.arrived_at), ["topic_partition"], exact=True
    )


def latency_percentiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate latency percentiles per event-time hour in one pass, with a rank error of at most 0.01%."""
    logs = read_table(spark, sf_dir, "stored_logs").withColumn(
        "hour_start", period_start("log_time", HOUR)
    )
    return latency.compute_latency_percentiles(logs, ["hour_start"])


def stream_live_totals(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the row count and latency summary from the log stream."""
    folder = resolve_output_folder(spark, output)
    logs = follow_logs(spark, table_path(sf_dir, "stored_logs"), f"{folder}/progress")
    start_live_totals(logs, folder, f"{folder}/progress").awaitTermination()
    return read_live_totals(spark, folder)
