"""Per-minute traffic rollups, built by full batch runs, incremental daily merges or streaming updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.backfill import merge_daily_loads
from logweir.operators.logs.rollups import OVERALL, PER_CLIENT, PER_ENDPOINT
from logweir.plans.outputs import resolve_output_folder, publish
from logweir.sources.log_table import follow_logs
from logweir.sources.tables import read_table, table_path
from logweir.streaming.rollups import (
    read_minute_table,
    read_minute_tables,
    start_minute_rollups,
)

_MINUTE = "date_trunc('minute', log_time) AS minute_start"
_TIMES = """
    count(*) AS request_count, avg(response_time) AS avg_response_time,
    min(response_time) AS min_response_time, max(response_time) AS max_response_time"""

MINUTE_STATS_SQL = f"""
    SELECT {_MINUTE}, {_TIMES},
        count(*) FILTER (response_time >= 1 AND response_time < 5) AS band_1_5s,
        count(*) FILTER (response_time >= 5 AND response_time <= 10) AS band_5_10s,
        count(*) FILTER (response_time > 10) AS band_10s_plus
    FROM stored_logs GROUP BY ALL"""


def minute_stats(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the request count, response time statistics and slow-request bucket counts per minute."""
    return publish(
        "minute_stats", OVERALL.stats(read_table(spark, sf_dir, "stored_logs")), output
    )


ENDPOINT_MINUTE_STATS_SQL = (
    f"SELECT {_MINUTE}, url AS interface, {_TIMES} FROM stored_logs GROUP BY ALL"
)


def endpoint_minute_stats(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the request count and response time statistics per minute and URL path."""
    return publish(
        "endpoint_minute_stats",
        PER_ENDPOINT.stats(read_table(spark, sf_dir, "stored_logs")),
        output,
    )


IP_MINUTE_STATS_SQL = (
    f"SELECT {_MINUTE}, ip AS ip_address, {_TIMES} FROM stored_logs GROUP BY ALL"
)


def ip_minute_stats(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the request count and response time statistics per minute and client IP address."""
    return publish(
        "ip_minute_stats",
        PER_CLIENT.stats(read_table(spark, sf_dir, "stored_logs")),
        output,
    )


MERGE_LATE_MINUTE_STATS_SQL = f"""
    SELECT {_MINUTE}, url AS interface, {_TIMES}, count(DISTINCT ingestion_time::DATE) AS loads
    FROM stored_logs GROUP BY ALL"""


def merge_late_minute_stats(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each day's newly ingested rows into the per-endpoint minute rollup, without recomputing history."""
    folder = resolve_output_folder(spark, output)
    merge_daily_loads(spark, table_path(sf_dir, "stored_logs"), PER_ENDPOINT, folder)
    return read_minute_table(spark, folder, PER_ENDPOINT, "loads")


STREAM_MINUTE_ROLLUPS_SQL = f"""
    SELECT 'all' AS scope, '' AS group_value, * FROM ({MINUTE_STATS_SQL})
    UNION ALL BY NAME
    SELECT 'interface' AS scope, * RENAME (interface AS group_value) FROM ({ENDPOINT_MINUTE_STATS_SQL})
    UNION ALL BY NAME
    SELECT 'ip' AS scope, * RENAME (ip_address AS group_value) FROM ({IP_MINUTE_STATS_SQL})"""


def stream_minute_rollups(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update all three minute rollups from the log stream and return their union."""
    folder = resolve_output_folder(spark, output)
    logs = follow_logs(spark, table_path(sf_dir, "stored_logs"), f"{folder}/progress")
    start_minute_rollups(logs, folder, f"{folder}/progress").awaitTermination()
    return read_minute_tables(spark, folder)
