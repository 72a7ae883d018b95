"""Parse a run's status snapshots, whose file names contain the capture time in epoch seconds."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    regexp_extract,
    struct,
    translate,
    when,
    zeroifnull,
)

from logweir.functions import documents
from logweir.functions.text import parse_as, parse_integer, full_match_pattern
from logweir.functions.times import HOUR, epoch_to_time, period_start
from logweir.operators.ordered import with_previous
from logweir.operators.projection import with_column_evaluated_once
from logweir.workspace import checkpoint

# Numeric keys in the cache status output (Redis INFO), with their types.
CACHE_KEYS = {
    "connected_clients": "bigint",
    "used_memory": "bigint",
    "used_memory_rss": "bigint",
    "used_memory_peak": "bigint",
    "used_cpu_sys": "double",
    "used_cpu_user": "double",
    "rejected_connections": "bigint",
    "keyspace_hits": "bigint",
    "keyspace_misses": "bigint",
    "expired_keys": "bigint",
    "evicted_keys": "bigint",
    "total_commands_processed": "bigint",
    "instantaneous_ops_per_sec": "bigint",
}

# Maps each output column to its source database dump and the counter name in that dump.
DB_COUNTERS = {
    "query_count": ("metrics", "Query"),
    "qps": ("metrics", "QueryPerSecond"),
    "memory_usage": ("metrics", "MemoryTracking"),
    "read_bytes": ("events", "ReadBufferFromFileDescriptorRead"),
    "written_bytes": ("events", "WriteBufferFromFileDescriptorWrite"),
    "read_rows": ("events", "ReadCompressedBytes"),
    "written_rows": ("events", "WrittenRows"),
}
DB_DUMPS = {
    "metrics": "database/clickhouse_metrics_",
    "events": "database/clickhouse_events_",
}


def select_snapshot_lines(
    run_lines: DataFrame, *prefixes: str, suffix: str
) -> DataFrame:
    """Select lines from files named ``<prefix><epoch seconds><suffix>``, adding the epoch as ``snapshot`` and ``ts``.

    An out-of-range epoch gives a null ``ts``, but its lines are kept and ``snapshot`` still identifies them.
    """
    path = col("file_path")
    pattern = full_match_pattern(
        rf"(?:{'|'.join(map(re.escape, prefixes))})0*(\d+){re.escape(suffix)}"
    )
    # Unlike the regex, a prefix filter can be pushed down to the scan.
    candidates = run_lines.filter(
        reduce(or_, [path.startswith(prefix) for prefix in prefixes])
    )
    matched = with_column_evaluated_once(
        candidates, "snapshot", regexp_extract(path, pattern, 1)
    ).filter("snapshot != ''")
    return matched.withColumn("ts", epoch_to_time(col("snapshot").try_cast("bigint")))


def flatten_job_snapshots(run_lines: DataFrame) -> DataFrame:
    """Flatten Flink's JSON job overviews into one row per job and snapshot."""
    job_schema = (
        "jid STRING, name STRING, state STRING, `start-time` BIGINT, duration BIGINT"
    )
    jobs = documents.parse_object_array(col("line"), job_schema, key="jobs")
    job_rows = select_snapshot_lines(run_lines, "flink/jobs_", suffix=".json").select(
        "run", "ts", inline(jobs)
    )
    return job_rows.toDF(
        "run", "ts", "job_id", "job_name", "status", "start_time", "duration"
    )


def extract_dashboard_ids(run_lines: DataFrame) -> DataFrame:
    """List the dashboards in each run's search snapshots, with their snapshot count and first and last seen times."""
    entries = documents.parse_object_array(col("line"), "type STRING, uid VARIANT")
    return (
        select_snapshot_lines(run_lines, "grafana/dashboards_", suffix=".json")
        .select("run", "snapshot", "ts", inline(entries))
        .withColumn("dashboard_id", documents.variant_as_string(col("uid")))
        .filter("type = 'dash-db' AND dashboard_id != ''")
        .groupBy("run", "dashboard_id")
        .agg(
            expr("count(DISTINCT snapshot) AS snapshots"),
            expr("min(ts) AS first_seen"),
            expr("max(ts) AS last_seen"),
        )
    )


def pivot_cache_status(
    run_lines: DataFrame, key_types: Mapping[str, str] = CACHE_KEYS
) -> DataFrame:
    """Pivot each cache status snapshot's ``key:value`` lines into one typed row, even if it has no known keys."""
    entries = (
        select_snapshot_lines(run_lines, "redis/info_", suffix=".txt")
        .selectExpr("*", r"split(replace(line, '\r', ''), ':', 2) AS parts")
        .selectExpr(
            "*", "if(size(parts) = 2, parts[0], NULL) AS key", "get(parts, 1) AS value"
        )
    )
    pivoted = _pivot_first_values(
        entries, {key: col("key") == key for key in (*key_types, "db0")}
    )
    typed_cols = [
        parse_as(col(key), dtype).alias(key) for key, dtype in key_types.items()
    ]
    return pivoted.select(
        "run", "ts", *typed_cols, translate("db0", ",", ";").alias("keyspace_db0")
    )


def pivot_db_counters(
    run_lines: DataFrame, counters: Mapping[str, tuple[str, str]] = DB_COUNTERS
) -> DataFrame:
    """Pivot the tab-separated database dumps into one row per run and snapshot. Missing counters default to 0."""
    entries = (
        select_snapshot_lines(run_lines, *DB_DUMPS.values(), suffix=".txt")
        .selectExpr("*", r"split(line, '\t', 3) AS parts")
        .selectExpr("*", "parts[0] AS key", "get(parts, 1) AS value")
    )
    conditions = {
        column: col("file_path").startswith(DB_DUMPS[dump]) & (col("key") == name)
        for column, (dump, name) in counters.items()
    }
    typed_cols = {column: zeroifnull(parse_integer(col(column))) for column in counters}
    return _pivot_first_values(entries, conditions).withColumns(typed_cols)


def compute_cache_hit_ratio(status: DataFrame) -> DataFrame:
    """Compute hits, misses and hit ratio since the run's previous snapshot, or since a reset if a counter decreased."""
    counters = checkpoint(
        status.selectExpr(
            "run", "ts", "keyspace_hits AS hits", "keyspace_misses AS misses"
        ).dropna()
    )
    lagged = with_previous(
        counters,
        {"before": struct("hits", "misses")},
        ["run"],
        ["ts"],
        period_start("ts", HOUR),
    )
    is_reset = "hits < before.hits OR misses < before.misses"
    return (
        lagged.filter("before IS NOT NULL")
        .selectExpr(
            "run",
            "ts",
            f"if({is_reset}, hits, try_subtract(hits, before.hits)) AS hits",
            f"if({is_reset}, misses, try_subtract(misses, before.misses)) AS misses",
        )
        .selectExpr("*", "try_divide(hits, double(hits) + misses) AS hit_ratio")
    )


def _pivot_first_values(
    entries: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Pivot to one row per snapshot, taking each column's ``value`` from the first line matching its condition."""
    line = struct("line_no", "value")
    first_values = [
        F.min(when(condition, line))["value"].alias(column)
        for column, condition in conditions.items()
    ]
    return entries.groupBy("run", "snapshot", "ts").agg(*first_values).drop("snapshot")
