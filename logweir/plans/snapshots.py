"""Tables derived from the status snapshots of load-test runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.runs import snapshots
from logweir.operators.runs.counters import CACHE_COUNTERS, compute_cache_activity_rates
from logweir.plans.runs import DECIMAL_TEMPLATE, GROWTH_TEMPLATE, INTEGER_TEMPLATE
from logweir.sources.tables import read_table


def _snapshots_sql(prefix: str, extension: str) -> str:
    return rf"""(
        SELECT *, to_timestamp(try_cast(regexp_extract(file_path, '^{prefix}(\d+)\.{extension}$', 1) AS BIGINT)) AS ts
        FROM run_lines WHERE ts IS NOT NULL)"""


def _first_number_sql(condition: str, kind: str = "bigint") -> str:
    template = INTEGER_TEMPLATE if kind == "bigint" else DECIMAL_TEMPLATE
    return template.format(f"first(value ORDER BY line_no) FILTER ({condition})")


FLATTEN_JOB_SNAPSHOTS_SQL = f"""
    SELECT run, ts, job ->> 'jid' AS job_id, job ->> 'name' AS job_name, job ->> 'state' AS status,
        if(json_type(job, 'start-time') LIKE '%INT', try_cast(job ->> 'start-time' AS BIGINT), NULL) AS start_time,
        if(json_type(job, 'duration') LIKE '%INT', try_cast(job ->> 'duration' AS BIGINT), NULL) AS duration
    FROM (
        SELECT run, ts, unnest(json_extract(try_cast(line AS JSON), '$.jobs[*]')) AS job
        FROM {_snapshots_sql("flink/jobs_", "json")})
    WHERE json_type(job) = 'OBJECT'"""


def flatten_job_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten Flink's JSON job overviews into one row per job and snapshot."""
    return snapshots.flatten_job_snapshots(read_table(spark, sf_dir, "run_lines"))


EXTRACT_DASHBOARD_IDS_SQL = f"""
    SELECT run, entry ->> 'uid' AS dashboard_id, count(DISTINCT ts) AS snapshots, min(ts) AS first_seen,
        max(ts) AS last_seen
    FROM (
        SELECT run, ts, unnest(json_extract(try_cast(line AS JSON), '$[*]')) AS entry
        FROM {_snapshots_sql("grafana/dashboards_", "json")})
    WHERE (entry ->> 'type') = 'dash-db' AND json_type(entry, 'uid') = 'VARCHAR' AND dashboard_id != ''
    GROUP BY ALL"""


def extract_dashboard_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract dashboard IDs from each run's Grafana search snapshots, with first- and last-seen timestamps."""
    return snapshots.extract_dashboard_ids(read_table(spark, sf_dir, "run_lines"))


_CACHE_COLUMNS = ", ".join(
    _first_number_sql(f"key = '{key}'", dtype) + f" AS {key}"
    for key, dtype in snapshots.CACHE_KEYS.items()
)

PIVOT_CACHE_STATUS_SQL = f"""
    SELECT run, ts, {_CACHE_COLUMNS},
        replace(first(value ORDER BY line_no) FILTER (key = 'db0'), ',', ';') AS keyspace_db0
    FROM (
        SELECT *, unnest(regexp_extract(replace(line, chr(13), ''), '(?s)^([^:]*):(.*)$', ['key', 'value']))
        FROM {_snapshots_sql("redis/info_", "txt")})
    GROUP BY run, ts"""


def pivot_cache_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot Redis INFO ``key:value`` lines into one typed row per snapshot."""
    return snapshots.pivot_cache_status(read_table(spark, sf_dir, "run_lines"))


_DB_COLUMNS = ", ".join(
    "coalesce({}, 0) AS {}".format(
        _first_number_sql(f"contains(file_path, '{dump}') AND key = '{name}'"), column
    )
    for column, (dump, name) in snapshots.DB_COUNTERS.items()
)

PIVOT_DB_COUNTERS_SQL = f"""
    SELECT run, ts, {_DB_COLUMNS}
    FROM (
        SELECT *, split_part(line, chr(9), 1) AS key, split_part(line, chr(9), 2) AS value
        FROM {_snapshots_sql("database/clickhouse_(?:metrics|events)_", "txt")})
    GROUP BY run, ts"""


def pivot_db_counters(
    spark: SparkSession,
    sf_dir: str,
    counters: Mapping[str, tuple[str, str]] = snapshots.DB_COUNTERS,
) -> DataFrame:
    """Pivot ClickHouse key-value dumps into one row of counters per run and timestamp."""
    return snapshots.pivot_db_counters(read_table(spark, sf_dir, "run_lines"), counters)


CACHE_HIT_RATIO_SQL = f"""
    SELECT run, ts, if(least(more_hits, more_misses) < 0, keyspace_hits, more_hits) AS hits,
        if(least(more_hits, more_misses) < 0, keyspace_misses, more_misses) AS misses,
        hits / nullif(hits + misses, 0) AS hit_ratio
    FROM (
        SELECT *, keyspace_hits - lag(keyspace_hits) OVER w AS more_hits,
            keyspace_misses - lag(keyspace_misses) OVER w AS more_misses
        FROM ({PIVOT_CACHE_STATUS_SQL}) WHERE keyspace_hits IS NOT NULL AND keyspace_misses IS NOT NULL
        WINDOW w AS (PARTITION BY run ORDER BY ts))
    WHERE more_hits IS NOT NULL"""


def cache_hit_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cache hit ratio between consecutive status snapshots, accounting for restarts."""
    return snapshots.compute_cache_hit_ratio(pivot_cache_status(spark, sf_dir))


CACHE_ACTIVITY_RATES_SQL = GROWTH_TEMPLATE.format(
    keys="run, counter",
    readings=f"""
        SELECT run, ts, counter, total
        FROM ({PIVOT_CACHE_STATUS_SQL}) UNPIVOT (total FOR counter IN ({", ".join(CACHE_COUNTERS)}))""",
)


def cache_activity_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-second rates of cache commands, evictions, expirations and rejected connections for each run."""
    return compute_cache_activity_rates(pivot_cache_status(spark, sf_dir))
