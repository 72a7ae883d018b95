"""Queries that process the web tier's JSON request records and audit the log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.learning import train_anomaly_model
from logweir.operators.logs import audit, records
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.tables import read_table

_DOCUMENTS = """
    documents AS (
        SELECT record_id, if(try(json_type(payload)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc
        FROM request_records)"""
_TYPED_VALUES = {
    "STRING": "coalesce(doc ->> '{0}', '')",
    "INT": "coalesce(if(json_type(doc, '{0}') LIKE '%INT', try_cast(doc ->> '{0}' AS INTEGER), NULL), 0)",
    "DOUBLE": "if(json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> '{0}' AS DOUBLE), 0)",
}
_TYPED_COLUMNS = ", ".join(
    f"{_TYPED_VALUES[data_type].format(key)} AS {key}"
    for key, data_type in records.RECORD_FIELDS.items()
)

FLATTEN_REQUEST_RECORDS_SQL = f"""
    WITH {_DOCUMENTS}
    SELECT record_id, {_TYPED_COLUMNS} FROM documents WHERE doc IS NOT NULL"""


def flatten_request_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the JSON request records into 23 typed columns, with defaults for missing values."""
    return records.flatten_records(read_table(spark, sf_dir, "request_records"))


NORMALIZE_RECORD_TIMES_SQL = rf"""
    WITH {_DOCUMENTS},
    written AS (
        SELECT record_id, if(json_type(doc, 'ts') = 'VARCHAR', doc ->> 'ts', NULL) AS raw_ts,
            regexp_extract(replace(raw_ts, 'Z', ''),
                '^(\d{{4}}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:\.\d+)?)?(?:[+-]\d\d:\d\d)?)?$',
                ['day', 'clock', 'second']) AS parts
        FROM documents)
    SELECT record_id, raw_ts,
        try_strptime(parts.day || ' ' || if(parts.clock = '', '00:00', parts.clock) || ':'
            || if(parts.second = '', '00', parts.second), '%Y-%m-%d %H:%M:%S') AS log_time
    FROM written"""


def normalize_record_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the request records' ISO timestamps as wall-clock times, truncated to the second."""
    return records.normalize_record_times(read_table(spark, sf_dir, "request_records"))


RECONCILE_LOGS_SQL = rf"""
    WITH {_DOCUMENTS},
    sent AS (
        SELECT try_strptime(replace((doc ->> 'ts')[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS log_time,
            doc ->> 'remote_ip' AS ip, doc ->> 'http_method' AS http_method, doc ->> 'url_path' AS url,
            try_cast(doc ->> 'response_status' AS INTEGER) AS response_code, count(*) AS sent
        FROM documents
        WHERE json_type(doc, 'remote_ip') = 'VARCHAR' AND json_type(doc, 'http_method') = 'VARCHAR'
            AND json_type(doc, 'url_path') = 'VARCHAR' AND json_type(doc, 'response_status') LIKE '%INT'
            AND regexp_matches(doc ->> 'ts', '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
        GROUP BY ALL),
    stored AS (SELECT log_time, ip, http_method, url, response_code, count(*) AS n FROM stored_logs GROUP BY ALL)
    SELECT sent.*, coalesce(n, 0) AS stored, if(coalesce(n, 0) < sent, 'lost', 'duplicated') AS finding
    FROM sent LEFT JOIN stored USING (log_time, ip, http_method, url, response_code)
    WHERE log_time IS NOT NULL AND response_code IS NOT NULL AND NOT starts_with(url, '/health')
        AND sent != coalesce(n, 0)"""


def reconcile_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the web tier's request records with the log table to find lost or duplicated requests."""
    sent_requests = records.extract_sent_requests(
        read_table(spark, sf_dir, "request_records")
    )
    return audit.reconcile_logs(sent_requests, read_table(spark, sf_dir, "stored_logs"))


REPLAYED_LOG_ROWS_SQL = """
    SELECT * EXCLUDE (ingestion_time), count(*) AS copies, count(DISTINCT ingestion_time) AS store_times,
        min(ingestion_time) AS first_stored, max(ingestion_time) AS last_stored
    FROM stored_logs GROUP BY ALL HAVING store_times > 1"""


def replayed_log_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate log rows with different ingestion times, such as those caused by a topic replay."""
    return audit.find_replayed_log_rows(read_table(spark, sf_dir, "stored_logs"))


AUDIT_LOG_CONSTRAINTS_SQL = """
    WITH nulls AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (param, user_agent))) FROM stored_logs),
    overlong AS (
        SELECT count(*) FILTER (strlen(ip) > 50) AS ip, count(*) FILTER (strlen(http_method) > 10) AS http_method,
            count(*) FILTER (strlen(url) > 255) AS url, count(*) FILTER (strlen(protocol) > 10) AS protocol,
            count(*) FILTER (strlen(user_agent) > 255) AS user_agent
        FROM stored_logs)
    SELECT name AS field, rule, value AS violations, (SELECT count(*) FROM stored_logs) AS rows_checked
    FROM (
        SELECT *, 'null' AS rule FROM (UNPIVOT nulls ON *) UNION ALL SELECT *, 'length' FROM (UNPIVOT overlong ON *))"""


def audit_log_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the log rows that violate each not-null and length constraint, since Parquet doesn't enforce them."""
    return audit.count_constraint_violations(read_table(spark, sf_dir, "stored_logs"))


def score_request_anomalies(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train an anomaly detection model on the request records, score each record and flag the top 1%."""
    return train_anomaly_model(
        flatten_request_records(spark, sf_dir), resolve_output_folder(spark, output)
    )
