"""JSON request records from the web tier, enriched with device, country and encoded fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from logweir.functions.documents import member_text_sql, variant_as_string, parse_object
from logweir.functions.times import parse_leading_iso_time, normalize_iso_time
from logweir.operators.logs.parsing import drop_health_checks
from logweir.operators.projection import with_column_evaluated_once

# The record schema, followed by each type's default for missing values.
RECORD_FIELDS = {
    "ts": "STRING",
    "remote_ip": "STRING",
    "latency_us": "DOUBLE",
    "host": "STRING",
    "http_method": "STRING",
    "encoded_http_method": "INT",
    "request_uri": "STRING",
    "url_path": "STRING",
    "url_query": "STRING",
    "http_version": "STRING",
    "encoded_http_version": "INT",
    "response_status": "INT",
    "encoded_status": "INT",
    "response_size": "INT",
    "user_agent": "STRING",
    "device_family": "STRING",
    "encoded_device": "INT",
    "country": "STRING",
    "encoded_country": "INT",
    "referrer": "STRING",
    "request_id": "STRING",
    "msg": "STRING",
    "level": "STRING",
}
_DEFAULTS = {"STRING": "''", "INT": "0", "DOUBLE": "0D"}


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten JSON object payloads into one typed column per key. A malformed value affects only its own column."""

    def build_field_sql(name: str, dtype: str) -> str:
        value = (
            member_text_sql(f"record.{name}", "payload", name)
            if dtype == "STRING"
            else f"record.{name}"
        )
        return f"coalesce({value}, {_DEFAULTS[dtype]}) AS {name}"

    schema = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_FIELDS.items())
    columns = [build_field_sql(name, dtype) for name, dtype in RECORD_FIELDS.items()]
    return (
        _with_parsed_record(records, schema)
        .filter("record IS NOT NULL")
        .selectExpr("record_id", *columns)
    )


def normalize_record_times(records: DataFrame) -> DataFrame:
    """Return each record's original ``raw_ts`` and its ``log_time``, normalized to match the log table."""
    return (
        _with_parsed_record(records, "ts VARIANT")
        .select("record_id", variant_as_string(col("record.ts")).alias("raw_ts"))
        .withColumn("log_time", normalize_iso_time("raw_ts"))
    )


def extract_sent_requests(records: DataFrame) -> DataFrame:
    """Extract the requests expected in the log table, using its column names.

    Health checks and records missing any of the five key fields are dropped.
    """
    schema = "ts VARIANT, remote_ip VARIANT, http_method VARIANT, url_path VARIANT, response_status INT"
    record = col("record")
    request = struct(
        parse_leading_iso_time(variant_as_string(record["ts"])).alias("log_time"),
        variant_as_string(record["remote_ip"]).alias("ip"),
        variant_as_string(record["http_method"]).alias("http_method"),
        variant_as_string(record["url_path"]).alias("url"),
        record["response_status"].alias("response_code"),
    )
    requests = with_column_evaluated_once(
        _with_parsed_record(records, schema), "request", request
    ).select("request.*")
    return drop_health_checks(requests.dropna())


def _with_parsed_record(records: DataFrame, schema: str) -> DataFrame:
    return with_column_evaluated_once(
        records, "record", parse_object(col("payload"), schema)
    )
