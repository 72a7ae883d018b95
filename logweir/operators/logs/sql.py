"""SQL interface to raw log lines: the ``raw_logs`` view and the ``parse_log`` function."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from logweir.functions import access_log

# Maps each key returned by parse_log to its column in the log table.
MAP_KEYS = {
    "ip": "ip",
    "time": "log_time",
    "method": "http_method",
    "url": "url",
    "param": "param",
    "protocol": "protocol",
    "responseTime": "response_time",
    "responseCode": "response_code",
    "responseByte": "response_byte",
    "userAgent": "user_agent",
}

# Temp views are shared by all threads in a session, so hold this lock until the query has been resolved.
_TEMP_VIEW_LOCK = threading.Lock()


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``parse_log(line)``, which returns a map of string fields (empty for an invalid format or timestamp).

    It is a SQL UDF, so Spark inlines it and no Python worker is involved.
    """
    fields = {**access_log.fields_sql("parts"), "log_time": "clock"}
    entries = ", ".join(
        f"'{key}', {fields[column]}" for key, column in MAP_KEYS.items()
    )
    map_sql = f"if(clock IS NULL, map(), map({entries}))"
    body_sql = _bind("clock", access_log.wall_clock_text_sql(fields["time"]), map_sql)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_log(line STRING) RETURNS MAP<STRING, STRING> "
        f"RETURN {_bind('parts', access_log.groups_sql('line'), body_sql)}"
    )


def sql_over_logs(lines: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``lines`` registered as the ``raw_logs`` view. Streaming input yields a streaming result."""
    with _TEMP_VIEW_LOCK:
        register_sql_functions(lines.sparkSession)
        lines.createOrReplaceTempView("raw_logs")
        return lines.sparkSession.sql(sql)


def project_log_fields(df: DataFrame, map_col: str = "parsed") -> DataFrame:
    """Replace a ``parse_log`` map column with ten string columns named as in the log table."""
    field_exprs = [
        f"{map_col}['{key}'] AS {column}" for key, column in MAP_KEYS.items()
    ]
    return df.selectExpr(f"* EXCEPT ({map_col})", *field_exprs)


def _bind(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
