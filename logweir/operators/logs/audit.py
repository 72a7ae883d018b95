"""Data quality checks for the log table: missing rows, duplicates and constraint violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, xxhash64

from logweir.functions.times import HOUR, period_start
from logweir.operators.bloom import bloom_semi_join
from logweir.operators.joins import hint_shuffle_join, skew_join, within_time_range
from logweir.operators.logs.parsing import (
    BYTE_LIMITS,
    NULLABLE_COLUMNS,
    PARSED_COLUMNS,
    STORED_COLUMNS,
)
from logweir.operators.projection import with_column_evaluated_once
from logweir.workspace import checkpoint

REQUEST_KEY = ("log_time", "ip", "http_method", "url", "response_code")


def reconcile_logs(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Return sent requests with too few (``lost``) or too many (``duplicated``) rows in the log table.

    Only hours with sent requests are read from the log table. Both sides are then counted in a single
    aggregation, so duplicates are combined map-side before the shuffle.
    """
    sent = checkpoint(sent.select(*REQUEST_KEY))
    hour = period_start("log_time", HOUR).alias("hour")
    # The time range is pushed down to the scan; the semi-join on hour stops an early outlier inflating the shuffle.
    sent_hours = checkpoint(sent.select(hour).distinct())
    stored = stored.filter(within_time_range("log_time", sent, "log_time")).select(
        "*", hour
    )
    stored = skew_join(stored, sent_hours, "hour", "left_semi")
    unioned = sent.withColumn("was_sent", lit(True)).unionByName(
        stored.selectExpr(*REQUEST_KEY, "false AS was_sent")
    )
    return (
        unioned.groupBy(*REQUEST_KEY)
        .agg(
            expr("count_if(was_sent) AS sent"), expr("count_if(NOT was_sent) AS stored")
        )
        .filter("sent > 0 AND sent != stored")
        .selectExpr("*", "if(stored < sent, 'lost', 'duplicated') AS finding")
    )


def find_replayed_log_rows(logs: DataFrame) -> DataFrame:
    """Find requests with multiple distinct ingestion times, as happens when the topic is replayed.

    Identical rows ingested in the same second may be separate requests and aren't reported. A first pass
    shuffles only a hash of each request to find candidates, whose full rows are then compared exactly.
    A bounded-size Bloom filter excludes most other rows from that second shuffle.
    """
    hashed = with_column_evaluated_once(logs, "digest", xxhash64(*PARSED_COLUMNS))
    digests = hashed.groupBy("digest").agg(
        expr("min(ingestion_time) < max(ingestion_time) AS repeated")
    )
    candidates = checkpoint(digests.filter("repeated").select("digest"))
    return (
        skew_join(
            bloom_semi_join(hashed, candidates, "digest"),
            hint_shuffle_join(candidates),
            "digest",
            "left_semi",
        )
        .groupBy(*PARSED_COLUMNS)
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT ingestion_time) AS store_times"),
            expr("min(ingestion_time) AS first_stored"),
            expr("max(ingestion_time) AS last_stored"),
        )
        .filter("store_times > 1")
    )


def count_messages_by_partition(stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count stored and quarantined messages per topic partition, with the highest offset across both."""
    offset_cols = ("topic_partition", "topic_offset")
    return (
        stored.selectExpr(*offset_cols, "true AS good")
        .unionByName(rejected.selectExpr(*offset_cols, "false AS good"))
        .groupBy("topic_partition")
        .agg(
            expr("count_if(good) AS stored"),
            expr("count_if(NOT good) AS rejected"),
            expr("max(topic_offset) AS last_offset"),
        )
    )


def count_constraint_violations(logs: DataFrame) -> DataFrame:
    """Count violations of each of the log table's not-null and length constraints in a single pass."""
    predicates = {
        (name, "null"): f"{name} IS NULL"
        for name in STORED_COLUMNS
        if name not in NULLABLE_COLUMNS
    }
    predicates |= {
        (name, "length"): f"octet_length({name}) > {limit}"
        for name, limit in BYTE_LIMITS.items()
    }
    rules = ", ".join(
        f"struct('{name}' AS field, '{rule}' AS rule, count_if({predicate}) AS violations, count(*) AS rows_checked)"
        for (name, rule), predicate in predicates.items()
    )
    return logs.selectExpr(f"array({rules}) AS rules").select(inline("rules"))
