"""Row counts and ingestion latency metrics for the log table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, percentile_approx, unix_seconds

from logweir.functions.times import HOUR, MINUTE, latency_seconds, period_start
from logweir.operators.percentiles import compute_exact_summary

PERCENTILES = {
    "p50_latency_seconds": 0.5,
    "p95_latency_seconds": 0.95,
    "p99_latency_seconds": 0.99,
}

# The sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000


def count_logs(logs: DataFrame) -> DataFrame:
    """Count stored rows, including duplicates."""
    return logs.agg(count("*").alias("row_count"))


def with_latency(logs: DataFrame) -> DataFrame:
    """Drop rows missing either timestamp and add ``latency`` in whole seconds. Clock skew can make it negative."""
    valid_logs = logs.dropna(subset=["log_time", "ingestion_time"])
    return valid_logs.withColumn(
        "latency", latency_seconds("log_time", "ingestion_time")
    )


def compute_latency_histogram(logs: DataFrame, skip: int, limit: int) -> DataFrame:
    """Count occurrences (``copies``) of each ``latency`` in the ``limit`` rows ingested after the first ``skip``.

    Rows are ordered by ingestion time, then log time, without a global sort. Per-minute counts identify
    the two boundary minutes in which the slice starts and ends. Minutes in between are included in full,
    and later ones are pruned by a filter pushed down to the scan. Within the boundary minutes, only
    the distinct timestamp pairs are sorted.
    """
    minute = unix_seconds(period_start("ingestion_time", MINUTE))
    latencies = with_latency(logs).select(
        "ingestion_time", "log_time", "latency", minute.alias("minute")
    )
    end = skip + limit
    bounds = (
        latencies.groupBy("minute")
        .count()
        .selectExpr("*", "sum(count) OVER (ORDER BY minute) - count AS before")
        .filter(f"before + count > {skip} AND before < {end}")
        .selectExpr("min(minute)", "min(before)", "max(minute)", "max(before)")
        .first()
    )
    first_minute, first_offset, last_minute, last_offset = bounds
    if first_minute is None:
        return latencies.selectExpr("latency", "0L AS copies").limit(0)

    is_boundary = f"minute IN ({first_minute}, {last_minute})"
    offset = f"if(edge = {first_minute}, {first_offset}L, {last_offset}L)"
    # Rows outside the boundary minutes need no ordering, so partition them by latency to spread the load.
    running_count = f"{offset} + sum(count) OVER (PARTITION BY edge, if(edge IS NULL, latency, 0) ORDER BY position)"
    overlap = f"least(through, {end}) - greatest(through - count, {skip})"
    return (
        latencies.filter(f"ingestion_time >= timestamp_seconds({first_minute})")
        .filter(f"ingestion_time < timestamp_seconds({last_minute + MINUTE})")
        .selectExpr(
            "latency",
            f"if({is_boundary}, minute, NULL) AS edge",
            f"if({is_boundary}, struct(ingestion_time, log_time), NULL) AS position",
        )
        .groupBy("latency", "edge", "position")
        .count()
        .selectExpr("*", f"{running_count} AS through")
        .selectExpr("latency", f"if(edge IS NULL, count, {overlap}) AS copies")
        .filter("copies > 0")
    )


def latency_summary(
    logs: DataFrame, skip: int = 2, limit: int = 1_000_000
) -> DataFrame:
    """Compute the main panel's min, max, mean and exact percentile latencies over the earliest ingested rows.

    The panel is defined on this slice; use :func:`summarize_latency` for a whole table. The final aggregation
    processes one row per distinct latency in the slice, so at most ``limit`` rows.
    """
    fractions = ", ".join(f"{fraction}D" for fraction in PERCENTILES.values())
    summary = compute_latency_histogram(logs, skip, limit).selectExpr(
        "min(latency) AS min_latency_seconds",
        "max(latency) AS max_latency_seconds",
        "sum(double(latency) * copies) / sum(copies) AS avg_latency_seconds",
        f"percentile(latency, array({fractions}), copies) AS percentiles",
    )
    return _expand_percentiles(summary)


def summarize_latency(logs: DataFrame) -> DataFrame:
    """Compute the row count and latency summary over all rows in constant memory. Supports streaming input."""
    summary = with_latency(logs).agg(
        expr("count(*) AS row_count"),
        expr("min(latency) AS min_latency_seconds"),
        expr("max(latency) AS max_latency_seconds"),
        expr("avg(latency) AS avg_latency_seconds"),
        _approx_percentiles(),
    )
    return _expand_percentiles(summary)


def compute_latency_percentiles(
    logs: DataFrame, keys: Sequence[str], exact: bool = False
) -> DataFrame:
    """Compute the row count and latency percentiles per group, using a mergeable sketch unless ``exact`` is set."""
    latencies = with_latency(logs)
    if exact:
        summary = compute_exact_summary(latencies, keys, "latency", PERCENTILES)
        return summary.selectExpr(*keys, "count AS row_count", *PERCENTILES)
    return _expand_percentiles(
        latencies.groupBy(*keys).agg(
            count("*").alias("row_count"), _approx_percentiles()
        )
    )


def summarize_hourly_ingestion(logs: DataFrame) -> DataFrame:
    """Compute rows added, cumulative row count and exact latency percentiles per ingestion hour."""
    hourly = with_latency(logs).withColumn(
        "hour_start", period_start("ingestion_time", HOUR)
    )
    # The unpartitioned window processes only one row per hour, regardless of traffic volume.
    return compute_exact_summary(
        hourly, ["hour_start"], "latency", PERCENTILES
    ).selectExpr(
        "hour_start",
        "count AS rows_added",
        "sum(count) OVER (ORDER BY hour_start) AS rows_total",
        "max AS max_latency_seconds",
        *PERCENTILES,
    )


def _approx_percentiles() -> Column:
    return percentile_approx(
        "latency", list(PERCENTILES.values()), SKETCH_ACCURACY
    ).alias("percentiles")


def _expand_percentiles(summary: DataFrame) -> DataFrame:
    percentile_exprs = [
        f"double(percentiles[{index}]) AS {name}"
        for index, name in enumerate(PERCENTILES)
    ]
    return summary.selectExpr("* EXCEPT (percentiles)", *percentile_exprs)
