"""Who sends the traffic and when: top clients, visits, spikes, distinct counts and topic balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    row_number,
    struct,
    unix_seconds,
    xxhash64,
)

from logweir.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, period_start
from logweir.operators.joins import skew_join
from logweir.workspace import checkpoint

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_hourly_top_clients(logs: DataFrame, places: int = 10) -> DataFrame:
    """Each hour's busiest addresses and their share of all its requests.

    The rank filter is applied within every task before the shuffle, so ranking an hour sees only
    ``places`` rows from each task and not all of its clients.
    """
    clients = checkpoint(
        logs.groupBy(period_start("log_time", HOUR).alias("hour_start"), "ip").agg(
            expr("count(*) AS requests"), expr("sum(response_byte) AS total_bytes")
        )
    )
    busiest_first = Window.partitionBy("hour_start").orderBy(desc("requests"), "ip")
    leaders = clients.withColumn("place", row_number().over(busiest_first)).filter(
        col("place") <= places
    )
    return leaders.join(
        clients.groupBy("hour_start").agg(F.sum("requests").alias("total")),
        "hour_start",
    ).selectExpr(
        "hour_start",
        "place",
        "ip",
        "requests",
        "total_bytes",
        "requests / total AS share",
    )


def sessionize_requests(logs: DataFrame, idle_seconds: int = 30 * MINUTE) -> DataFrame:
    """Each address's visits: runs of requests with no pause longer than ``idle_seconds``.

    Time is cut into slots as long as the allowed pause, so a visit can't end inside one. Only the
    slots' first and last times are put in order, however many requests a client sent.
    """
    slotted = logs.withColumn("slot", period_start("log_time", idle_seconds))
    in_order = "OVER (PARTITION BY ip ORDER BY slot)"
    pause = f"unix_micros(first_time) - unix_micros(lag(last_time) {in_order})"
    slots = (
        slotted.groupBy("ip", "slot")
        .agg(expr("min(log_time) AS first_time"), expr("max(log_time) AS last_time"))
        .selectExpr(
            "ip",
            "slot",
            f"if({pause} <= {idle_seconds * MICROS_PER_SECOND}, NULL, first_time) AS opening",
        )
        .selectExpr("ip", "slot", f"max(opening) {in_order} AS session_start")
    )
    per_url = slotted.groupBy("ip", "slot", "url").agg(
        expr("max(log_time) AS last_time"),
        expr("count(*) AS requests"),
        expr("count_if(response_code >= 400) AS errors"),
        expr("sum(response_byte) AS total_bytes"),
    )
    return (
        skew_join(per_url, slots, ["ip", "slot"])
        .groupBy("ip", "session_start")
        .agg(
            expr("max(last_time) AS session_end"),
            expr("sum(requests) AS requests"),
            expr("count(DISTINCT url) AS distinct_urls"),
            expr("sum(errors) AS errors"),
            expr("sum(total_bytes) AS total_bytes"),
        )
    )


def detect_traffic_spikes(
    logs: DataFrame, baseline_minutes: int = 60, deviations: int = 3
) -> DataFrame:
    """Minutes whose request count exceeds the mean of the minutes before by that many standard deviations.

    Empty minutes count as 0, and a minute is tested only once the table covers its whole baseline. The
    comparison is made in integers, so a count exactly on the bound is never flagged by a float error.
    """
    reach = baseline_minutes * MINUTE
    counts = logs.groupBy(
        unix_seconds(period_start("log_time", MINUTE)).alias("minute")
    ).count()
    # Reading both columns lets this share the shuffle of the counts, so the log is scanned once.
    first_minute = counts.select(F.min(struct("minute", "count"))["minute"]).scalar()
    # Each day is a window partition of its own, which also gets the end of the day before.
    baseline = f"OVER (PARTITION BY day ORDER BY minute RANGE BETWEEN {reach} PRECEDING AND 1 PRECEDING)"
    compared = (
        counts.selectExpr(
            "*",
            f"explode(sequence(floor(minute / {DAY}), floor((minute + {reach}) / {DAY}))) AS day",
        )
        .selectExpr("*", "cast(count AS DECIMAL(13, 0)) AS exact_count")
        .selectExpr(
            "*",
            f"cast(coalesce(sum(count) {baseline}, 0) AS DECIMAL(16, 0)) AS total",
            f"coalesce(sum(exact_count * exact_count) {baseline}, 0) AS squares",
        )
        .filter(f"day = floor(minute / {DAY})")
        .filter(col("minute") >= first_minute + reach)
        .selectExpr(
            "*",
            f"{baseline_minutes} * exact_count - total AS excess",
            f"{baseline_minutes} * squares - total * total AS spread",
        )
    )
    return compared.filter(
        f"excess > 0 AND excess * excess > {deviations**2} * spread"
    ).selectExpr(
        "timestamp_seconds(minute) AS minute_start",
        "count AS request_count",
        f"double(total) / {baseline_minutes} AS baseline_mean",
        f"sqrt(double(spread)) / {baseline_minutes} AS baseline_stddev",
    )


def build_hourly_sketches(logs: DataFrame) -> DataFrame:
    """Per hour: the request count and mergeable HyperLogLog sketches of its clients and paths."""
    # Values are hashed first because the sketch would ignore empty text.
    return logs.groupBy(period_start("log_time", HOUR).alias("hour_start")).agg(
        count("*").alias("requests"),
        hll_sketch_agg(xxhash64("ip"), HLL_LG_CONFIG_K).alias("clients"),
        hll_sketch_agg(xxhash64("url"), HLL_LG_CONFIG_K).alias("paths"),
    )


def estimate_distinct(sketches: DataFrame, period_seconds: int) -> DataFrame:
    """Distinct clients and paths per period of whole hours, from :func:`hourly_sketches` alone."""
    if period_seconds <= 0 or period_seconds % HOUR:
        raise ValueError(
            f"A period must be a whole number of hours, not {period_seconds} seconds."
        )
    return sketches.groupBy(
        period_start("hour_start", period_seconds).alias("period_start")
    ).agg(
        expr("sum(requests) AS requests"),
        expr("hll_sketch_estimate(hll_union_agg(clients)) AS distinct_clients"),
        expr("hll_sketch_estimate(hll_union_agg(paths)) AS distinct_paths"),
    )


def compute_topic_partition_balance(messages: DataFrame) -> DataFrame:
    """Messages and bytes per hour and topic partition, with each partition's share of the hour."""
    return (
        messages.groupBy(
            period_start("arrived_at", HOUR).alias("hour_start"), "topic_partition"
        )
        .agg(
            expr("count(*) AS messages"),
            expr("coalesce(sum(octet_length(line)), 0) AS line_bytes"),
        )
        .selectExpr(
            "*",
            f"messages / {HOUR} AS messages_per_second",
            "messages / sum(messages) OVER (PARTITION BY hour_start) AS share",
        )
    )
