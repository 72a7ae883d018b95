"""Load test metrics per run: request rates, response times and CPU usage under load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logweir.functions.text import parse_percent
from logweir.operators.joins import skew_join
from logweir.operators.percentiles import compute_exact_summary


def summarize_load_tests(requests: DataFrame) -> DataFrame:
    """Return the request count (including unanswered requests), elapsed seconds and request rate per run."""
    return (
        requests.groupBy("run")
        .agg(
            expr("count(*) AS total_requests"),
            expr("max(epoch_s) - min(epoch_s) AS elapsed_seconds"),
        )
        .selectExpr(
            "*", "try_divide(total_requests, elapsed_seconds) AS requests_per_second"
        )
    )


def compute_load_test_progress(requests: DataFrame, step_size: int = 1000) -> DataFrame:
    """Compute each run's cumulative average request rate after every ``step_size`` requests."""
    start_times = requests.groupBy("run").agg(F.min("epoch_s").alias("started"))
    milestones = requests.filter(
        f"requests_sent >= 0 AND requests_sent % {step_size} = {step_size - 1}"
    )
    return (
        skew_join(milestones, start_times, "run")
        .selectExpr(
            "run",
            "requests_sent + 1 AS requests",
            "epoch_s - started AS elapsed_seconds",
        )
        .selectExpr("*", "try_divide(requests, elapsed_seconds) AS requests_per_second")
    )


def summarize_response_times(requests: DataFrame) -> DataFrame:
    """Return request and failure counts per run, with the mean, max and exact percentiles of non-null latencies."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    counts = {
        "requests": lit(1),
        "unanswered": expr("if(http_status = '000', 1, 0)"),
        "server_errors": expr("if(startswith(http_status, '5'), 1, 0)"),
    }
    return compute_exact_summary(
        requests, ["run"], "response_time_ms", percentiles, counts
    ).selectExpr("run", *counts, "mean AS avg_ms", *percentiles, "max AS max_ms")


def fit_cpu_load_model(
    stats: DataFrame, requests: DataFrame, window_seconds: int = 10
) -> DataFrame:
    """Fit a least-squares linear regression of CPU percent on request rate, per run and container.

    Each sample uses the request rate over the trailing ``window_seconds``. To avoid a range join, requests are
    pre-aggregated per second and each count is exploded into every window that contains it. Containers with
    only one distinct rate are omitted.
    """
    rates = (
        requests.groupBy("run", "epoch_s")
        .count()
        .selectExpr("*", f"explode(sequence(0, {window_seconds - 1})) AS later")
        .groupBy("run", expr("try_add(epoch_s, later) AS epoch_s"))
        .agg(expr(f"sum(count) / {window_seconds} AS rate"))
    )
    cpu_usage = stats.select(
        "run", "epoch_s", "container", parse_percent("cpu_perc").alias("cpu")
    ).dropna()
    return (
        skew_join(cpu_usage, rates, ["run", "epoch_s"], "left")
        .fillna({"rate": 0.0})
        .groupBy("run", "container")
        .agg(
            expr("count(*) AS samples"),
            expr("regr_slope(cpu, rate) AS slope"),
            expr("regr_intercept(cpu, rate) AS intercept"),
            expr("if(min(cpu) < max(cpu), regr_r2(cpu, rate), NULL) AS r_squared"),
            expr("min(rate) < max(rate) AS rate_varies"),
        )
        .filter("rate_varies")
        .drop("rate_varies")
    )
