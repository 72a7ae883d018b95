"""Request anomaly detection using a frequency-based model of normal traffic.

A request's probability is modelled as a product of factors, each the conditional probability of one field
given a few others. The score is its surprisal in bits, so each extra point means half as likely.
The model is unsupervised, trains in a single aggregation, and lets every score be attributed to a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from logweir.operators.joins import skew_join

# Maps each modelled field to the fields it is conditioned on.
MODEL_FIELDS = {
    "encoded_http_method": (),
    "encoded_device": (),
    "encoded_country": (),
    "encoded_http_version": ("encoded_device",),
    "encoded_status": ("encoded_http_method",),
    "latency_us": ("encoded_status",),
    "response_size": ("encoded_http_method", "encoded_status"),
}
# Non-categorical fields, which are bucketed by powers of two.
NUMERIC_FIELDS = ("latency_us", "response_size")


def encode_features(requests: DataFrame) -> DataFrame:
    """Unpivot flattened requests to one row per modelled field (``factor``), with its ``value`` and ``context``."""

    def build_factor_sql(field: str) -> str:
        value = (
            f"floor(log2(1D + greatest({field}, 0)))"
            if field in NUMERIC_FIELDS
            else f"bigint({field})"
        )
        return f"'{field}', concat_ws(',', {', '.join(MODEL_FIELDS[field]) or 'NULL'}), {value}"

    stack_args = ", ".join(map(build_factor_sql, MODEL_FIELDS))
    return requests.selectExpr(
        "record_id",
        f"stack({len(MODEL_FIELDS)}, {stack_args}) AS (factor, context, value)",
    )


def fit_traffic_model(requests: DataFrame) -> DataFrame:
    """Fit the model by counting ``requests`` per factor, context and value."""
    return (
        encode_features(requests)
        .groupBy("factor", "context", "value")
        .agg(count("*").alias("requests"))
    )


def score_requests(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each request's ``anomaly_score`` and ``main_factor``, the factor furthest above its mean surprisal.

    Counts use add-one smoothing, so an unseen value has a count of one. An unseen context contributes
    nothing to the score, since its component factors already account for it.
    """
    context_stats = model.groupBy("factor", "context").agg(
        expr("log2(sum(requests + 1)) AS unseen_bits"),
        expr(
            "log2(sum(requests + 1)) - sum(requests * log2(requests + 1)) / sum(requests) AS usual_bits"
        ),
    )
    factors = skew_join(
        encode_features(requests), model, ["factor", "context", "value"], "left"
    )
    return (
        skew_join(factors, context_stats, ["factor", "context"], "left")
        .withColumn(
            "bits", expr("coalesce(unseen_bits - log2(coalesce(requests, 0) + 1), 0)")
        )
        .groupBy("record_id")
        .agg(
            # Decimal sums are order-independent, so identical requests always get the same score.
            expr("double(sum(cast(bits AS DECIMAL(8, 5)))) AS anomaly_score"),
            expr(
                "max(struct(bits - coalesce(usual_bits, 0), factor)).factor AS main_factor"
            ),
        )
    )


def compute_alert_threshold(scores: DataFrame, alert_rate: float = 0.01) -> DataFrame:
    """Return a single row with the ``threshold`` exceeded by approximately ``alert_rate`` of the scores."""
    return scores.agg(
        percentile_approx("anomaly_score", 1 - alert_rate).alias("threshold")
    )


def flag_anomalies(scores: DataFrame, threshold: DataFrame) -> DataFrame:
    """Add an ``is_anomaly`` flag for scores above the threshold from :func:`compute_alert_threshold`."""
    return scores.withColumn("is_anomaly", col("anomaly_score") > threshold.scalar())
