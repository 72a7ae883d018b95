"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logweir.workspace import checkpoint

# Each log-scale bucket spans under 0.1% of its values' magnitude, so even an all-distinct group is split finely.
# The offset exceeds 1024 * 1074, so bucket IDs keep the sign of the value even for the smallest doubles.
_LOG_BUCKET_SQL = "if(_value = 0, 0D, signum(_value) * (rint(log2(abs(double(_value))) * 1024) + 1100000))"


def compute_exact_summary(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean`` and the named percentiles of ``value`` per group, plus any ``sums``.

    Percentile q is linearly interpolated at position q*(n-1) of the sorted values. Spark's ``percentile``
    buffers a group's values in one task's memory. This instead counts equal values before the shuffle,
    locates each position using counts over narrow value buckets, and sorts only the buckets that contain
    a position. Keys must not be null. Rows with a null value contribute only to ``sums``.
    """
    sums = dict(sums or {})
    histogram = checkpoint(
        rows.groupBy(*keys, col(value).alias("_value"))
        .agg(
            count("*").alias("_copies"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
        .withColumn("_band", F.expr(_LOG_BUCKET_SQL))
    )
    positions = {
        name: f"{quantile!r}D * (count - 1)" for name, quantile in percentiles.items()
    }
    contains_position = " OR ".join(
        f"(_before <= ceil({position}) AND floor({position}) < _before + _size)"
        for position in positions.values()
    )
    value_counts = histogram.filter("_value IS NOT NULL").drop(*sums)
    target_buckets = _aggregate_buckets(value_counts, keys).filter(contains_position)
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    summary = (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_through", col("_before") + F.sum("_copies").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in ("count", "min", "max", "mean")],
            *[
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            ],
        )
    )
    if not sums:
        return summary
    totals = histogram.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    return totals.join(summary, list(keys), "left").select(
        *keys, "count", "min", "max", "mean", *sums, *percentiles
    )


def _aggregate_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    buckets = histogram.groupBy(*keys, "_band").agg(
        F.expr("sum(_copies) AS _size"),
        F.expr("min(_value) AS min"),
        F.expr("max(_value) AS max"),
        F.expr("sum(double(_value) * _copies) AS _mass"),
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return buckets.selectExpr(
        *keys,
        "_band",
        "_size",
        f"sum(_size) OVER ({partition_by} ORDER BY _band) - _size AS _before",
        f"sum(_size) OVER ({partition_by}) AS count",
        f"min(min) OVER ({partition_by}) AS min",
        f"max(max) OVER ({partition_by}) AS max",
        f"sum(_mass) OVER ({partition_by}) / sum(_size) OVER ({partition_by}) AS mean",
    )


def _interpolate_at(position: str) -> Column:
    lower = f"double(min(_value) FILTER (WHERE _through > floor({position})))"
    upper = f"double(min(_value) FILTER (WHERE _through > ceil({position})))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )
