"""Gauge threshold levels: the current level of each series and its level transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logweir.functions.thresholds import range_level, threshold_level
from logweir.functions.times import MINUTE, period_start
from logweir.operators.metrics.series import latest_point, get_series_keys
from logweir.operators.ordered import with_previous


def get_latest_gauge_levels(points: DataFrame) -> DataFrame:
    """Return each series' latest value, classified by absolute thresholds and by the series' min-max range.

    Expects deduplicated points: a value superseded by a larger one at the same timestamp must not affect the range.
    """
    keys = get_series_keys(points)
    last_value = col("last_value")
    min_value = col("min_value")
    max_value = col("max_value")
    return (
        points.groupBy(*keys)
        .agg(
            latest_point().alias("point"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
        )
        .selectExpr(
            *keys,
            "point.ts AS last_ts",
            "point.sample_value AS last_value",
            "min_value",
            "max_value",
        )
        .withColumns(
            {
                "absolute_level": threshold_level(last_value),
                "range_level": range_level(last_value, min_value, max_value),
            }
        )
    )


def detect_level_changes(points: DataFrame) -> DataFrame:
    """Return the points where ``level`` changes. Expects deduplicated points; each series starts as green."""
    lag_columns = {"previous": col("sample_value")}
    return (
        with_previous(
            points,
            lag_columns,
            get_series_keys(points),
            ["ts"],
            period_start("ts", MINUTE),
        )
        .withColumn("level", threshold_level(col("sample_value")))
        .filter(col("level") != threshold_level(col("previous")))
        .select(*get_series_keys(points), "ts", "level", "sample_value")
    )
