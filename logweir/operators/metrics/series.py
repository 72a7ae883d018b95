"""Select, clean and combine metric series.

*Samples* are raw scraped rows: ``metric``, ``labels``, ``ts`` and ``sample_value``. *Points* are
cleaned samples, in which every column other than ``ts`` and ``sample_value`` is part of the series key.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, when

from logweir.functions.labels import labels_match, series_name
from logweir.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    in_time_range,
    ceil_to_interval,
)

DEFAULT_LOOKBACK = 5 * MINUTE


def select_series(
    samples: DataFrame,
    *metrics: str,
    matching: Mapping[str, str] | None = None,
    not_matching: Mapping[str, str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter raw samples by metric name, label patterns and an inclusive time range."""
    predicate = col("metric").isin(*metrics) & labels_match(
        matching or {}, not_matching or {}
    )
    return samples.filter(predicate & in_time_range("ts", start, end))


def filter_samples_for_steps(
    samples: DataFrame,
    start: datetime | None,
    end: datetime | None,
    lookback_seconds: int,
) -> DataFrame:
    """Keep the samples needed to evaluate the steps from ``start`` to ``end`` with the given lookback."""
    return samples.filter(
        in_time_range("ts", start and start - timedelta(seconds=lookback_seconds), end)
    )


def to_points(
    samples: DataFrame, series_id: Column | None = None, **label_columns: Column
) -> DataFrame:
    """Drop non-finite samples and replace ``labels`` with ``series`` and any requested label columns."""
    return samples.filter("abs(sample_value) < double('inf')").select(
        "metric",
        (series_name() if series_id is None else series_id).alias("series"),
        *[value.alias(name) for name, value in label_columns.items()],
        "ts",
        "sample_value",
    )


def get_series_keys(points: DataFrame) -> list[str]:
    """Return the columns that identify a series."""
    return [column for column in points.columns if column not in ("ts", "sample_value")]


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by series and timestamp, keeping the largest value."""
    return points.groupBy(*get_series_keys(points), "ts").agg(
        F.max("sample_value").alias("sample_value")
    )


def latest_point() -> Column:
    """Return an aggregate for the group's latest ``(ts, sample_value)``. Doesn't require :func:`deduplicate_points`."""
    return expr("max(struct(ts, sample_value))")


def sample_at_steps(
    points: DataFrame,
    step_seconds: int = MINUTE,
    lookback_seconds: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return each series' latest point in ``(t - lookback, t]`` at each step ``t``, with its timestamp as ``sampled_at``.

    Only the last point before a step can be selected, so points are pre-aggregated to those before the
    shuffle. Each is then exploded into the few steps whose lookback window contains it.
    """
    keys = get_series_keys(points)
    valid_until = f"unix_micros(point.ts) + {lookback_seconds * MICROS_PER_SECOND - 1}"
    steps = f"sequence(first_step, {valid_until}, {step_seconds * MICROS_PER_SECOND})"
    return (
        points.groupBy(
            *keys, unix_micros(ceil_to_interval("ts", step_seconds)).alias("first_step")
        )
        .agg(latest_point().alias("point"))
        .filter(f"first_step <= {valid_until}")
        .selectExpr(*keys, "point", f"explode({steps}) AS step")
        .groupBy(*keys, "step")
        .agg(F.max("point").alias("point"))
        .selectExpr(
            *keys,
            "timestamp_micros(step) AS t",
            "point.sample_value",
            "point.ts AS sampled_at",
        )
    )


def divide_series(
    steps: DataFrame, value: str, numerator: str, denominator: str
) -> DataFrame:
    """Divide one metric's ``value`` by another's, matching on labels and step. Division by zero yields null."""
    keys = [column for column in steps.columns if column not in ("metric", value)]
    operands = steps.groupBy(*keys).agg(
        F.max(when(col("metric") == numerator, col(value))).alias("numerator"),
        F.max(when(col("metric") == denominator, col(value))).alias("denominator"),
    )
    return operands.dropna(subset=["numerator", "denominator"]).selectExpr(
        *keys, f"try_divide(numerator, denominator) AS {value}"
    )


def max_by_labels(steps: DataFrame, value: str, *label_columns: str) -> DataFrame:
    """Return the maximum ``value`` at each step, grouped by the given label columns."""
    return steps.groupBy(*label_columns, "t").agg(F.max(value).alias(value))


def scale_series(steps: DataFrame, value: str, factor: float, name: str) -> DataFrame:
    """Convert units by multiplying the ``value`` column by ``factor`` and renaming it to ``name``."""
    return steps.withColumn(value, col(value) * factor).withColumnRenamed(value, name)
