"""Per-second rates of counters over trailing windows.

Time is divided into slices so that every window spans a whole number of them. Points are sorted
only within a slice, and windows are built from per-slice aggregates. No task has to buffer more than
one slice of a series, and overlapping windows don't increase the number of points shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros

from logweir.functions.times import MICROS_PER_SECOND, MINUTE, ceil_to_interval
from logweir.operators.metrics.series import (
    deduplicate_points,
    latest_point,
    get_series_keys,
)

# Metric name suffixes that the monitored services use for counters.
COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_rows", "_numRecordsIn")

_WINDOWS_PER_BLOCK = 8


def is_counter() -> Column:
    """Return a predicate that is true when ``metric`` has a counter suffix."""
    return expr(
        " OR ".join(f"endswith(metric, '{suffix}')" for suffix in COUNTER_SUFFIXES)
    )


def compute_counter_rate(
    points: DataFrame, range_seconds: int = MINUTE, step_seconds: int = MINUTE
) -> DataFrame:
    """Compute the ``rate`` at each step ``t`` for every series with at least two points in ``(t - range, t]``.

    A decrease is treated as a counter reset, so the new value counts as the increase. The increase is extrapolated
    to the window boundaries, but only by half a sampling interval when the series starts or ends inside the
    window, and never back past the time at which the counter would have been zero.
    """
    if range_seconds <= 0 or step_seconds <= 0:
        raise ValueError("The range and the step must be positive.")
    slice_seconds = math.gcd(range_seconds, step_seconds)
    return compute_rate_from_slices(
        summarize_slices(points, slice_seconds), range_seconds, step_seconds
    )


def summarize_slices(points: DataFrame, slice_seconds: int) -> DataFrame:
    """Compute the point count, first and last timestamp and value, and increase per series and ``slice_end``.

    Timestamps are in microseconds. Deduplication, sorting and aggregation share a single shuffle.
    """
    keys = [*get_series_keys(points), "slice_end"]
    sliced = points.select("*", _slice_end(slice_seconds))
    return (
        deduplicate_points(sliced.repartition(*keys))
        .selectExpr(
            "*",
            f"lag(sample_value) OVER (PARTITION BY {', '.join(keys)} ORDER BY ts) AS previous",
        )
        .groupBy(*keys)
        .agg(
            *[
                expr(aggregate).alias(name)
                for name, aggregate in _SLICE_AGGREGATES.items()
            ]
        )
    )


def summarize_closings(points: DataFrame, slice_seconds: int) -> DataFrame:
    """Compute only each slice's last timestamp and value. This needs no ordering, so points are pre-aggregated map-side."""
    slices = points.groupBy(*get_series_keys(points), _slice_end(slice_seconds)).agg(
        latest_point().alias("point")
    )
    return slices.selectExpr(
        "* EXCEPT (point)",
        "unix_micros(point.ts) AS last_at",
        "point.sample_value AS closing",
    )


def compute_rate_from_slices(
    slices: DataFrame, range_seconds: int, step_seconds: int
) -> DataFrame:
    """Compute rates as in :func:`compute_counter_rate`, from slices whose length is the GCD of the range and step."""
    range_micros = range_seconds * MICROS_PER_SECOND
    step_micros = step_seconds * MICROS_PER_SECOND
    keys = _get_key_columns(slices)
    if step_micros % range_micros == 0:
        windows = slices.filter(f"slice_end % {step_micros} = 0").withColumnRenamed(
            "slice_end", "window_end"
        )
    else:
        windows = _combine_slices(slices, keys, range_micros, step_micros)
    return _extrapolate(windows.filter("n > 1"), keys, range_micros)


def get_last_slice_points(slices: DataFrame) -> DataFrame:
    """Return the last point of each slice."""
    return slices.selectExpr(
        *_get_key_columns(slices),
        "timestamp_micros(last_at) AS ts",
        "closing AS sample_value",
    )


def _slice_end(slice_seconds: int) -> Column:
    return unix_micros(ceil_to_interval("ts", slice_seconds)).alias("slice_end")


def _get_key_columns(slices: DataFrame) -> list[str]:
    return slices.drop("slice_end", *_SLICE_AGGREGATES).columns


def _counter_increase_sql(previous: str, value: str) -> str:
    return f"if({value} < {previous}, {value}, {value} - {previous})"


_SLICE_AGGREGATES = {
    "n": "count(*)",
    "first_at": "unix_micros(min(ts))",
    "last_at": "unix_micros(max(ts))",
    "opening": "min_by(sample_value, ts)",
    "closing": "max_by(sample_value, ts)",
    "increase": f"coalesce(sum({_counter_increase_sql('previous', 'sample_value')}), 0)",
}


def _combine_slices(
    slices: DataFrame, keys: Sequence[str], range_micros: int, step_micros: int
) -> DataFrame:
    """Aggregate slices into windows, including the increase between consecutive slices of a window.

    Windows are grouped into blocks, and each slice is shuffled once per block that needs it (usually one).
    It is exploded into its windows only after that shuffle, within the task that aggregates them.
    """
    block_micros = _WINDOWS_PER_BLOCK * range_micros

    def block_start_sql(timestamp: str) -> str:
        return f"({timestamp} - pmod({timestamp}, {block_micros}))"

    over_block = f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY slice_end)"
    boundary_increase = f"if(previous_at > window_end - {range_micros}, {_counter_increase_sql('previous', 'opening')}, 0)"
    return (
        slices.selectExpr(
            "*", f"slice_end + pmod(-slice_end, {step_micros}) AS first_end"
        )
        .selectExpr("*", f"slice_end + {range_micros - 1} AS reach")
        .filter("first_end <= reach")
        .selectExpr(
            "*",
            f"explode(sequence({block_start_sql('first_end')}, {block_start_sql('reach')}, {block_micros})) AS block",
        )
        .selectExpr(
            "*",
            f"lag(last_at) {over_block} AS previous_at",
            f"lag(closing) {over_block} AS previous",
        )
        .selectExpr(
            "*", f"explode(sequence(first_end, reach, {step_micros})) AS window_end"
        )
        .filter(f"block = {block_start_sql('window_end')}")
        .groupBy(*keys, "block", "window_end")
        .agg(
            expr("sum(n) AS n"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("min_by(opening, first_at) AS opening"),
            expr(f"sum(increase + {boundary_increase}) AS increase"),
        )
    )


def _extrapolate(
    windows: DataFrame, keys: Sequence[str], range_micros: int
) -> DataFrame:
    def margin_sql(gap: str) -> str:
        # Check for a gap of at least 1.1 sampling intervals, using integer microseconds to keep the comparison exact.
        return f"if(10 * ({gap}) * (n - 1) >= 11 * span, span / (n - 1) / 2, {gap})"

    start_margin = margin_sql(f"first_at - window_end + {range_micros}")
    end_margin = margin_sql("window_end - last_at")
    time_since_zero = (
        "if(increase > 0 AND opening >= 0, span * opening / increase, NULL)"
    )
    return (
        windows.selectExpr("*", "last_at - first_at AS span")
        .selectExpr(
            "*",
            f"least({start_margin}, {time_since_zero}) AS head",
            f"{end_margin} AS tail",
        )
        .selectExpr(
            *keys,
            "timestamp_micros(window_end) AS t",
            f"increase * (span + head + tail) / span / {range_micros // MICROS_PER_SECOND} AS rate",
        )
    )
