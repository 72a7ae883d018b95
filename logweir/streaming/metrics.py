"""Incrementally update counter rates and gauge level changes from samples that may arrive out of order.

Both jobs store their input points partitioned by hour. Each batch recomputes only the results its points
can affect and reads only the required partitions. Since a level carries forward across gaps of any length,
the level-change job also stores the last point per series and hour to find the affected hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import HOUR, MINUTE, period_start, ceil_to_interval
from logweir.operators.joins import skew_join
from logweir.operators.metrics.levels import detect_level_changes
from logweir.operators.metrics.panels import OPERATOR_RECORD_RATE, QUERY_LATENCY
from logweir.operators.metrics.rates import compute_counter_rate, is_counter
from logweir.operators.metrics.series import (
    deduplicate_points,
    latest_point,
    select_series,
    to_points,
)
from logweir.sources.results import MergeSpec, Edition, MergedTable, ResultFolder
from logweir.sources.tables import create_empty_df
from logweir.streaming.batches import start_updates
from logweir.workspace import checkpoint, temporary_folder

MONITORED_GAUGES = (QUERY_LATENCY, OPERATOR_RECORD_RATE)

_SERIES_KEYS = ["metric", "series"]
_SERIES_HOUR_KEYS = [*_SERIES_KEYS, "hour"]


def _hour_partition(time_col: Column | str) -> Column:
    return unix_seconds(period_start(time_col, HOUR))


def _minute_step() -> Column:
    """Return the end of the one-minute rate window that contains the point."""
    return ceil_to_interval("ts", MINUTE)


def _get_last_hourly_points(points: DataFrame) -> DataFrame:
    return (
        points.groupBy(*_SERIES_HOUR_KEYS)
        .agg(latest_point().alias("point"))
        .select(*_SERIES_HOUR_KEYS, "point.*")
    )


_POINT_KEYS = [*_SERIES_KEYS, "ts"]
_LATEST_REVISION_AGG = "max_by({}, revision)"

_COUNTER_POINTS = MergedTable(
    "points", MergeSpec(_POINT_KEYS), lambda: _hour_partition(_minute_step())
)
_RATES = MergedTable(
    "rates",
    MergeSpec([*_SERIES_KEYS, "t"], _LATEST_REVISION_AGG),
    lambda: _hour_partition("t"),
)

_GAUGE_POINTS = MergedTable(
    "points", MergeSpec(_POINT_KEYS), lambda: _hour_partition("ts")
)
_LAST_HOURLY_POINTS = MergedTable(
    "closing_points",
    MergeSpec(_SERIES_HOUR_KEYS, "max_by({}, struct(ts, sample_value))"),
)
_LEVEL_CHANGES = MergedTable(
    "changes",
    MergeSpec(_POINT_KEYS, _LATEST_REVISION_AGG, shown="level IS NOT NULL"),
    lambda: _hour_partition("ts"),
)


def start_counter_rates(
    samples: DataFrame, output: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Maintain one-minute rates for all counters. A late sample triggers recomputation of its minute."""
    return start_updates(
        to_points(samples.filter(is_counter())), _update_rates, output, progress, follow
    )


def read_counter_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counter rates, including the minute still in progress."""
    snapshot = ResultFolder(spark, output).current()
    if _RATES.name not in snapshot:
        return create_empty_df(
            spark, "metric STRING, series STRING, t TIMESTAMP, rate DOUBLE"
        )
    return snapshot.read(_RATES).select(*_SERIES_KEYS, "t", "rate")


def start_level_changes(
    samples: DataFrame,
    output: str,
    progress: str,
    gauges: Sequence[str] = MONITORED_GAUGES,
    follow: bool = False,
) -> StreamingQuery:
    """Track gauge transitions between the red and green levels. A late sample may add or retract a change."""
    return start_updates(
        to_points(select_series(samples, *gauges)),
        _update_level_changes,
        output,
        progress,
        follow,
    )


def read_level_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the current gauge level changes."""
    snapshot = ResultFolder(spark, output).current()
    if _LEVEL_CHANGES.name not in snapshot:
        return create_empty_df(
            spark,
            "metric STRING, series STRING, ts TIMESTAMP, level STRING, sample_value DOUBLE",
        )
    return snapshot.read(_LEVEL_CHANGES).select(
        *_SERIES_KEYS, "ts", "level", "sample_value"
    )


def _update_rates(draft: Edition, points: DataFrame) -> None:
    new_df = draft.merge(_COUNTER_POINTS, deduplicate_points(points))
    updated_steps_df = new_df.select(
        *_SERIES_KEYS, _minute_step().alias("t")
    ).distinct()
    stored_df = draft.read(
        _COUNTER_POINTS, _COUNTER_POINTS.partitions_of(new_df)
    ).withColumn("t", _minute_step())
    rates_df = compute_counter_rate(
        skew_join(stored_df, updated_steps_df, [*_SERIES_KEYS, "t"], "left_semi").drop(
            "t"
        )
    )
    draft.merge(_RATES, _with_revision(rates_df, draft))


def _update_level_changes(draft: Edition, points: DataFrame) -> None:
    new_df = draft.merge(_GAUGE_POINTS, deduplicate_points(points))
    updated_hours_df = draft.merge(
        _LAST_HOURLY_POINTS, _get_last_hourly_points(_with_hour(new_df))
    )
    with temporary_folder(points.sparkSession, "affected-hours") as temp_dir:
        affected_df = checkpoint(
            _find_affected_hours(draft.read(_LAST_HOURLY_POINTS), updated_hours_df),
            temp_dir,
        )
        draft.merge(
            _LEVEL_CHANGES,
            _with_revision(_recompute_level_changes(affected_df, draft), draft),
        )


def _recompute_level_changes(affected_df: DataFrame, draft: Edition) -> DataFrame:
    """Return the level changes in the affected hours, plus a null-level tombstone for each stale stored change."""
    partitions = _GAUGE_POINTS.partitions_of(affected_df.selectExpr("hour AS ts"))

    def read_affected_rows(table: MergedTable) -> DataFrame:
        df = _with_hour(draft.read(table, partitions))
        return skew_join(
            df, affected_df.select(*_SERIES_HOUR_KEYS), _SERIES_HOUR_KEYS, "left_semi"
        )

    # Seed each hour with the last preceding point, which determines the hour's initial level.
    seeded_df = read_affected_rows(_GAUGE_POINTS).unionByName(
        affected_df.filter("ts IS NOT NULL")
    )
    changes_df = detect_level_changes(seeded_df).filter("ts >= hour").drop("hour")
    if _LEVEL_CHANGES.name not in draft:
        return changes_df
    return changes_df.join(
        read_affected_rows(_LEVEL_CHANGES).select(*_SERIES_KEYS, "ts"),
        [*_SERIES_KEYS, "ts"],
        "full",
    )


def _find_affected_hours(
    last_points_df: DataFrame, updated_hours_df: DataFrame
) -> DataFrame:
    """Return every updated hour and the next non-empty hour in its series, each with its last preceding point."""
    over_clause = "OVER (PARTITION BY metric, series ORDER BY hour)"
    return (
        last_points_df.join(
            updated_hours_df.select(*_SERIES_KEYS), _SERIES_KEYS, "left_semi"
        )
        .join(
            updated_hours_df.selectExpr(*_SERIES_HOUR_KEYS, "true AS touched"),
            _SERIES_HOUR_KEYS,
            "left",
        )
        .selectExpr(
            *_SERIES_HOUR_KEYS,
            f"lag(ts) {over_clause} AS ts",
            f"lag(sample_value) {over_clause} AS sample_value",
            f"touched OR lag(touched) {over_clause} AS affected",
        )
        .filter("affected")
        .drop("affected")
    )


def _with_hour(points: DataFrame) -> DataFrame:
    return points.withColumn("hour", period_start("ts", HOUR))


def _with_revision(df: DataFrame, draft: Edition) -> DataFrame:
    return df.withColumn("revision", lit(draft.number).cast("bigint"))
