"""Incrementally update per-minute rollups and overall totals from the stream of stored log rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import utc_date
from logweir.operators.logs.latency import summarize_latency
from logweir.operators.logs.rollups import ROLLUPS, Rollup
from logweir.operators.projection import union_by_name
from logweir.sources.results import MergeSpec, Edition, MergedTable, ResultFolder
from logweir.sources.tables import SCHEMAS, create_empty_df
from logweir.streaming.batches import REFRESH_INTERVAL, start_batches, start_updates
from logweir.workspace import run_concurrently


def define_minute_table(rollup: Rollup) -> MergedTable:
    """Define a rollup's date-partitioned table, which merges each minute's new totals into its existing ones."""
    merge_spec = MergeSpec(
        rollup.keys,
        "sum({})",
        {"min_response_time": "min({})", "max_response_time": "max({})"},
    )
    return MergedTable(
        f"minutes_{rollup.scope}", merge_spec, partial(utc_date, "minute_start")
    )


def start_minute_rollups(
    logs: DataFrame, output: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Merge each batch into the three minute tables. Late rows update their minute regardless of age."""

    def merge_batch(draft: Edition, batch_df: DataFrame) -> None:
        tasks = [
            partial(draft.merge, define_minute_table(rollup), rollup.totals(batch_df))
            for rollup in ROLLUPS
        ]
        run_concurrently(batch_df.sparkSession, tasks)

    return start_updates(logs, merge_batch, output, progress, follow)


def read_minute_table(
    spark: SparkSession, output: str, rollup: Rollup, *extra: str
) -> DataFrame:
    """Read a rollup's current minute table, with one row per minute and group."""
    snapshot = ResultFolder(spark, output).current()
    table = define_minute_table(rollup)
    return rollup.present(
        (
            snapshot.read(table)
            if table.name in snapshot
            else rollup.totals(_create_empty_logs(spark))
        ),
        *extra,
    )


def read_minute_tables(spark: SparkSession, output: str) -> DataFrame:
    """Union the three minute tables, labeled by ``scope``, with the path or address as ``group_value``."""

    def read_with_scope(rollup: Rollup) -> DataFrame:
        df = read_minute_table(spark, output, rollup)
        group_col = col(rollup.dimension) if rollup.dimension else lit("")
        measures = [column for column in df.columns if column != rollup.dimension]
        return df.select(
            lit(rollup.scope).alias("scope"), group_col.alias("group_value"), *measures
        )

    return union_by_name(map(read_with_scope, ROLLUPS))


def start_live_totals(
    logs: DataFrame, output: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Publish the running row count and latency summary after each batch. The streaming state is a single sketch."""
    results = ResultFolder(logs.sparkSession, output)
    return start_batches(
        summarize_latency(logs),
        lambda totals_df, _: results.publish({"totals": totals_df}),
        progress,
        follow,
        REFRESH_INTERVAL,
        output_mode="complete",
    )


def read_live_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published totals, or the totals for empty input before the first batch."""
    snapshot = ResultFolder(spark, output).current()
    return (
        snapshot.read("totals")
        if "totals" in snapshot
        else summarize_latency(_create_empty_logs(spark))
    )


def _create_empty_logs(spark: SparkSession) -> DataFrame:
    return create_empty_df(spark, SCHEMAS["stored_logs"])
