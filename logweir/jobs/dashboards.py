"""Refresh all twelve dashboard panels in one job."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logweir.functions.times import in_time_range
from logweir.operators.logs.latency import count_logs, latency_summary
from logweir.operators.metrics.panels import PANELS, summarize_by_minute
from logweir.operators.projection import union_by_name
from logweir.sources.results import Edition, ResultFolder
from logweir.workspace import run_concurrently, temporary_folder

LOG_PANELS = {"count_logs": count_logs, "latency_summary": latency_summary}


def refresh_dashboards(
    samples: DataFrame,
    logs: DataFrame,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> Edition:
    """Write one table per panel, atomically replacing the previous refresh.

    ``start`` and ``end`` bound the metric panels' time steps, and therefore the samples read; the two log
    panels have no time filter. The samples are scanned and shuffled once, and each panel reads only the per-minute
    summaries of its own metrics.
    """
    spark = samples.sparkSession
    summaries = summarize_by_minute(samples, PANELS.values(), start, end)
    with temporary_folder(spark, "summaries") as temp_dir, ResultFolder(
        spark, output
    ).next_edition() as staged:

        def write_metric_panels() -> None:
            summaries.write.partitionBy("metric").parquet(temp_dir, mode="append")
            by_metric = spark.read.schema(summaries.schema).parquet(temp_dir)
            in_range = in_time_range("t", start, end)
            tables = {
                name: panel.from_summaries(by_metric).filter(in_range)
                for name, panel in PANELS.items()
            }
            run_concurrently(
                spark,
                [partial(staged.replace, name, df) for name, df in tables.items()],
            )

        def write_log_panel(name: str) -> None:
            staged.replace(name, LOG_PANELS[name](logs))

        run_concurrently(
            spark,
            [
                write_metric_panels,
                *[partial(write_log_panel, name) for name in LOG_PANELS],
            ],
        )
    return staged


def get_latest_readings(snapshot: Edition) -> DataFrame:
    """Return the latest non-null ``reading`` and the number of ``points`` for each ``panel`` and ``line``."""
    readings = union_by_name(
        snapshot.read(name).selectExpr(
            f"'{name}' AS panel",
            f"{panel.line} AS line",
            "t",
            f"{panel.value} AS reading",
        )
        for name, panel in PANELS.items()
    )
    latest_readings = (
        readings.filter("reading IS NOT NULL")
        .groupBy("panel", "line")
        .agg(
            expr("count(*) AS points"),
            expr("max(t) AS t"),
            expr("max_by(reading, t) AS reading"),
        )
    )
    return union_by_name(
        [
            latest_readings,
            *[_unpivot_panel(name, snapshot.read(name)) for name in LOG_PANELS],
        ]
    )


def _unpivot_panel(panel: str, df: DataFrame) -> DataFrame:
    """Unpivot a single-row panel into one row per column."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in df.columns)
    stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (line, reading)"
    return df.selectExpr(f"'{panel}' AS panel", "1L AS points", stack_expr)
