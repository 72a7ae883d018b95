"""Load test analysis: import the collectors' run folders and build the comparison tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.runs import comparison
from logweir.operators.runs.containers import parse_container_stats
from logweir.sources.results import Edition, ResultFolder
from logweir.sources.run_folders import (
    COLLECTED_FILES,
    read_collected,
    read_collected_lines,
)
from logweir.sources.tables import table_path
from logweir.workspace import run_concurrently


def import_run_folders(spark: SparkSession, root: str, data_dir: str) -> None:
    """Import the run folders under ``root`` as the three run tables in ``data_dir``. The tables must not exist yet."""
    tables = {name: read_collected(spark, root, name) for name in COLLECTED_FILES}
    tables["run_lines"] = read_collected_lines(spark, root)
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, table_path(data_dir, name))
            for name, df in tables.items()
        ],
    )


def compare_runs(
    container_stats: DataFrame, run_lines: DataFrame, output: str
) -> Edition:
    """Publish a ``comparison`` of every pair of runs and an ``inputs`` report of each run's available measurements.

    A missing or header-only file is not an error: its measures are omitted from ``comparison`` and the file is
    reported in ``inputs``.
    """
    containers = parse_container_stats(container_stats)
    return ResultFolder(run_lines.sparkSession, output).publish(
        {
            "comparison": comparison.compare_runs(
                comparison.aggregate_run_measures(containers, run_lines)
            ),
            "inputs": comparison.build_input_report(containers, run_lines),
        }
    )


def compare_run_folders(
    spark: SparkSession, baseline: str, candidate: str, output: str
) -> Edition:
    """Run :func:`compare_runs` directly on two collector folders, regardless of their names."""
    folders = {"baseline_given": baseline, "candidate_given": candidate}
    stats = {
        run: read_collected(spark, folder, "container_stats").drop("run")
        for run, folder in folders.items()
    }
    lines = {
        run: read_collected_lines(spark, folder).drop("run")
        for run, folder in folders.items()
    }
    return compare_runs(
        comparison.union_runs(stats), comparison.union_runs(lines), output
    )
