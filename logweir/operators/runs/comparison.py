"""Compare load-test runs. ``baseline_X`` and ``candidate_X`` run the same test X against two builds of the system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, regexp_extract

from logweir.functions.text import full_match_pattern
from logweir.operators.projection import union_by_name
from logweir.operators.runs.containers import compute_component_usage, tag_components
from logweir.operators.runs.measurements import (
    DASHBOARD_METRICS,
    QUERY_METRICS,
    QUERY_TIME_LAYOUT,
    QUERY_VOLUME_LAYOUT,
    TOPIC_METRICS,
    MeasurementFile,
)

# Run directory name: run kind, test name and a yyyymmdd_hhmmss timestamp.
_RUN_NAME_PATTERN = full_match_pattern(r"(baseline|candidate)_(.+)_(\d{8}_\d{6})")

# Latency measures, where lower is faster. The others measure resource usage and get no verdict.
TIMED_MEASURES = ("query_time", "dashboard_load")

COMPARED_FILES = {
    "topic": TOPIC_METRICS,
    "database": QUERY_METRICS,
    "dashboard": DASHBOARD_METRICS,
}

# Charts accept decimal memory values, whereas the typed table requires integer bytes.
_CHARTED_QUERIES = MeasurementFile(
    QUERY_METRICS.path,
    [QUERY_TIME_LAYOUT, {**QUERY_VOLUME_LAYOUT, "memory_usage": "double"}],
)


def union_runs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union separately loaded runs into one table with a ``run`` column, filling missing columns with null."""
    return union_by_name(
        table.select(lit(run).alias("run"), "*") for run, table in tables.items()
    )


def get_latest_runs(*tables: DataFrame) -> DataFrame:
    """Return the latest baseline and candidate runs across all tables, by timestamp rather than test name."""
    runs = union_by_name(table.select("run") for table in tables).distinct()
    name_parts = {
        name: regexp_extract("run", _RUN_NAME_PATTERN, n)
        for n, name in enumerate(("kind", "test_name", "stamp"), 1)
    }
    return (
        runs.withColumns(name_parts)
        .groupBy("kind")
        .agg(expr("max(struct(stamp, run, test_name)) AS newest"))
        .filter("newest.stamp != ''")
        .select("kind", "newest.run", "newest.test_name", "newest.stamp")
    )


def aggregate_run_measures(containers: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Compute the ``mean`` per run and ``measure``: CPU and memory per component, query time and dashboard load time."""
    usage = compute_component_usage(containers).selectExpr(
        "run",
        "stack(2, 'cpu_' || component, avg_cpu_percent, 'memory_' || component, avg_mem_percent) AS (measure, mean)",
    )
    timings = _unpivot_measures(
        QUERY_METRICS.read(run_lines), query_time="avg_query_time_ms"
    ).unionByName(
        _unpivot_measures(
            DASHBOARD_METRICS.read(run_lines), dashboard_load="load_time_ms"
        )
    )
    return usage.unionByName(
        timings.groupBy("run", "measure").agg(avg("reading").alias("mean"))
    )


def compare_runs(measures: DataFrame) -> DataFrame:
    """Compute the candidate's percent change from the baseline for each test and measure present in both runs."""
    # Summation order causes floating-point error in the means; the tolerance keeps an equal run from looking faster.
    delta = "if(abs(candidate - baseline) <= 1e-12 * baseline, 0, candidate - baseline)"
    verdict = "CASE WHEN percent_diff < 0 THEN 'faster' WHEN percent_diff >= 0 THEN 'slower' END"
    return (
        measures.groupBy(expr("substring(run, instr(run, '_') + 1) AS test"), "measure")
        .agg(
            expr("max(mean) FILTER (WHERE startswith(run, 'baseline_')) AS baseline"),
            expr("max(mean) FILTER (WHERE startswith(run, 'candidate_')) AS candidate"),
        )
        .filter("baseline IS NOT NULL AND candidate IS NOT NULL")
        .selectExpr(
            "*", f"if(baseline > 0, {delta} / baseline * 100, NULL) AS percent_diff"
        )
        .selectExpr("*", f"if(measure IN {TIMED_MEASURES}, {verdict}, NULL) AS verdict")
    )


def build_run_timelines(containers: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Build a long-format table of every ``reading`` used by the five comparison charts, across all runs."""
    storage = tag_components(containers).filter("component = 'storage'")
    return union_by_name(
        [
            _unpivot_measures(
                storage, storage_cpu="cpu_percent", storage_memory="mem_percent"
            ),
            _unpivot_measures(
                _CHARTED_QUERIES.read(run_lines),
                qps="qps",
                database_memory="memory_usage",
            ),
            _unpivot_measures(
                DASHBOARD_METRICS.read(run_lines), dashboard_load="load_time_ms"
            ),
        ]
    )


def build_input_report(containers: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Report the valid sample count and file status (``ok``, ``empty`` or ``missing``) per run and source."""
    file_validity = [
        file.check(run_lines).selectExpr(
            "run", f"'{source}' AS source", "int(reason IS NULL) AS usable"
        )
        for source, file in COMPARED_FILES.items()
    ]
    container_validity = containers.selectExpr(
        "run", "'container' AS source", "1 AS usable"
    )
    sources = ["container", *COMPARED_FILES]
    return (
        union_by_name([container_validity, *file_validity, run_lines.select("run")])
        .groupBy("run")
        .agg(
            *[
                expr(f"sum(usable) FILTER (WHERE source = '{source}')").alias(source)
                for source in sources
            ]
        )
        .unpivot("run", sources, "source", "usable")
        .selectExpr(
            "run",
            "source",
            "coalesce(usable, 0) AS samples",
            "CASE WHEN usable > 0 THEN 'ok' WHEN usable = 0 THEN 'empty' ELSE 'missing' END AS status",
        )
    )


def _unpivot_measures(samples: DataFrame, **columns: str) -> DataFrame:
    """Unpivot ``columns`` (measure name to source column) into long format, dropping null readings."""
    wide_df = samples.select(
        "run",
        "ts",
        *[col(column).alias(measure) for measure, column in columns.items()],
    )
    long_df = wide_df.unpivot(["run", "ts"], list(columns), "measure", "reading")
    return long_df.filter("reading IS NOT NULL").select(
        "run", "measure", "ts", "reading"
    )
