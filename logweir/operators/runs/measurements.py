"""Parse and aggregate the CSV files written by a run's collectors, using the table of raw lines.

The files are unquoted, repeat their headers and may end in a truncated line. A line is therefore valid only
if its field count matches a declared layout and its first field is integer epoch seconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from logweir.functions.text import null_to_empty, parse_as, parse_integer
from logweir.functions.times import HOUR, MINUTE, epoch_to_time
from logweir.operators.ordered import with_previous
from logweir.operators.percentiles import compute_exact_summary
from logweir.operators.projection import with_column_evaluated_once
from logweir.workspace import checkpoint


@dataclass(frozen=True)
class MeasurementFile:
    """A CSV file's path relative to the run folder and its supported layouts, excluding the leading timestamp."""

    path: str
    layouts: Sequence[Mapping[str, str]]

    def read(self, run_lines: DataFrame) -> DataFrame:
        """Parse valid lines into typed rows with ``run``, ``line_no``, ``epoch_s`` and ``ts``.

        Empty, malformed or missing fields become null.
        """
        fields = col("fields")
        field_count = size("fields")
        dtypes = {
            name: dtype for layout in self.layouts for name, dtype in layout.items()
        }
        field_exprs = {name: [] for name in dtypes}
        for layout in self.layouts:
            for position, name in enumerate(layout, start=1):
                field_exprs[name].append(
                    when(field_count == len(layout) + 1, fields[position])
                )
        typed_cols = [
            parse_as(coalesce(*field_exprs[name]), dtype).alias(name)
            for name, dtype in dtypes.items()
        ]
        valid_lines = self.check(run_lines).filter("reason IS NULL")
        return valid_lines.select(
            "run",
            "line_no",
            "epoch_s",
            epoch_to_time(col("epoch_s")).alias("ts"),
            *typed_cols,
        )

    def dropped(self, run_lines: DataFrame) -> DataFrame:
        """Return the lines that :meth:`read` rejects, each with its rejection ``reason``."""
        return (
            self.check(run_lines)
            .filter("reason IS NOT NULL")
            .select(*run_lines.columns, "reason")
        )

    def check(self, run_lines: DataFrame) -> DataFrame:
        """Validate the file's lines and add a rejection ``reason``: ``field_count``, ``time``, or null if valid."""
        counts = ", ".join(str(len(layout) + 1) for layout in self.layouts)
        reason = f"CASE WHEN size(fields) NOT IN ({counts}) THEN 'field_count' WHEN epoch_s IS NULL THEN 'time' END"
        lines = with_column_evaluated_once(
            run_lines.filter(col("file_path") == self.path),
            "fields",
            split("line", ","),
        )
        lines_with_epoch = with_column_evaluated_once(
            lines, "epoch_s", parse_integer(expr("fields[0]"))
        )
        return lines_with_epoch.withColumn("reason", expr(reason))


def parse_layout(ddl: str) -> dict[str, str]:
    """Parse a DDL string such as ``"topic string, lag bigint"`` into a mapping of field name to type."""
    return dict(field.split() for field in ddl.split(","))


TOPIC_LAYOUT = parse_layout(
    "topic string, topic_partition bigint, leader bigint, replicas string, isr string, offsets bigint, lag bigint"
)
CONSUMER_LAYOUT = parse_layout(
    "topic string, topic_found string, consumer_group string, current_offset bigint, end_offset bigint, lag bigint"
)
# The baseline database reports query times; the candidate database reports memory usage and I/O volumes.
QUERY_TIME_LAYOUT = parse_layout(
    "query_count bigint, qps double, avg_query_time_ms double, max_query_time_ms double, min_query_time_ms double,"
    " failed_queries bigint"
)
QUERY_VOLUME_LAYOUT = parse_layout(
    "query_count bigint, qps double, memory_usage bigint, read_bytes bigint, written_bytes bigint, read_rows bigint,"
    " written_rows bigint"
)
DASHBOARD_LAYOUT = parse_layout(
    "dashboard_id string, load_time_ms double, query_time_ms double, rendering_time_ms double"
)
PROBE_LAYOUT = parse_layout(
    "test_id string, logged_ms bigint, brokered_ms bigint, processed_ms bigint, stored_ms bigint,"
    " total_latency_ms bigint"
)

TOPIC_METRICS = MeasurementFile("kafka/topic_metrics.csv", [TOPIC_LAYOUT])
CONSUMER_METRICS = MeasurementFile("kafka/consumer_metrics.csv", [CONSUMER_LAYOUT])
QUERY_METRICS = MeasurementFile(
    "database/query_metrics.csv", [QUERY_TIME_LAYOUT, QUERY_VOLUME_LAYOUT]
)
QUERY_VOLUMES = MeasurementFile(QUERY_METRICS.path, [QUERY_VOLUME_LAYOUT])
DASHBOARD_METRICS = MeasurementFile("grafana/dashboard_metrics.csv", [DASHBOARD_LAYOUT])
LATENCY_PROBES = MeasurementFile("e2e_latency/latency.csv", [PROBE_LAYOUT])

# Start and end timestamp columns for each pipeline stage that a probe passes through to reach the log table.
PROBE_STAGES = {
    "shipping": ("logged_ms", "brokered_ms"),
    "processing": ("brokered_ms", "processed_ms"),
    "storing": ("processed_ms", "stored_ms"),
}


def compute_dashboard_load_times(timings: DataFrame) -> DataFrame:
    """Compute mean load time per run and dashboard, plus an overall mean per run that includes null dashboard IDs."""
    return (
        timings.groupingSets([("run", "dashboard_id"), ("run",)], "run", "dashboard_id")
        .agg(
            expr("if(grouping(dashboard_id) = 1, 'overall', 'dashboard') AS scope"),
            expr("count(load_time_ms) AS samples"),
            expr("avg(load_time_ms) AS avg_load_time_ms"),
        )
        .filter("scope = 'overall' OR dashboard_id IS NOT NULL")
        .select(
            "run",
            "scope",
            null_to_empty("dashboard_id").alias("dashboard_id"),
            "samples",
            "avg_load_time_ms",
        )
    )


def compute_write_throughput(query_volumes: DataFrame) -> DataFrame:
    """Compute rows written per second since the previous sample, omitting each run's first sample.

    The rate is 0 if no time elapsed or a count is null, and negative if the counter decreased. Samples are
    deduplicated before ordering; duplicates have no elapsed time, so they are joined back with a rate of 0.
    """
    cols = ["epoch_s", "written_rows"]
    query_volumes = checkpoint(query_volumes.select("run", "line_no", "ts", *cols))
    deduped = query_volumes.groupBy("run", *cols).agg(F.min("line_no").alias("line_no"))
    lagged = with_previous(
        deduped,
        {"previous": struct(*cols)},
        ["run"],
        cols,
        expr(f"epoch_s div {MINUTE}"),
    )
    rate_sql = f"try_divide({_delta_sql('written_rows')}, {_delta_sql('epoch_s')})"
    rates = lagged.selectExpr(
        "run", "line_no", "previous IS NULL AS opens_run", f"{rate_sql} AS rate"
    )
    return (
        query_volumes.join(rates, ["run", "line_no"], "left")
        .filter("opens_run IS NOT TRUE")
        .selectExpr(
            "run", "ts", "written_rows", "coalesce(rate, 0D) AS rows_per_second"
        )
    )


def compute_consumer_lag(offsets: DataFrame) -> DataFrame:
    """Compute total and max lag per run, timestamp, consumer group and topic. Each input row is one partition.

    A sample whose epoch is outside the supported timestamp range keeps its own row, with a null ``ts``.
    """
    agg_exprs = [
        "count(*) AS partition_count",
        "try_sum(lag) AS total_lag",
        "max(lag) AS max_lag",
    ]
    return _group_consumer_samples(offsets).agg(*map(expr, agg_exprs)).drop("epoch_s")


def compute_consumer_group_rates(offsets: DataFrame) -> DataFrame:
    """Compute the count and rate of messages consumed since the previous sample, per consumer group and topic.

    Both are negative after an offset rewind. Rows have no partition ID, so only samples with the same partition
    count are compared. Samples with a null offset are skipped.
    """
    position_sql = "sum(cast(current_offset AS DECIMAL(20, 0))) AS position"
    agg_exprs = [
        "count(*) AS partition_count",
        "count(current_offset) AS known",
        position_sql,
    ]
    samples = (
        _group_consumer_samples(offsets)
        .agg(*map(expr, agg_exprs))
        .filter("known = partition_count")
    )
    keys = ["run", "consumer_group", "topic"]
    previous_cols = {"previous": struct("epoch_s", "position")}
    hour_bucket = expr(f"epoch_s div {HOUR}")
    lagged = with_previous(
        checkpoint(samples),
        previous_cols,
        [*keys, "partition_count"],
        ["epoch_s"],
        hour_bucket,
    )
    return lagged.filter("previous IS NOT NULL").selectExpr(
        *keys,
        "epoch_s",
        "partition_count",
        "try_subtract(epoch_s, previous.epoch_s) AS elapsed_seconds",
        "try_cast(position - previous.position AS BIGINT) AS messages",
        f"double(position - previous.position) / {_delta_sql('epoch_s')} AS messages_per_second",
    )


def summarize_end_to_end_latency(probes: DataFrame) -> DataFrame:
    """Return total and unmeasured probe counts per run, with the min, max, mean and exact percentiles of latency."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    counts = {"probes": lit(1), "unmeasured": isnull("total_latency_ms").cast("int")}
    return compute_exact_summary(
        probes, ["run"], "total_latency_ms", percentiles, counts
    ).selectExpr(
        "run", *counts, "min AS min_ms", "max AS max_ms", "mean AS avg_ms", *percentiles
    )


def summarize_stage_latency(probes: DataFrame) -> DataFrame:
    """Return the sample count and the min, max, mean and exact p95 probe latency per run and stage."""
    stack_args = ", ".join(
        f"'{stage}', try_subtract({end}, {start})"
        for stage, (start, end) in PROBE_STAGES.items()
    )
    latencies = probes.selectExpr(
        "run", f"stack({len(PROBE_STAGES)}, {stack_args}) AS (stage, delay)"
    ).dropna()
    return compute_exact_summary(
        latencies, ["run", "stage"], "delay", {"p95_ms": 0.95}
    ).selectExpr(
        "run",
        "stage",
        "count AS samples",
        "min AS min_ms",
        "max AS max_ms",
        "mean AS avg_ms",
        "p95_ms",
    )


def _group_consumer_samples(offsets: DataFrame) -> GroupedData:
    key_cols = [null_to_empty(name).alias(name) for name in ("consumer_group", "topic")]
    return offsets.filter("topic <=> topic_found").groupBy(
        "run", "epoch_s", "ts", *key_cols
    )


def _delta_sql(column: str) -> str:
    """Build SQL for a bigint's delta from the previous sample, using DECIMAL to avoid overflow and precision loss."""
    return f"double(cast({column} AS DECIMAL(20, 0)) - previous.{column})"
