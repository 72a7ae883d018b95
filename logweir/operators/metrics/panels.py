"""The ten metric panels of the two dashboards, at one-minute resolution.

All panels derive from one summary row per series and minute, so refreshing all ten shuffles the samples only once.
Use ``dataclasses.replace`` to adapt a panel to other metrics or labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from logweir.functions.labels import label_value, series_key, labels_match, series_name
from logweir.functions.times import MINUTE, in_time_range, ceil_to_interval
from logweir.operators.joins import within_time_range
from logweir.operators.metrics.rates import (
    get_last_slice_points,
    compute_counter_rate,
    compute_rate_from_slices,
    summarize_closings,
    summarize_slices,
)
from logweir.operators.metrics.series import (
    DEFAULT_LOOKBACK,
    divide_series,
    max_by_labels,
    sample_at_steps,
    filter_samples_for_steps,
    scale_series,
    select_series,
    to_points,
)
from logweir.workspace import checkpoint

# Metric names exported by the log store, broker, stream engine and container runtime.
LOADED_ROWS = "doris_be_load_rows"
SCANNED_ROWS = "doris_be_query_scan_rows"
QUERY_LATENCY = "doris_fe_query_latency_ms"
BROKER_MESSAGES = "kafka_server_brokertopicmetrics_messagesin_total"
OPERATOR_RECORDS = "flink_taskmanager_job_task_operator_numRecordsIn"
OPERATOR_RECORD_RATE = "flink_taskmanager_job_task_operator_numRecordsInPerSecond"
CONTAINER_CPU = "container_cpu_usage_seconds_total"
CONTAINER_MEMORY = "container_memory_usage_bytes"

# Database users that run maintenance queries, and the containers that make up a deployment.
ADMIN_USERS = ("root", "admin")
MONITORED_CONTAINERS = (
    "flink-jobmanager",
    "flink-taskmanager",
    "flink-app",
    "kafka-broker",
    "zookeeper",
    "flume-shipper",
    "doris-be",
    "doris-fe",
    "api-app",
    "api-db",
    "edge-nginx",
    "grafana",
)

CONTAINER_RANGE = 5 * MINUTE
MB_PER_BYTE = 1 / 1024**2


@dataclass(frozen=True)
class Panel:
    """A panel definition: a sample filter and a function from minute summaries to a ``reading`` per series and step ``t``.

    The reading is multiplied by ``factor`` and output in the column named by ``value``. ``shown_label`` is an
    (output column, source label) pair. If ``peak_by_label`` is set, only the maximum reading per label value is kept.
    """

    metrics: Sequence[str]
    reading: Callable[[DataFrame], DataFrame]
    value: str
    factor: float = 1
    matching: Mapping[str, str] = field(default_factory=dict)
    not_matching: Mapping[str, str] = field(default_factory=dict)
    shown_label: tuple[str, str] | None = None
    peak_by_label: bool = False

    def __call__(
        self,
        samples: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Compute the panel from ``start`` to ``end``, reading only the samples in that range and its lookback."""
        return self.from_summaries(
            summarize_by_minute(samples, [self], start, end)
        ).filter(in_time_range("t", start, end))

    @property
    def line(self) -> str:
        """The name of the column that identifies each plotted line."""
        return self.shown_label[0] if self.peak_by_label else "series"

    def from_summaries(self, summaries: DataFrame) -> DataFrame:
        """Compute the panel from :func:`summarize_by_minute` output for any set of panels that includes it."""
        readings = self.reading(summaries.filter(col("metric").isin(*self.metrics)))
        label_columns = (
            [col("label").alias(self.shown_label[0])] if self.shown_label else []
        )
        steps = scale_series(
            readings.select("series", "t", *label_columns, "reading"),
            "reading",
            self.factor,
            self.value,
        )
        return (
            max_by_labels(steps, self.value, self.line) if self.peak_by_label else steps
        )


def summarize_by_minute(
    samples: DataFrame,
    panels: Collection[Panel],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Aggregate the panels' samples per series and minute. Panels that share a metric must agree on its labels."""

    def select_by_metric(get_column: Callable[[Panel], Column]) -> Column:
        return coalesce(
            *[
                when(col("metric").isin(*panel.metrics), get_column(panel))
                for panel in panels
            ]
        )

    predicates = [
        col("metric").isin(*panel.metrics)
        & labels_match(panel.matching, panel.not_matching)
        for panel in panels
    ]
    filtered = filter_samples_for_steps(
        samples.filter(reduce(or_, predicates)),
        start,
        end,
        max(CONTAINER_RANGE, DEFAULT_LOOKBACK),
    )
    # When series names aren't displayed, label sets that format to the same name can remain separate series.
    series_id = select_by_metric(
        lambda panel: series_key() if panel.peak_by_label else series_name()
    )
    display_label = select_by_metric(
        lambda panel: (
            label_value(panel.shown_label[1]) if panel.shown_label else lit("")
        )
    )
    summarize = (
        summarize_closings
        if all(panel.reading is latest for panel in panels)
        else summarize_slices
    )
    return summarize(to_points(filtered, series_id, label=display_label), MINUTE)


def rate(summaries: DataFrame, range_seconds: int = MINUTE) -> DataFrame:
    """Return a counter's per-second rate over the trailing range as ``reading``."""
    return compute_rate_from_slices(summaries, range_seconds, MINUTE).withColumnRenamed(
        "rate", "reading"
    )


def latest(summaries: DataFrame) -> DataFrame:
    """Return a gauge's latest value at each step as ``reading``."""
    return sample_at_steps(get_last_slice_points(summaries)).withColumnRenamed(
        "sample_value", "reading"
    )


def mean(summaries: DataFrame) -> DataFrame:
    """Return the rate of the ``_sum`` metric divided by the rate of the ``_count`` metric as ``reading``."""
    rates = rate(summaries).withColumn("metric", substring_index("metric", "_", -1))
    return divide_series(rates, "reading", "sum", "count")


def one_of(values: Sequence[str]) -> str:
    """Build a label regex that matches exactly the given values."""
    return "|".join(map(re.escape, values)) if values else "(?!)"


_user_panel = partial(
    Panel, value="latency_ms", not_matching={"user": one_of(ADMIN_USERS)}
)
_job_panel = partial(
    Panel,
    value="records_per_second",
    shown_label=("job_id", "job_id"),
    peak_by_label=True,
)
_container_panel = partial(
    Panel,
    matching={"name": one_of(MONITORED_CONTAINERS)},
    shown_label=("container", "name"),
)
_container_rate = partial(rate, range_seconds=CONTAINER_RANGE)

PANELS = {
    "ingestion_throughput": Panel([LOADED_ROWS], rate, "rows_per_second"),
    "read_throughput": Panel([SCANNED_ROWS], rate, "rows_per_second"),
    "mean_query_latency": _user_panel(
        [f"{QUERY_LATENCY}_sum", f"{QUERY_LATENCY}_count"], mean
    ),
    "reported_query_latency": _user_panel([QUERY_LATENCY], latest),
    # The broker-wide series (topic '') already includes the per-topic series, so they aren't summed.
    "broker_throughput": Panel(
        [BROKER_MESSAGES], rate, "messages_per_second", shown_label=("topic", "topic")
    ),
    "job_throughput": _job_panel([OPERATOR_RECORDS], rate),
    "reported_job_throughput": _job_panel([OPERATOR_RECORD_RATE], latest),
    # 100% equals one fully utilized core.
    "container_cpu_percent": _container_panel(
        [CONTAINER_CPU], _container_rate, "cpu_percent", 100
    ),
    # Freed memory is treated as a counter reset, so this measures churn rather than usage.
    "container_memory_rate": _container_panel(
        [CONTAINER_MEMORY], _container_rate, "mb_per_second", MB_PER_BYTE
    ),
    "container_memory_mb": _container_panel(
        [CONTAINER_MEMORY], latest, "memory_mb", MB_PER_BYTE
    ),
}


def compute_stage_throughput(samples: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the broker's input rate, the store's reported load rate and the rate of rows actually stored.

    Diverging rates indicate a backlog or data loss between those stages.
    """
    stage_samples = select_series(samples, LOADED_ROWS, BROKER_MESSAGES).filter(
        (col("metric") == LOADED_ROWS) | (label_value("topic") == "")
    )
    reported_rates = checkpoint(
        compute_counter_rate(to_points(stage_samples, series_key()))
        .groupBy("t")
        .agg(
            expr(
                f"sum(rate) FILTER (WHERE metric = '{BROKER_MESSAGES}') AS broker_rate"
            ),
            expr(f"sum(rate) FILTER (WHERE metric = '{LOADED_ROWS}') AS load_rate"),
        )
    )
    logs_in_range = logs.filter(
        within_time_range("ingestion_time", reported_rates, "t", lead_seconds=MINUTE)
    )
    stored_counts = logs_in_range.groupBy(
        ceil_to_interval("ingestion_time", MINUTE).alias("t")
    ).count()
    return reported_rates.join(stored_counts, "t", "left").selectExpr(
        "t", "broker_rate", "load_rate", f"coalesce(count, 0) / {MINUTE} AS stored_rate"
    )
