"""CPU and memory usage per run, by container and by system component."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from logweir.functions.text import parse_memory, parse_percent
from logweir.functions.times import epoch_to_time

ComponentKeywords = Mapping[str, Mapping[str, Sequence[str]]]

# Container name keywords that identify each component, by run type.
COMPONENTS: ComponentKeywords = {
    "baseline": {
        "ingestion": ("flume", "nginx"),
        "messaging": ("kafka",),
        "processing": ("flink",),
        "storage": ("doris", "redis"),
    },
    "candidate": {
        "ingestion": ("filebeat", "nginx"),
        "messaging": ("kafka",),
        "processing": ("flink",),
        "storage": ("clickhouse",),
    },
}


def parse_container_stats(stats: DataFrame) -> DataFrame:
    """Parse the container runtime's formatted stats into numbers. A malformed value nulls only that field."""
    return stats.select(
        "run",
        epoch_to_time(col("epoch_s")).alias("ts"),
        "container",
        parse_percent("cpu_perc").alias("cpu_percent"),
        parse_percent("mem_perc").alias("mem_percent"),
        parse_memory("mem_usage").alias("mem_usage_mb"),
        "pids",
    )


def tag_components(
    samples: DataFrame, components: ComponentKeywords = COMPONENTS
) -> DataFrame:
    """Return one row per sample and matching ``component``, dropping unmatched samples.

    Keywords are matched case-insensitively against the container name.
    """
    run, container = col("run"), col("container")
    tags = [
        when(
            run.startswith(f"{run_type}_")
            & container.rlike(f"(?i){'|'.join(map(re.escape, keywords))}"),
            component,
        )
        for run_type, keywords_by_component in components.items()
        for component, keywords in keywords_by_component.items()
    ]
    return samples.withColumn("component", explode(array(*tags))).filter(
        "component IS NOT NULL"
    )


def compute_component_usage(
    samples: DataFrame, components: ComponentKeywords = COMPONENTS
) -> DataFrame:
    """Compute CPU and memory percent per run and component, averaged over samples, not summed over containers."""
    return (
        tag_components(samples, components)
        .groupBy("run", "component")
        .agg(
            expr("count(*) AS samples"),
            expr("avg(cpu_percent) AS avg_cpu_percent"),
            expr("avg(mem_percent) AS avg_mem_percent"),
        )
    )
