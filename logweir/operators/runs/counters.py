"""Average rates per run, computed from the cumulative counters that the collectors sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from logweir.functions.text import parse_transferred_bytes
from logweir.functions.times import HOUR, epoch_to_time, period_start
from logweir.operators.ordered import with_previous
from logweir.workspace import checkpoint

# Maps each I/O counter to its source column, formatted as "a / b", and its 1-based position in that pair.
IO_COUNTERS = {
    "network_in": ("net_io", 1),
    "network_out": ("net_io", 2),
    "disk_read": ("block_io", 1),
    "disk_write": ("block_io", 2),
}
CACHE_COUNTERS = (
    "total_commands_processed",
    "evicted_keys",
    "expired_keys",
    "rejected_connections",
)


def compute_counter_increase(
    samples: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute each counter's ``increase``, elapsed ``seconds``, ``per_second`` rate and number of ``resets``.

    Duplicate timestamps keep the maximum value, and a decrease is treated as a counter reset to zero.
    Counters with fewer than two distinct timestamps are omitted.
    """
    points = (
        samples.dropna(subset=[*keys, "ts", value])
        .groupBy(*keys, "ts")
        .agg(F.max(value).alias("total"))
    )
    return (
        with_previous(
            checkpoint(points),
            {"before": struct("ts", "total")},
            keys,
            ["ts"],
            period_start("ts", HOUR),
        )
        .filter("before IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr(
                "sum(double(if(total < before.total, total, try_subtract(total, before.total)))) AS increase"
            ),
            expr("unix_seconds(max(ts)) - unix_seconds(min(before.ts)) AS seconds"),
            expr("count_if(total < before.total) AS resets"),
        )
        .selectExpr("*", "increase / seconds AS per_second")
    )


def compute_container_io_rates(stats: DataFrame) -> DataFrame:
    """Compute network and disk throughput in bytes per second, per run, container and ``counter``."""
    byte_cols = [
        parse_transferred_bytes(column, index).alias(name)
        for name, (column, index) in IO_COUNTERS.items()
    ]
    samples = stats.select(
        "run", "container", epoch_to_time(col("epoch_s")).alias("ts"), *byte_cols
    ).unpivot(["run", "container", "ts"], list(IO_COUNTERS), "counter", "bytes")
    return compute_counter_increase(samples, ["run", "container", "counter"], "bytes")


def compute_topic_production_rates(topic_metrics: DataFrame) -> DataFrame:
    """Compute messages produced per second from end offsets, per run, topic and partition."""
    return compute_counter_increase(
        topic_metrics, ["run", "topic", "topic_partition"], "offsets"
    )


def compute_cache_activity_rates(status: DataFrame) -> DataFrame:
    """Compute commands, evictions, expirations and rejected connections per second, per run and ``counter``."""
    samples = status.unpivot(["run", "ts"], list(CACHE_COUNTERS), "counter", "reading")
    return compute_counter_increase(samples, ["run", "counter"], "reading")
