"""Per-minute traffic rollups: overall, per URL path and per client IP.

Rollups store mergeable aggregates (count, sum, minimum, maximum), so late-arriving rows can be merged
without reprocessing history. Means are derived from these aggregates in a final step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from logweir.functions.times import MINUTE, period_start

# Buckets for slow responses, with bounds in seconds.
SLOW_RESPONSE_BUCKETS = {
    "band_1_5s": "response_time >= 1 AND response_time < 5",
    "band_5_10s": "response_time BETWEEN 5 AND 10",
    "band_10s_plus": "response_time > 10",
}


@dataclass(frozen=True)
class Rollup:
    """A per-minute rollup, optionally grouped by the log column ``source``, aliased as ``dimension``."""

    scope: str
    source: str | None = None
    dimension: str | None = None
    bands: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return ["minute_start", self.dimension] if self.dimension else ["minute_start"]

    def totals(self, logs: DataFrame, *batch_keys: Column) -> DataFrame:
        """Compute mergeable aggregates for one batch of logs, or per ``batch_keys``. Empty minutes are omitted."""
        dimensions = [col(self.source).alias(self.dimension)] if self.dimension else []
        return logs.groupBy(
            period_start("log_time", MINUTE).alias("minute_start"),
            *dimensions,
            *batch_keys,
        ).agg(
            expr("count(*) AS request_count"),
            expr("sum(response_time) AS total_response_time"),
            expr("min(response_time) AS min_response_time"),
            expr("max(response_time) AS max_response_time"),
            expr("1L AS loads"),
            *[
                expr(f"count_if({SLOW_RESPONSE_BUCKETS[bucket]}) AS {bucket}")
                for bucket in self.bands
            ],
        )

    def present(self, totals: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the dashboard columns, replacing total response time with the mean."""
        return totals.selectExpr(
            *self.keys,
            "request_count",
            "total_response_time / request_count AS avg_response_time",
            "min_response_time",
            "max_response_time",
            *self.bands,
            *extra_exprs,
        )

    def stats(self, logs: DataFrame) -> DataFrame:
        """Compute the final rollup directly from log rows."""
        return self.present(self.totals(logs))


OVERALL = Rollup("all", bands=tuple(SLOW_RESPONSE_BUCKETS))
PER_ENDPOINT = Rollup("interface", source="url", dimension="interface")
PER_CLIENT = Rollup("ip", source="ip", dimension="ip_address")
ROLLUPS = (OVERALL, PER_ENDPOINT, PER_CLIENT)
