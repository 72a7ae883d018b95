"""Load scraped broker and shipper JMX beans into a sample table and compute their counter rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.functions.times import MINUTE, in_time_range
from logweir.operators.metrics.rates import compute_counter_rate
from logweir.operators.metrics.relabel import (
    BROKER_RULES,
    SHIPPER_RULES,
    RelabelRule,
    beans_to_samples,
)
from logweir.operators.metrics.series import filter_samples_for_steps, to_points
from logweir.operators.projection import union_by_name
from logweir.sources.appends import append_once
from logweir.sources.ledger import load_once

RULES_BY_JOB = MappingProxyType({"kafka": BROKER_RULES, "flume": SHIPPER_RULES})

_SCRAPE_COLUMNS = ["scrape_id", "job", "instance", "scraped_at"]


def store_bean_samples(
    pages: DataFrame,
    table: str,
    rules: Mapping[str, Sequence[RelabelRule]] = RULES_BY_JOB,
) -> None:
    """Append samples from each job's scraped bean pages to a plain sample table, skipping pages already loaded."""
    beans = pages.filter((col("body_format") == "beans") & col("job").isin(*rules))

    def write_batch(new_keys: DataFrame, load_id: str) -> None:
        new_beans = beans.join(new_keys, _SCRAPE_COLUMNS, "left_semi")
        samples = union_by_name(
            beans_to_samples(new_beans, job, job_rules)
            for job, job_rules in rules.items()
        )
        append_once(samples.sortWithinPartitions("metric", "ts"), table, load_id)

    load_once(beans.select(_SCRAPE_COLUMNS), f"{table}/_scrapes/pages", write_batch)


def bean_counter_rates(
    samples: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute one-minute counter rates. Shipper counters are undeclared, so they are matched by a ``count`` suffix."""
    counters = samples.filter(
        "endswith(metric, '_total') OR startswith(metric, 'flume_') AND endswith(metric, 'count')"
    )
    rates = compute_counter_rate(
        to_points(filter_samples_for_steps(counters, start, end, MINUTE))
    )
    return rates.filter(in_time_range("t", start, end))
