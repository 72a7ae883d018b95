"""Metric sample ingestion and computations across all time series."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.labels import series_name
from logweir.jobs import beans
from logweir.operators.metrics import levels, rates, relabel, scrapes, series
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.results import ResultFolder
from logweir.sources.tables import read_table, stream_table, table_path
from logweir.streaming import metrics as live
from logweir.streaming.batches import tee

_SERIES = """coalesce(array_to_string(
    [e.key || '=' || e.value FOR e IN list_sort(map_entries(labels)) IF e.value != ''], ','), '')"""
_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_COUNTERS = "regexp_matches(metric, '_(total|sum|count|rows|numRecordsIn)$')"

# SQL templates for the finite, deduplicated points that match {condition}, and the queries built on them.
POINTS_TEMPLATE = f"""
    SELECT metric, {_SERIES} AS series, ts, max(sample_value) AS sample_value, any_value(labels) AS labels
    FROM metric_samples WHERE isfinite(sample_value) AND ({{condition}}) GROUP BY ALL"""
_WINDOWED = f"""
    SELECT *, to_timestamp(step) AS t, (step * 1000000 - epoch_us(ts))::DECIMAL(18, 0) AS age
    FROM ({POINTS_TEMPLATE}),
        unnest(range(floor(epoch(ts) / {{step}})::BIGINT * {{step}}, epoch(ts)::BIGINT + {{range}} + 1, {{step}}))
            AS steps(step)
    WHERE age >= 0 AND age < {{range}} * 1000000"""
LATEST_VALUES_TEMPLATE = f"""
    SELECT metric, series, t, arg_max(sample_value, ts) AS sample_value, max(ts) AS sampled_at,
        any_value(labels) AS labels
    FROM ({_WINDOWED}) GROUP BY ALL"""
RATES_TEMPLATE = f"""
    SELECT metric, series, t, labels,
        if(head * (n - 1) >= 1.1 * span, span / (n - 1) / 2, head) AS before,
        if(tail * (n - 1) >= 1.1 * span, span / (n - 1) / 2, tail) AS after,
        if(increase > 0 AND opening >= 0, least(before, span * opening / increase), before) AS capped,
        increase * (span + capped + after) / span / {{range}} AS rate
    FROM (
        SELECT metric, series, t, any_value(labels) AS labels, count(*) AS n, max(age) - min(age) AS span,
            {{range}} * 1000000 - max(age) AS head, min(age) AS tail, arg_min(sample_value, ts) AS opening,
            sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase
        FROM (
            SELECT *, lag(sample_value) OVER (PARTITION BY metric, series, t ORDER BY ts) AS previous
            FROM ({_WINDOWED}))
        GROUP BY ALL HAVING n > 1)"""

_LABEL = r'([a-zA-Z_:][\w:]*)="((?:[^"\\]|\\.)*)"'
_ANY_LABEL = r'[a-zA-Z_:][\w:]*="(?:[^"\\]|\\.)*"'
_ALL_LABELS = f"(?:{_ANY_LABEL}, *)*(?:{_ANY_LABEL})?"

LOAD_METRIC_SCRAPES_SQL = rf"""
    WITH lines AS (
        SELECT *, unnest(string_split(body, chr(10))) AS line
        FROM (SELECT DISTINCT * FROM scrape_pages WHERE body_format = 'text')),
    parts AS (
        SELECT *, unnest(regexp_extract(line,
            '^([a-zA-Z_:][\w:]*)(?:\{{({_ALL_LABELS})\}})? ({_NUMBER}|NaN|[+-]Inf)(?: (-?\d+))?$',
            ['metric', 'pairs', 'number', 'millis']))
        FROM lines),
    own AS (
        SELECT *, regexp_extract_all(pairs, '{_LABEL}', 1) AS names,
            [array_to_string([replace(replace(p, '\"', '"'), '\n', chr(10)) FOR p IN string_split(text, '\\')], '\')
                FOR text IN regexp_extract_all(pairs, '{_LABEL}', 2)] AS texts
        FROM parts WHERE metric != ''),
    labelled AS (
        SELECT *, map(['job', 'instance'] || [if(n IN ('job', 'instance'), 'exported_' || n, n) FOR n IN names],
            [job, instance] || texts) AS labels
        FROM own WHERE len(names) = list_unique(names))
    SELECT scrape_id, metric, {_SERIES} AS series,
        if(millis = '', scraped_at, epoch_ms(try_cast(millis AS BIGINT))::TIMESTAMPTZ) AS ts,
        ltrim(number, '+')::DOUBLE AS sample_value
    FROM labelled"""


def load_metric_scrapes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse archived scrape pages and write a table of labelled metric samples, each with its ``scrape_id``.

    Samples with an out-of-range explicit timestamp are written to ``untimed_samples`` instead.
    """
    results = ResultFolder(spark, resolve_output_folder(spark, output))
    with results.next_edition() as new_version:
        writers = [
            lambda df: new_version.replace(
                "metric_samples", df.filter("ts IS NOT NULL")
            ),
            lambda df: new_version.replace(
                "untimed_samples", df.filter("ts IS NULL").drop("ts")
            ),
        ]
        tee(
            scrapes.parse_scrape_pages(read_table(spark, sf_dir, "scrape_pages")),
            writers,
        )
    samples = new_version.read("metric_samples")
    return samples.select(
        "scrape_id", "metric", series_name().alias("series"), "ts", "sample_value"
    )


SCRAPE_OUTAGES_SQL = """
    SELECT job, instance, ts AS last_seen, lead(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS recovered_at,
        (epoch_us(coalesce(recovered_at, max(ts) OVER ())) - epoch_us(last_seen)) / 1e6 AS silent_seconds
    FROM (SELECT coalesce(labels['job'], '') job, coalesce(labels['instance'], '') instance, ts FROM metric_samples)
    QUALIFY silent_seconds > 30"""


def scrape_outages(
    spark: SparkSession, sf_dir: str, longer_than_seconds: int = 30
) -> DataFrame:
    """Detect sample gaps exceeding ``longer_than_seconds`` per scrape target, with the recovery time if any."""
    return scrapes.detect_scrape_outages(
        read_table(spark, sf_dir, "metric_samples"), longer_than_seconds
    )


def _bean_samples_sql(job: str, rules: Sequence[relabel.RelabelRule]) -> str:
    def format_rule_row(priority: int, rule: relabel.RelabelRule) -> str:
        templates = re.sub(
            r"\$(\d)",
            r"\\\1",
            f"'{rule.name}', {list(rule.labels)}, {list(rule.labels.values())}",
        )
        return f"({priority}, '^{rule.pattern}$', {templates}, '{rule.metric_type}')"

    return rf"""
        WITH rules(place, pattern, name, label_names, label_texts, metric_type) AS (
            VALUES {", ".join(format_rule_row(priority, rule) for priority, rule in enumerate(rules))}),
        beans AS (
            SELECT scrape_id, job, instance, scraped_at, line_no,
                unnest(regexp_extract(line, '^(.*): ({_NUMBER})$', ['bean', 'number']))
            FROM (SELECT DISTINCT * FROM scrape_pages WHERE job = '{job}' AND body_format = 'beans'),
                unnest(string_split(body, chr(10))) WITH ORDINALITY AS lines(line, line_no))
        SELECT scrape_id, job, instance, replace(lower(regexp_replace(bean, pattern, name)), '-', '_') AS metric,
            map(label_names, [regexp_replace(bean, pattern, text) FOR text IN label_texts]) AS labels,
            metric_type, scraped_at AS ts, number::DOUBLE AS sample_value
        FROM beans JOIN rules ON regexp_matches(bean, pattern)
        QUALIFY place = min(place) OVER (PARTITION BY scrape_id, line_no)"""


_BROKER_BEANS = _bean_samples_sql("kafka", relabel.BROKER_RULES)
_SHIPPER_BEANS = _bean_samples_sql("flume", relabel.SHIPPER_RULES)
_RELABELLED = (
    f"SELECT scrape_id, metric, {_SERIES} AS series, metric_type, ts, sample_value"
)

RELABEL_BROKER_BEANS_SQL = f"{_RELABELLED} FROM ({_BROKER_BEANS})"


def relabel_broker_beans(
    spark: SparkSession,
    sf_dir: str,
    rules: Sequence[relabel.RelabelRule] = relabel.BROKER_RULES,
) -> DataFrame:
    """Convert Kafka broker JMX MBeans to metric samples with names, labels and types."""
    return _load_relabelled_samples(spark, sf_dir, "kafka", rules)


RELABEL_SHIPPER_BEANS_SQL = f"{_RELABELLED} FROM ({_SHIPPER_BEANS})"


def relabel_shipper_beans(
    spark: SparkSession,
    sf_dir: str,
    rules: Sequence[relabel.RelabelRule] = relabel.SHIPPER_RULES,
) -> DataFrame:
    """Convert Flume channel, source, sink and memory MBeans to labelled gauge samples."""
    return _load_relabelled_samples(spark, sf_dir, "flume", rules)


_BEAN_COUNTERS = "regexp_matches(metric, '(?s)_total$|^flume_.*count$')"

BEAN_SCRAPES_TO_RATES_SQL = f"""
    WITH metric_samples AS (
        SELECT metric, map_concat(labels, map(['job', 'instance'], [job, instance])) AS labels, ts, sample_value
        FROM (FROM ({_BROKER_BEANS}) UNION ALL FROM ({_SHIPPER_BEANS})))
    SELECT metric, series, t, rate FROM ({RATES_TEMPLATE.format(condition=_BEAN_COUNTERS, range=60, step=60)})"""


def bean_scrapes_to_rates(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write broker and shipper MBean samples to a table and return their one-minute counter rates.

    ``output`` can then be used as the input data folder for the metric panels.
    """
    folder = resolve_output_folder(spark, output)
    beans.store_bean_samples(
        read_table(spark, sf_dir, "scrape_pages"), table_path(folder, "metric_samples")
    )
    return beans.bean_counter_rates(
        read_table(spark, folder, "metric_samples"), start, end
    )


def _load_relabelled_samples(
    spark: SparkSession, sf_dir: str, job: str, rules: Sequence[relabel.RelabelRule]
) -> DataFrame:
    samples = relabel.relabel_beans(
        relabel.parse_beans(read_table(spark, sf_dir, "scrape_pages"), job), rules
    )
    return samples.select(
        "scrape_id",
        "metric",
        series_name().alias("series"),
        "metric_type",
        "ts",
        "sample_value",
    )


SELECT_SERIES_SQL = f"""
    SELECT metric, {_SERIES} AS series, ts, sample_value
    FROM (SELECT *, coalesce(labels['name'], '') AS name FROM metric_samples)
    WHERE metric = 'container_memory_usage_bytes' AND ts BETWEEN '2025-03-08 23:55:00+00' AND '2025-03-09 00:05:00+00'
        AND (name LIKE 'flink-%' OR name IN ('zookeeper', 'grafana', '')) AND name NOT LIKE '%-app'"""


def select_series(
    spark: SparkSession,
    sf_dir: str,
    metric: str = "container_memory_usage_bytes",
    matching: Mapping[str, str] = MappingProxyType(
        {"name": "(flink-.*|zookeeper|grafana)?"}
    ),
    not_matching: Mapping[str, str] = MappingProxyType({"name": ".*-app"}),
    start: datetime = datetime(2025, 3, 8, 23, 55),
    end: datetime = datetime(2025, 3, 9, 0, 5),
) -> DataFrame:
    """Filter raw samples by metric name, label patterns and time range, without cleaning or deduplicating them."""
    samples = read_table(spark, sf_dir, "metric_samples")
    matched = series.select_series(
        samples,
        metric,
        matching=matching,
        not_matching=not_matching,
        start=start,
        end=end,
    )
    return matched.select("metric", series_name().alias("series"), "ts", "sample_value")


COUNTER_RATES_SQL = f"""
    SELECT metric, series, t, rate FROM ({RATES_TEMPLATE.format(condition=_COUNTERS, range=60, step=5)})"""


def counter_rates(
    spark: SparkSession, sf_dir: str, range_seconds: int = 60, step_seconds: int = 5
) -> DataFrame:
    """Compute rates for all counters, accounting for resets.

    Defaults to a one-minute window and a five-second step, matching the dashboard refresh interval.
    """
    counters = read_table(spark, sf_dir, "metric_samples").filter(rates.is_counter())
    return rates.compute_counter_rate(
        series.to_points(counters), range_seconds, step_seconds
    )


SAMPLE_AT_STEPS_SQL = f"""
    SELECT * EXCLUDE (labels) FROM ({LATEST_VALUES_TEMPLATE.format(condition="true", range=300, step=60)})"""


def sample_at_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each series at one-minute steps, using the latest sample in a five-minute lookback window."""
    return series.sample_at_steps(
        series.to_points(read_table(spark, sf_dir, "metric_samples"))
    )


LATEST_GAUGE_LEVELS_SQL = f"""
    SELECT *, if(last_value >= 80, 'red', 'green') AS absolute_level,
        CASE WHEN min_value = max_value THEN 'green'
            WHEN 100 * (last_value - min_value) / (max_value - min_value) >= 85 THEN 'red'
            WHEN 100 * (last_value - min_value) / (max_value - min_value) >= 70 THEN 'orange'
            ELSE 'green' END AS range_level
    FROM (
        SELECT metric, series, max(ts) AS last_ts, arg_max(sample_value, ts) AS last_value,
            min(sample_value) AS min_value, max(sample_value) AS max_value
        FROM ({POINTS_TEMPLATE.format(condition="true")}) GROUP BY ALL)"""


def latest_gauge_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the latest valid value of each series against the dashboards' absolute and percentage thresholds."""
    points = series.to_points(read_table(spark, sf_dir, "metric_samples"))
    return levels.get_latest_gauge_levels(series.deduplicate_points(points))


STREAM_COUNTER_RATES_SQL = f"""
    SELECT metric, series, t, rate FROM ({RATES_TEMPLATE.format(condition=_COUNTERS, range=60, step=60)})"""


def stream_counter_rates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a table of one-minute rates for all counters as samples arrive."""
    folder = resolve_output_folder(spark, output)
    samples = stream_table(spark, sf_dir, "metric_samples")
    live.start_counter_rates(samples, folder, f"{folder}/progress").awaitTermination()
    return live.read_counter_rates(spark, folder)


STREAM_THRESHOLD_CHANGES_SQL = f"""
    SELECT metric, series, ts, if(sample_value >= 80, 'red', 'green') AS level, sample_value
    FROM ({POINTS_TEMPLATE.format(condition=f"metric IN {live.MONITORED_GAUGES}")})
    QUALIFY level != lag(level, 1, 'green') OVER (PARTITION BY metric, series ORDER BY ts)"""


def stream_threshold_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the red/green threshold transitions of the latency and throughput gauges to a table."""
    folder = resolve_output_folder(spark, output)
    samples = stream_table(spark, sf_dir, "metric_samples")
    live.start_level_changes(samples, folder, f"{folder}/progress").awaitTermination()
    return live.read_level_changes(spark, folder)
