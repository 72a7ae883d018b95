"""Convert JMX MBeans to named, labelled metric samples using ordered relabel rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    struct,
    when,
)

from logweir.functions.text import SCIENTIFIC_PATTERN, full_match_pattern
from logweir.operators.metrics.scrapes import explode_page_lines, with_target_labels
from logweir.operators.projection import with_column_evaluated_once


@dataclass(frozen=True)
class RelabelRule:
    """Maps beans that fully match ``pattern`` to a metric; ``$n`` in a template refers to the n-th capture group.

    The sample takes the bean's value unless the rule has a ``value`` template.
    """

    pattern: str
    name: str
    labels: Mapping[str, str] = field(default_factory=dict)
    metric_type: str = "GAUGE"
    value: str | None = None

    def matches(self, bean: Column) -> Column:
        """Return a predicate that is true when the rule matches ``bean``."""
        return bean.rlike(full_match_pattern(self.pattern))

    def sample(self, bean: Column, bean_value: Column) -> Column:
        """Build the sample struct (name, labels, metric type and value) for a matching bean."""

        def render_template(template: str) -> Column:
            return regexp_replace(bean, full_match_pattern(self.pattern), template)

        labels = [
            part
            for name, template in self.labels.items()
            for part in (lit(name.lower()), render_template(template))
        ]
        return struct(
            render_template(self.name).alias("name"),
            create_map(*labels).cast("MAP<STRING, STRING>").alias("labels"),
            lit(self.metric_type).alias("metric_type"),
            (bean_value if self.value is None else render_template(self.value)).alias(
                "value"
            ),
        )


# Relabel rules for the Kafka broker's beans. The last rule is a catch-all and must stay last.
BROKER_RULES = (
    RelabelRule(
        r"kafka\.server<type=BrokerTopicMetrics, name=(.+)PerSec, topic=(.+)><>Count",
        "kafka_server_brokertopicmetrics_$1_total",
        {"topic": "$2"},
        metric_type="COUNTER",
    ),
    RelabelRule(
        r"kafka\.server<type=BrokerTopicMetrics, name=(.+)PerSec><>Count",
        "kafka_server_brokertopicmetrics_$1_total",
        metric_type="COUNTER",
    ),
    RelabelRule(
        r"kafka\.consumer<type=consumer-fetch-manager-metrics, client-id=(.+)><>(.+)",
        "kafka_consumer_fetch_manager_$2",
        {"client_id": "$1"},
    ),
    RelabelRule(
        r"kafka\.producer<type=producer-metrics, client-id=(.+)><>(.+)",
        "kafka_producer_$2",
        {"client_id": "$1"},
    ),
    RelabelRule(
        r"kafka\.network<type=RequestMetrics, name=(.+), request=(.+)><>(.+)",
        "kafka_network_requestmetrics_$1_$3",
        {"request": "$2"},
    ),
    RelabelRule(
        r"kafka\.log<type=LogSize, name=Size, topic=(.+), partition=(.+)><>Value",
        "kafka_log_size_bytes",
        {"topic": "$1", "partition": "$2"},
    ),
    RelabelRule(
        r"kafka\.server<type=ReplicaManager, name=(.+)><>Value",
        "kafka_server_replicamanager_$1",
    ),
    RelabelRule(
        r"kafka\.controller<type=KafkaController, name=(.+)><>Value",
        "kafka_controller_$1",
    ),
    RelabelRule(
        r"java\.lang<type=Memory><(.+)>(.+)", "kafka_jvm_memory_$2", {"area": "$1"}
    ),
    RelabelRule(
        r"java\.lang<type=GarbageCollector, name=(.+)><>(.+)",
        "kafka_jvm_gc_$2",
        {"gc_name": "$1"},
    ),
    RelabelRule(r"kafka\.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2"),
)

# Relabel rules for the Flume log shipper's beans.
SHIPPER_RULES = (
    RelabelRule(
        r"org\.apache\.flume\.channel<type=(.+), name=(.+)><>(.+)",
        "flume_channel_$3",
        {"type": "$1", "name": "$2"},
    ),
    RelabelRule(
        r"org\.apache\.flume\.source<type=(.+), name=(.+)><>(.+)",
        "flume_source_$3",
        {"type": "$1", "name": "$2"},
    ),
    RelabelRule(
        r"org\.apache\.flume\.sink<type=(.+), name=(.+)><>(.+)",
        "flume_sink_$3",
        {"type": "$1", "name": "$2"},
    ),
    RelabelRule(r"java\.lang<type=Memory><HeapMemoryUsage>(.+)", "jvm_memory_heap_$1"),
    RelabelRule(
        r"java\.lang<type=GarbageCollector, name=(.+)><>(.+)",
        "jvm_gc_$2",
        {"name": "$1"},
    ),
)


def parse_beans(pages: DataFrame, job: str) -> DataFrame:
    """Parse one job's pages into ``bean`` and ``number`` columns, skipping lines without a numeric value."""
    return (
        explode_page_lines(pages.filter(col("job") == job), "beans")
        .filter(col("line").rlike(rf": {SCIENTIFIC_PATTERN}\z"))
        .selectExpr("*", "substring_index(line, ': ', -1) AS number")
        .selectExpr("*", "left(line, length(line) - length(number) - 2) AS bean")
        .selectExpr(
            "scrape_id", "job", "instance", "scraped_at AS ts", "bean", "number"
        )
    )


def beans_to_samples(
    pages: DataFrame, job: str, rules: Sequence[RelabelRule]
) -> DataFrame:
    """Convert one job's beans to sample table rows, with both rule labels and scrape target labels."""
    samples = with_target_labels(relabel_beans(parse_beans(pages, job), rules))
    return samples.select("metric", "labels", "ts", "sample_value")


def relabel_beans(beans: DataFrame, rules: Sequence[RelabelRule]) -> DataFrame:
    """Apply the first matching rule to each bean; unmatched beans are dropped."""
    if not rules:
        raise ValueError("At least one rule is needed.")
    bean, matched_index = col("bean"), col("rule")
    first_match = coalesce(
        *[when(rule.matches(bean), index) for index, rule in enumerate(rules)]
    )
    sample_exprs = [
        when(matched_index == index, rule.sample(bean, col("number")))
        for index, rule in enumerate(rules)
    ]
    matched = with_column_evaluated_once(beans, "rule", first_match).filter(
        matched_index.isNotNull()
    )
    return with_column_evaluated_once(
        matched, "sample", coalesce(*sample_exprs)
    ).selectExpr(
        "* EXCEPT (bean, number, rule, sample)",
        "replace(lower(sample.name), '-', '_') AS metric",
        "sample.labels",
        "sample.metric_type",
        "try_cast(sample.value AS DOUBLE) AS sample_value",
    )
