"""Parse archived scrape pages in the text exposition format into samples, and detect scrape outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_replace,
    split,
    unix_micros,
    when,
)

from logweir.functions.labels import label_value
from logweir.functions.text import SCIENTIFIC_PATTERN, full_match_pattern
from logweir.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    epoch_millis_to_time,
    period_start,
)
from logweir.operators.ordered import with_next
from logweir.operators.projection import with_column_evaluated_once
from logweir.workspace import checkpoint

# A sample line: name, optional {label="text",...}, value, optional epoch milliseconds.
# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_NAME_PATTERN = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
_LABEL_VALUE_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LABEL_SET_PATTERN = rf'(?:{_NAME_PATTERN}="{_LABEL_VALUE_PATTERN}"(?:, *+|(?=[}}])))*+'
_SAMPLE_PATTERN = full_match_pattern(
    rf"({_NAME_PATTERN})(?:[{{]({_LABEL_SET_PATTERN})[}}])? ({SCIENTIFIC_PATTERN}|NaN|[+-]Inf)(?: (-?\d+))?"
)
_LABEL_PATTERN = rf'(?s)({_NAME_PATTERN})="({_LABEL_VALUE_PATTERN})"'

# Labels attached by the scrape itself. Exported labels with conflicting names are kept under a prefix.
TARGET_LABELS = ("job", "instance")
_EXPORTED_LABEL_PREFIX = "exported_"


def explode_page_lines(pages: DataFrame, body_format: str) -> DataFrame:
    """Deduplicate pages of the given format and explode them into one row per ``line``. Only duplicates are regrouped."""
    pages = pages.filter(col("body_format") == body_format)
    duplicate_ids = checkpoint(
        pages.groupBy("scrape_id").count().filter("count > 1").select("scrape_id")
    )
    deduplicated = pages.join(duplicate_ids, "scrape_id", "left_semi").dropDuplicates(
        ["scrape_id"]
    )
    unique_pages = pages.join(duplicate_ids, "scrape_id", "left_anti").unionByName(
        deduplicated
    )
    return unique_pages.select(
        "scrape_id",
        "job",
        "instance",
        "scraped_at",
        explode(split("body", "\n")).alias("line"),
    )


def parse_scrape_pages(pages: DataFrame) -> DataFrame:
    """Parse each valid line into a sample with its ``scrape_id``. Comments and malformed lines are skipped.

    A sample whose explicit timestamp is out of range gets a null ``ts``.
    """
    line = col("line")
    parts = split(regexp_replace(line, _SAMPLE_PATTERN, "$1\n$2\n$3\n$4"), "\n")
    lines = with_column_evaluated_once(
        explode_page_lines(pages, "text").filter(line.rlike(_SAMPLE_PATTERN)),
        "parts",
        parts,
    )
    lines = with_column_evaluated_once(
        lines, "own", expr(f"regexp_extract_all(parts[1], r'{_LABEL_PATTERN}', 1)")
    )
    lines = with_column_evaluated_once(lines, "names", expr(_label_names_sql("own")))
    label_values = f"transform(regexp_extract_all(parts[1], r'{_LABEL_PATTERN}', 2), text -> {_unescaped_sql('text')})"
    epoch_millis = expr("parts[3]")
    ts = when(epoch_millis == "", col("scraped_at")).otherwise(
        epoch_millis_to_time(epoch_millis.try_cast("bigint"))
    )
    return lines.filter("size(array_distinct(names)) = size(names)").select(
        expr("parts[0] AS metric"),
        expr(
            f"map_from_arrays(names, concat(array({', '.join(TARGET_LABELS)}), {label_values})) AS labels"
        ),
        ts.alias("ts"),
        expr("try_cast(parts[2] AS DOUBLE) AS sample_value"),
        "scrape_id",
    )


def with_target_labels(samples: DataFrame) -> DataFrame:
    """Merge the ``job`` and ``instance`` columns into each sample's ``labels`` map."""
    label_values = f"concat(array({', '.join(TARGET_LABELS)}), map_values(labels))"
    return samples.withColumn(
        "labels",
        expr(
            f"map_from_arrays({_label_names_sql('map_keys(labels)')}, {label_values})"
        ),
    )


def detect_scrape_outages(samples: DataFrame, threshold_seconds: int = 30) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each scrape target's samples, with their time to recovery.

    An ongoing outage is measured up to the table's latest sample and has a null ``recovered_at``.
    Samples are grouped into time buckets of the threshold's length. No outage fits inside one bucket, so only
    each bucket's first and last timestamps are shuffled.
    """
    target_columns = [label_value(name).alias(name) for name in TARGET_LABELS]
    bucket = period_start("ts", threshold_seconds)
    bucket_bounds = checkpoint(
        samples.groupBy(*target_columns, bucket.alias("slot")).agg(
            F.min("ts").alias("opening"), F.max("ts").alias("last_seen")
        )
    )
    latest_micros = bucket_bounds.agg(F.max(unix_micros("last_seen"))).first()[0]
    gap_micros = coalesce(
        unix_micros("recovered_at"), lit(latest_micros)
    ) - unix_micros("last_seen")
    return (
        with_next(
            bucket_bounds,
            {"recovered_at": col("opening")},
            TARGET_LABELS,
            ["slot"],
            period_start("slot", DAY),
        )
        .select(
            *TARGET_LABELS,
            "last_seen",
            "recovered_at",
            (gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
        )
        .filter(col("silent_seconds") > threshold_seconds)
    )


def _label_names_sql(exported_names: str) -> str:
    prefixed = f"concat('{_EXPORTED_LABEL_PREFIX}', name)"
    renamed = f"if(array_contains({exported_names}, {prefixed}), concat('{_EXPORTED_LABEL_PREFIX}', {prefixed}), {prefixed})"
    return f"concat(array{TARGET_LABELS}, transform({exported_names}, name -> if(name IN {TARGET_LABELS}, {renamed}, name)))"


def _unescaped_sql(text: str) -> str:
    # Split on escaped backslashes first so that a following n or quote isn't parsed as an escape sequence.
    segments = rf"""transform(split({text}, r'\\\\'), piece -> replace(replace(piece, r'\"', '"'), r'\n', '\n'))"""
    return rf"if(contains({text}, '\\'), array_join({segments}, '\\'), {text})"
