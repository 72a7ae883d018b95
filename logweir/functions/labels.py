"""Helpers for metric series labels. Missing, null and empty values are all treated as an absent label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from logweir.functions.text import null_to_empty, full_match_pattern


def label_value(name: str) -> Column:
    """Return the label's value, or '' if it is absent."""
    return null_to_empty(col("labels")[name])


def series_name() -> Column:
    """Format the labels as comma-separated ``name=value`` pairs, sorted by name."""
    return expr(
        "array_join(transform(sort_array(map_entries(labels)),"
        " pair -> if(pair.value != '', concat(pair.key, '=', pair.value), NULL)), ',')"
    )


def series_key() -> Column:
    """Serialize the sorted labels as JSON. Unlike in :func:`series_name`, commas in values cannot cause collisions."""
    return expr(
        "to_json(filter(sort_array(map_entries(labels)), pair -> pair.value != ''))"
    )


def labels_match(
    matching: Mapping[str, str], not_matching: Mapping[str, str]
) -> Column:
    """Check that the labels fully match all of their patterns in ``matching`` and none in ``not_matching``."""
    condition = lit(True)
    for name, pattern in matching.items():
        condition &= label_value(name).rlike(full_match_pattern(pattern))
    for name, pattern in not_matching.items():
        condition &= ~label_value(name).rlike(full_match_pattern(pattern))
    return condition
