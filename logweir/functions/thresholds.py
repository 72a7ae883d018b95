"""Threshold colours for dashboard gauges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

BASE_LEVEL = "green"

# Inclusive lower bound for each colour, as an absolute value or as a percentage of the gauge's range.
ABSOLUTE_STEPS = {80: "red"}
PERCENTAGE_STEPS = {70: "orange", 85: "red"}


def threshold_level(
    value: Column, steps: Mapping[float, str] = ABSOLUTE_STEPS
) -> Column:
    """Return the colour of the highest threshold reached, or green if the value is null or below all thresholds."""
    level = lit(BASE_LEVEL)
    for threshold, colour in sorted(steps.items()):
        level = when(value >= threshold, colour).otherwise(level)
    return level


def range_level(
    value: Column,
    low: Column,
    high: Column,
    steps: Mapping[float, str] = PERCENTAGE_STEPS,
) -> Column:
    """Return the colour for the value as a percentage of the range ``low`` to ``high``; green if they are equal."""
    return threshold_level(try_divide(100 * (value - low), high - low), steps)
