"""Narrow DataFrame transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which repeats a regex match
    or JSON parse for every reference. Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )
