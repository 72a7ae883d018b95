"""Skew-resistant window operators that avoid sorting all rows of a key in one task.

A window partitioned by key alone sends all rows of a hot key to one task. These operators also
partition by a ``bucket``: any expression that is non-decreasing in the sort order, such as a timestamp
truncated to the hour or a bucket from :func:`build_range_bucketer`. Each bucket is aggregated to one row,
and a second window over those rows computes the carry-over from preceding buckets. Keys must not be
null. The input is read twice, so checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from logweir.operators.joins import hint_shuffle_join

Bucketing = Callable[[Column], Column]

_SAMPLES_PER_BUCKET = 20


def build_range_bucketer(rows: DataFrame, column: str) -> Bucketing:
    """Build a function that maps a string or integer ``column`` to range buckets with roughly equal row counts.

    There is one bucket per shuffle partition. Bounds are estimated from about twenty sampled values per bucket,
    regardless of table size; they affect only load balance, never results.
    """
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(1, rows.count()))
    sampled = sorted(
        value for (value,) in rows.select(column).sample(fraction, seed=1).collect()
    )
    bounds = [
        sampled[len(sampled) * index // num_buckets]
        for index in range(1, num_buckets)
        if sampled
    ]
    return lambda value: search_sorted(
        value, bounds, rows.schema[column].dataType.simpleString()
    )


def array_literal(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array literal that remains a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def search_sorted(
    value: Column, bounds: Sequence, element_type: str = "bigint"
) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    strides = lit([2**bit for bit in reversed(range(max(1, len(bounds).bit_length())))])

    def bisect(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), bisect)


def with_previous(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add a column for each entry in ``values``, holding its previous non-null value for the same key."""
    return _with_nearest_non_null(rows, values, keys, order, bucket, backward=False)


def with_next(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add a column for each entry in ``values``, holding its next non-null value for the same key."""
    return _with_nearest_non_null(rows, values, keys, order, bucket, backward=True)


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add column ``name`` with the running total of ``value`` per key, excluding the current row and starting at 0."""
    bucketed = rows.withColumn("_bucket", bucket)
    carry_over = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(value).alias(name))
        .withColumn(name, F.sum(name).over(_preceding_rows_window(keys, ["_bucket"])))
    )
    sum_in_bucket = F.sum(value).over(_preceding_rows_window([*keys, "_bucket"], order))
    joined = bucketed.join(hint_shuffle_join(carry_over), [*keys, "_bucket"])
    return joined.withColumn(name, zeroifnull(name) + zeroifnull(sum_in_bucket)).drop(
        "_bucket"
    )


def _with_nearest_non_null(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    backward: bool,
) -> DataFrame:
    direction, last_by = (desc, min_by) if backward else (asc, max_by)
    preceding_buckets = _preceding_rows_window(keys, [direction("_bucket")])
    preceding_rows = _preceding_rows_window(
        [*keys, "_bucket"], [direction(column) for column in order]
    )
    sort_key = struct(*order)
    bucketed = rows.withColumn("_bucket", bucket)
    carry_over = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(
            *[
                last_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(preceding_buckets)
                for name in values
            }
        )
    )
    nearest = {
        name: coalesce(last(value, ignorenulls=True).over(preceding_rows), name)
        for name, value in values.items()
    }
    return (
        bucketed.join(hint_shuffle_join(carry_over), [*keys, "_bucket"])
        .withColumns(nearest)
        .drop("_bucket")
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
