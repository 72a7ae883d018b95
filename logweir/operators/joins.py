"""Join helpers that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys on the left across multiple tasks.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is shared
    with another operator, such as an upstream or downstream aggregation on the same key. Adding the
    key's hash to the join condition gives the join its own partitioning. Spark still broadcasts a side
    whose measured size is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how
    )
    return joined.drop("_key_hash")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df`` so neither side of its next join is broadcast through the driver.

    Spark chooses a broadcast from the compressed size of the source files and ignores ``explode``.
    A side that grows with the input can therefore be hundreds of times larger than Spark's estimate.
    """
    return df.hint("merge")


def within_time_range(
    column: str, other: DataFrame, time_col: str, lead_seconds: int = 0
) -> Column:
    """Test whether ``column`` is in the ``time_col`` range of ``other``, using literal bounds to allow pushdown."""
    start, end = other.agg(
        F.min(unix_micros(time_col)) - lead_seconds * 10**6,
        F.max(unix_micros(time_col)),
    ).first()
    return col(column).between(
        *(timestamp_micros(lit(micros).cast("bigint")) for micros in (start, end))
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join points to intervals with the same key where ``start <= at < end``. All three columns must be bigints.

    Joining on the key alone would compare every point of a hot key with all of its intervals. Instead,
    each interval is assigned the smallest available bin size that is at least its width, so it overlaps
    at most two bins. Each point probes only its own bin at each bin size used by its key.
    """
    width = f"greatest(double({end}) - double({start}), 1)"
    sized_intervals = intervals.withColumn(
        "_grid", expr(f"int(least(ceil(log2({width}) / 4) * 4, 63))")
    )
    bin_ids = f"sequence(shiftright({start}, _grid), shiftright({end}, _grid))"
    binned_intervals = sized_intervals.withColumn("_cell", explode(expr(bin_ids)))
    probes = skew_join(
        points, hint_shuffle_join(sized_intervals.select(*on, "_grid").distinct()), on
    )
    probes = probes.withColumn("_cell", expr(f"shiftright({at}, _grid)"))
    candidates = skew_join(
        probes, hint_shuffle_join(binned_intervals), [*on, "_grid", "_cell"]
    )
    return candidates.filter(f"{start} <= {at} AND {at} < {end}").drop("_grid", "_cell")


def split_into_dyadic_intervals(start: str, end: str) -> Column:
    """Split the bigint range ``[start, end)`` into an array of fewer than 128 intervals with the same field names.

    Each interval has a power-of-two length and starts at a multiple of that length, so at most 64 distinct intervals
    contain any point. Aggregating overlapping ranges by interval thus bounds the fan-out of :func:`range_join`.
    """
    start_floor = f"shiftright({start}, level)"
    lower = f"({start_floor} + int(shiftleft({start_floor}, level) < {start}))"
    upper = f"shiftright({end}, level)"
    intervals = ", ".join(
        f"if({lower} < {upper} AND {bound} & 1 = 1,"
        f" struct(shiftleft({bin_id}, level) AS {start}, shiftleft({bin_id} + 1, level) AS {end}), NULL)"
        for bound, bin_id in ((lower, lower), (upper, f"{upper} - 1"))
    )
    return expr(
        f"array_compact(flatten(transform(sequence(0, 63), level -> array({intervals}))))"
    )
