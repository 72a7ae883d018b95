"""Size-balanced sharding with histogram sort (Kalé and Krishnan, ICPP 1993), in native Spark SQL.

Documents are sorted by a hash key, which randomises their order for training. Each iteration computes exact cumulative
byte and row counts at a set of probe keys, and refines the probes only where a splitter is still outside its tolerance.
The documents are then shuffled once. Additional splitters divide each shard into partitions, so no task has to sort a
whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from logweir.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, unpack_documents
from logweir.operators.ordered import search_sorted, array_literal
from logweir.workspace import interim_tables

# The sort key has a text hash in its high bits and an id hash in its low bits, so duplicates are adjacent but distinct.
_TEXT_BITS, _ID_BITS = 40, 22
# Each iteration splits an unresolved interval into up to 2 ** _PROBE_BITS subintervals.
_PROBE_BITS = 6
# Partitions only balance the load, so their splitters may deviate by this fraction of a partition.
_PART_TOLERANCE = 0.25


class _Probe(NamedTuple):
    """A sort key with the cumulative byte and row counts below it."""

    key: int
    size: int
    rows: int


class _Interval(NamedTuple):
    """A histogram bucket between two probes, with the minimum and maximum key of its documents."""

    low: _Probe
    high: _Probe
    first_key: int
    last_key: int

    @property
    def is_one_text(self) -> bool:
        return self.first_key >> _ID_BITS == self.last_key >> _ID_BITS

    def finer_keys(self) -> list[int]:
        """Return probe keys that bound and subdivide the interval, splitting duplicate texts only as a last resort."""
        shift = max(
            (self.first_key ^ self.last_key).bit_length() - _PROBE_BITS,
            0 if self.is_one_text else _ID_BITS,
        )
        inner_prefixes = range(
            (self.first_key >> shift) + 1, (self.last_key >> shift) + 1
        )
        return [
            self.low.key,
            *(prefix << shift for prefix in inner_prefixes),
            self.high.key,
        ]


class _Target(NamedTuple):
    """The ideal position of a splitter: a probe's ``measure`` should be within ``slack`` of ``amount``."""

    measure: str
    amount: float
    slack: float

    def miss(self, probe: _Probe) -> float:
        return abs(getattr(probe, self.measure) - self.amount)


def document_size() -> Column:
    """Return the text's length in UTF-8 bytes, plus one for its separator. A null or empty text has size 1."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, num_shards: int, *columns: Column | str, tolerance: float = 0.001
) -> DataFrame:
    """Select ``columns`` (default: all) and add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within it.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the shard size in bytes, or by half
    the largest document. Identical texts get adjacent slots and are split across shards only when that bound requires
    it. Rows with the same id and text always stay in one shard and count as one large document. Some shards are empty
    if there are too few documents. The result is independent of input order and partitioning. A null text has size 1,
    ids may be null, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    sort_key = shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )
    with interim_tables(spark) as interim:
        sizes_df = interim(
            docs.select(sort_key.alias("key"), document_size().alias("size"))
        )
        shard_starts, partition_starts = _find_splitters(
            sizes_df,
            num_shards,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            tolerance,
        )

    shard_by_partition = [
        bisect_right(shard_starts, start) - 1 for start in partition_starts
    ]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(partition_starts, shard_by_partition)
    ]
    partitioned_df = (
        select_with_doc_key(
            docs, sort_key.alias("key"), struct(*columns or ["*"]).alias("doc")
        )
        .withColumn(
            "part",
            search_sorted(col("key"), [start.key for start in partition_starts[1:]]),
        )
        .repartitionById(len(partition_starts), "part")
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy("key", *DOC_KEY_COLUMNS))
        - 1
    )
    return unpack_documents(
        partitioned_df,
        shard=get(array_literal(shard_by_partition, "int"), "part"),
        slot=get(array_literal(slot_offsets), "part") + index_in_partition,
    )


def write_shards(
    docs: DataFrame, num_shards: int, path: str, tolerance: float = 0.001
) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by shard, each file sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, tolerance=tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    sizes_df: DataFrame, num_shards: int, num_tasks: int, tolerance: float
) -> tuple[list[_Probe], list[_Probe]]:
    """Return the lower bounds of the shards and of the partitions. Partitions are limited by both rows and bytes."""
    start = _Probe(0, 0, 0)
    intervals, max_doc_size = _histogram(sizes_df, [])
    if not intervals:
        return [start], [start]

    def build_targets(
        measure: str, count: int, relative_tolerance: float
    ) -> list[_Target]:
        step = getattr(intervals[-1].high, measure) / count
        return [
            _Target(measure, index * step, relative_tolerance * step)
            for index in range(1, count)
        ]

    shard_targets = build_targets("size", num_shards, tolerance)
    pending = {
        *shard_targets,
        *build_targets("size", num_tasks, _PART_TOLERANCE),
        *build_targets("rows", num_tasks, _PART_TOLERANCE),
    }
    splitters: dict[_Target, _Probe] = {}
    while True:
        intervals_to_refine = set()
        for target in pending:
            enclosing = intervals[
                bisect_right(
                    intervals,
                    target.amount,
                    key=lambda i: getattr(i.low, target.measure),
                )
                - 1
            ]
            nearest = min(enclosing.low, enclosing.high, key=target.miss)
            is_small_group = (
                target.measure == "size"
                and enclosing.high.size - enclosing.low.size <= max_doc_size
            )
            is_indivisible = enclosing.first_key == enclosing.last_key or (
                enclosing.is_one_text and is_small_group
            )
            if is_indivisible or target.miss(nearest) <= target.slack:
                splitters[target] = nearest
            else:
                intervals_to_refine.add(enclosing)
        if not (pending := pending - splitters.keys()):
            return sorted(
                [start, *(splitters[target] for target in shard_targets)]
            ), sorted({start, *splitters.values()})
        intervals, _ = _histogram(
            sizes_df,
            sorted(
                {
                    key
                    for interval in intervals_to_refine
                    for key in interval.finer_keys()
                }
            ),
        )


def _histogram(
    sizes_df: DataFrame, probe_keys: list[int]
) -> tuple[list[_Interval], int]:
    """Return the non-empty intervals between ``probe_keys`` and the maximum document size.

    Collects one row per interval to the driver.
    """
    buckets_df = (
        sizes_df.select("*", search_sorted(col("key"), probe_keys).alias("cell"))
        .groupBy("cell")
        .agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key"), F.max("size"))
    )
    bucket_bounds = list(pairwise([0, *probe_keys, 1 << _TEXT_BITS + _ID_BITS]))
    intervals = []
    high = _Probe(0, 0, 0)
    max_doc_size = 0
    for bucket, size, row_count, first_key, last_key, bucket_max_size in sorted(
        buckets_df.collect()
    ):
        low = high._replace(key=bucket_bounds[bucket][0])
        high = _Probe(bucket_bounds[bucket][1], low.size + size, low.rows + row_count)
        max_doc_size = max(max_doc_size, bucket_max_size)
        intervals.append(_Interval(low, high, first_key, last_key))
    return intervals, max_doc_size
