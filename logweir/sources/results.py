"""Result tables with atomic commits and snapshot isolation for concurrent readers.

Plain Parquet has no transactions: an overwrite that fails halfway destroys the table. Jobs therefore
write to new directories and then commit one small index file that lists the directories of each
table. All tables of a job are committed atomically, a failed job changes nothing, and the index
records which batches have been applied.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from logweir.sources.files import Location, escape_glob
from logweir.sources.tables import create_empty_df
from logweir.workspace import run_concurrently


class Batch(NamedTuple):
    """An input batch, identified by its ``source`` and a ``number`` that increases monotonically per source."""

    source: str
    number: int = 0

    @property
    def load_id(self) -> str:
        return f"{self.source}-{self.number}"


class Segment(NamedTuple):
    """A directory of Parquet files that belongs to one partition of a table."""

    partition: str
    folder: str
    size: int


@dataclass(frozen=True)
class MergeSpec:
    """Order-independent aggregation rules that merge existing and new rows into one row per key.

    Each non-key column uses its SQL aggregate in ``special``, defaulting to ``usual``; ``{}`` is a placeholder for
    the column name. ``shown`` is a filter predicate applied on read. The spec is stored with the table, so readers
    need only the table name.
    """

    keys: Sequence[str]
    usual: str = "max({})"
    special: Mapping[str, str] = field(default_factory=dict)
    shown: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.keys]
        aggregates = [
            expr(self.special.get(name, self.usual).format(name)).alias(name)
            for name in value_cols
        ]
        return rows.groupBy(*self.keys).agg(*aggregates).select(*rows.columns)

    def onto(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge a small ``delta_df`` into a large ``base_df``, re-aggregating only the changed keys."""
        changed_keys_df = delta_df.select(
            xxhash64(*self.keys).alias("changed_key")
        ).distinct()
        is_changed = xxhash64(*self.keys) == col("changed_key")
        merged_df = self(
            base_df.join(changed_keys_df, is_changed, "left_semi").unionByName(delta_df)
        )
        return base_df.join(changed_keys_df, is_changed, "left_anti").unionByName(
            merged_df
        )


@dataclass(frozen=True)
class MergedTable:
    """A table that is updated incrementally by merging new rows into it.

    ``partition`` derives the partition value from a row's key. New rows are compacted with the existing
    segments of their partition unless those are over ``rewrite_ratio`` times larger. In that case they stay
    in a delta segment and are merged on read, so that one late row never forces a full partition rewrite.
    """

    name: str
    combine: MergeSpec
    partition: Callable[[], Column] | None = None
    rewrite_ratio: float = 16

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values for the keys in ``rows``."""
        return {
            name
            for (name,) in rows.select(self.partition().cast("string"))
            .distinct()
            .collect()
        }


class Edition:
    """A consistent view of all tables in a :class:`ResultFolder`."""

    def __init__(self, root: Location, index: dict):
        self._root = root
        self.index = index
        self.written: list[str] = []

    def __iter__(self) -> Iterator[str]:
        return iter(self.index["tables"])

    @property
    def number(self) -> int:
        return self.index["number"]

    def last_batch(self, source: str) -> int | None:
        """Return the latest batch number for ``source`` in this snapshot, if any."""
        return self.index["batches"].get(source)

    def includes(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        last_number = self.last_batch(batch.source)
        return last_number is not None and last_number >= batch.number

    def pieces(self, name: str) -> list[Segment]:
        """Return the table's segments, oldest first."""
        return [Segment(*seg) for seg in self.index["tables"][name]["pieces"]]

    def read(
        self, table: str | MergedTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        name = table if isinstance(table, str) else table.name
        segments = [
            seg
            for seg in self.pieces(name)
            if partitions is None or seg.partition in partitions
        ]
        if "combine" not in self.index["tables"][name]:
            return self._load(name, segments)
        merge_spec = MergeSpec(**self.index["tables"][name]["combine"])
        base_by_partition = {seg.partition: seg for seg in reversed(segments)}
        deltas = [seg for seg in segments if seg != base_by_partition[seg.partition]]
        bases_to_merge = [
            base_by_partition.pop(partition)
            for partition in {seg.partition for seg in deltas}
        ]
        rows = self._load(name, list(base_by_partition.values()))
        if deltas:
            rows = rows.unionByName(
                merge_spec.onto(
                    self._load(name, bases_to_merge), self._load(name, deltas)
                )
            )
        return rows.filter(merge_spec.shown)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.index["tables"][name] = {
            "schema": rows.schema.jsonValue(),
            "pieces": self._write(name, rows),
        }

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table that has no merge key."""
        self._entry(name, rows)["pieces"] += self._write(name, rows)

    def merge(self, table: MergedTable, rows: DataFrame) -> DataFrame:
        """Merge ``rows``, which must be unique by key, into the table and return them as read back from storage."""
        entry = self._entry(table.name, rows)
        entry["combine"] = asdict(table.combine)
        existing = self.pieces(table.name)
        added = self._write(table.name, rows, table.partition)
        to_compact = [
            seg
            for new in added
            for seg in _select_segments_to_compact(new, existing, table.rewrite_ratio)
        ]
        entry["pieces"] = [seg for seg in existing + added if seg not in to_compact]
        if to_compact:
            entry["pieces"] += self._write(
                table.name,
                table.combine(self._load(table.name, to_compact)),
                table.partition,
            )
        return self._load(table.name, added)

    def _entry(self, name: str, rows: DataFrame) -> dict:
        return self.index["tables"].setdefault(
            name, {"schema": rows.schema.jsonValue(), "pieces": []}
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_fn: Callable[[], Column] | None = None,
    ) -> list[Segment]:
        folder = f"{name}/{uuid.uuid4().hex}"
        target = self._root / folder
        if partition_fn is None:
            rows.write.parquet(target.path)
            segments = [Segment("", folder, target.size())]
        else:
            rows.withColumn("part", partition_fn()).write.partitionBy("part").parquet(
                target.path
            )
            segments = [
                Segment(
                    child.name.removeprefix("part="),
                    f"{folder}/{child.name}",
                    child.size(),
                )
                for child in target.children()
            ]
        self.written.extend([folder, *(seg.folder for seg in segments)])
        return segments

    def _load(self, name: str, segments: list[Segment]) -> DataFrame:
        spark = self._root.spark
        schema = StructType.fromJson(self.index["tables"][name]["schema"])
        paths = [escape_glob((self._root / seg.folder).path) for seg in segments]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


def _select_segments_to_compact(
    new_segment: Segment, existing: list[Segment], ratio: float
) -> list[Segment]:
    to_compact = [new_segment]
    for seg in reversed(existing):
        if seg.partition == new_segment.partition and seg.size <= ratio * sum(
            other.size for other in to_compact
        ):
            to_compact.append(seg)
    return to_compact if len(to_compact) > 1 else []


class ResultFolder:
    """A job's output directory, supporting concurrent readers and a single writer.

    A long-running writer deletes the directories it wrote once none of its last ``keep_editions``
    snapshots references them. Data written by earlier runs is never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep_editions: int = 100):
        self._root = Location(spark, path)
        self._keep_editions = keep_editions
        self._own_editions: deque[tuple[Location, Edition]] = deque()
        self._own_folders: set[str] = set()

    def current(self) -> Edition:
        """Return the latest committed snapshot, or an empty one before the first commit."""
        index_files = (self._root / "_editions").children()
        index = (
            json.loads(index_files[-1].read_text())
            if index_files
            else {"number": 0, "batches": {}, "tables": {}}
        )
        return Edition(self._root, index)

    def read(self, table: str | MergedTable) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.current().read(table)

    @contextmanager
    def next_edition(self, batch: Batch | None = None) -> Iterator[Edition]:
        """Yield a draft snapshot and commit its changes atomically if the block exits without an error."""
        draft = self.current()
        draft.index["number"] += 1
        yield draft
        if batch is not None:
            draft.index["batches"][batch.source] = batch.number
        index_file = self._root / "_editions" / f"{draft.index['number']:012d}.json"
        index_file.create_text(json.dumps(draft.index))
        self._own_editions.append((index_file, draft))
        self._own_folders.update(draft.written)
        self._free_own_leftovers()

    def publish(
        self, tables: Mapping[str, DataFrame], batch: Batch | None = None
    ) -> Edition:
        """Overwrite the given tables in a single atomic commit."""
        with self.next_edition(batch) as draft:
            run_concurrently(
                self._root.spark,
                [partial(draft.replace, name, rows) for name, rows in tables.items()],
            )
        return draft

    def _free_own_leftovers(self) -> None:
        if len(self._own_editions) <= self._keep_editions:
            return
        oldest_index, _ = self._own_editions.popleft()
        oldest_index.remove()
        in_use = {
            seg.folder
            for _, snapshot in self._own_editions
            for name in snapshot
            for seg in snapshot.pieces(name)
        }
        in_use |= {folder.rpartition("/")[0] for folder in in_use}
        for folder in self._own_folders - in_use:
            (self._root / folder).remove()
        self._own_folders &= in_use
