"""Helpers for running NumPy and Arrow code on executors over size-bounded batches of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from logweir.sources.files import Location
from logweir.workspace import create_scratch_folder

T = TypeVar("T")

# Approximate number of bytes of text a task processes at once. A single longer text is processed whole.
SLICE_BYTES = 2 * 1024**2

_LIBRARY_ARCHIVE = "logweir-library.zip"
_ship_library_lock = threading.Lock()


class WorkerSingleton(Generic[T]):
    """A broadcastable value that is lazily initialised once per Python worker and reused across the job's tasks."""

    def __init__(self, factory: Callable[..., T], *args):
        self._build = partial(factory, *args)

    @cached_property
    def built(self) -> T:
        return self._build()


def map_binary_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to each task's slices of the binary ``column``, as an Arrow UDF of SQL type ``return_type``."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in func(iter_slices(batches)):
            yield result.cast(arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer may copy it into a filter and evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield mappings from column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def iter_slices(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split binary arrays into slices of about ``target_bytes`` bytes."""
    return (
        batch[row_range]
        for batch in batches
        for row_range in row_ranges(batch, target_bytes)
    )


def row_ranges(values: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive row ranges of about ``target_bytes`` bytes each."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without installing it. Later calls in a session are no-ops."""
    package_dir = Path(__file__).parents[1]
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = (
            Location(spark, create_scratch_folder(spark, "library")) / _LIBRARY_ARCHIVE
        )
        target.create_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
