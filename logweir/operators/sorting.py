"""Build sorted partitions that are too large to sort in a single task.

Sorting a file's rows takes at least twenty times its compressed size. Rows are therefore range-partitioned into
slices, sorted with one task per slice, and shuffled as compressed Arrow blocks. The task for each output partition
only orders its blocks and decompresses them one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

# Target uncompressed bytes per sort task.
SLICE_BYTES = 64 * 1024**2


def repartition_and_sort(
    df: DataFrame, num_partitions: int, column: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Globally sort ``df`` by ``column`` into ``num_partitions`` roughly equal partitions. Requires a flat schema."""
    slices_per_partition = max(
        1, -(-_estimate_uncompressed_bytes(df) // (num_partitions * slice_bytes))
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(batches):
            payload = batch.drop_columns("_slice")
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
                writer.write_batch(payload)
            yield pa.record_batch(
                {
                    "slice": batch["_slice"][:1],
                    "place": [index],
                    "block": [bytes(sink.getvalue())],
                }
            )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py())

    # Salt with a row hash so that a skewed key can be split across several slices.
    slices = df.repartitionByRange(
        num_partitions * slices_per_partition, column, xxhash64(*df.columns)
    )
    return (
        slices.sortWithinPartitions(column)
        .withColumn("_slice", spark_partition_id())
        .mapInArrow(compress_batches, "slice INT, place BIGINT, block BINARY")
        .repartitionById(num_partitions, expr(f"int(slice div {slices_per_partition})"))
        .sortWithinPartitions("slice", "place")
        .mapInArrow(decompress_batches, df.schema)
    )


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return df.agg(F.sum(sum(byte_lengths, lit(8 * len(df.columns))))).first()[0] or 0
