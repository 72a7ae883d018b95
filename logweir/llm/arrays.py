"""Conversions between nested Arrow arrays and flat NumPy arrays.

``offsets`` always refers to the n + 1 ascending positions that delimit n consecutive segments of a flat array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(segment_ids(offsets), values, len(offsets) - 1)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated binary values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each binary value."""
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values)).view(np.int64)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per segment of ``data``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * memoryview(data).itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
