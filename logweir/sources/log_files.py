"""Read and write UTF-8 access-log files with one request per line."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logweir.sources.files import Location
from logweir.sources.ledger import load_once
from logweir.sources.tables import file_stream_options

# File name suffixes added by log rotation and compression.
_ROTATION_SUFFIX = re.compile(r"(\.\d+)?(\.(gz|bz2|zst|lz4|snappy|deflate))?\Z")
_HEAD_BYTES = 64 * 1024


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed files at a path or glob into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def stream_log_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from log files with stable names, such as date-stamped files.

    Each path is read once, when it appears. For numbered rotation, which reuses names, see :func:`load_new_files`.
    """
    return (
        spark.readStream.options(**file_stream_options(max_files))
        .text(path)
        .toDF("line")
    )


def list_matching_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file that currently matches a path or glob to its modification time."""
    try:
        paths = map(unquote, read_log_files(spark, path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {path: Location(spark, path).modified() for path in paths}


def load_new_files(
    spark: SparkSession,
    paths: Sequence[str],
    ledger_path: str,
    load_fn: Callable[[list[str], str], object],
) -> None:
    """Load completed log files via :func:`~logweir.sources.ledger.load_once`, passing new paths to ``load_fn``.

    A file's fingerprint is its path without the rotation suffix plus a hash of its first bytes. ``web.log.1`` is
    therefore still recognized after rotating to ``web.log.2.gz``, while its replacement under the old name and an
    identical file from another host count as new. Files with the same fingerprint are numbered oldest first.
    """

    def fingerprint_file(path: str) -> tuple[int, str, str]:
        file = Location(spark, path)
        digest = hashlib.sha256(file.head(_HEAD_BYTES)).hexdigest()
        return file.modified(), path, f"{_ROTATION_SUFFIX.sub('', path)} {digest}"

    path_by_key, fingerprint_counts = {}, Counter()
    with ThreadPoolExecutor() as pool:
        for _, path, fingerprint in sorted(pool.map(fingerprint_file, paths)):
            fingerprint_counts[fingerprint] += 1
            path_by_key[f"{fingerprint} {fingerprint_counts[fingerprint]}"] = path
    keys_df = spark.createDataFrame(
        pa.table({"file": pa.array(path_by_key, pa.string())})
    )
    load_once(
        keys_df,
        ledger_path,
        lambda df, load_id: load_fn(
            [path_by_key[key] for (key,) in df.collect()], load_id
        ),
    )


def write_log_files(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a new directory."""
    lines_df.select("line").write.text(path)
