"""Load-test run directories: raw collector output and a CSV archive of typed measurements."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

from logweir.operators.ordered import with_running_total
from logweir.sources.files import Location, escape_glob
from logweir.sources.tables import SCHEMAS, create_empty_df

# Collector file patterns for the two large tables, and the subdirectories that hold all other collector files.
COLLECTED_FILES = {
    "container_stats": "docker_stats_continuous.csv",
    "load_results": "*_????????_??????.csv",
}
COLLECTED_FOLDERS = ("kafka", "flink", "redis", "database", "grafana", "e2e_latency")

# These options let text round-trip through CSV, including surrounding whitespace, quotes and line breaks.
_ARCHIVE_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable: each file is read by a single task, so cap its size.
_ARCHIVE_MAX_ROWS_PER_FILE = 2_000_000


def read_collected(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``container_stats`` or ``load_results`` recursively from the run directories under ``root``.

    A missing file or directory yields no rows. Repeated headers and rows without a timestamp are dropped.
    """
    if not Location(spark, root).exists():
        return create_empty_df(spark, SCHEMAS[name])
    csv_schema = SCHEMAS[name].replace("run STRING,", "", 1)
    reader = spark.read.schema(csv_schema).options(
        recursiveFileLookup=True, pathGlobFilter=COLLECTED_FILES[name]
    )
    return (
        reader.csv(escape_glob(root))
        .select(_extract_run_name(spark, root), "*")
        .filter("epoch_s IS NOT NULL")
    )


def read_collected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the files in each run's ``COLLECTED_FOLDERS`` as ``run_lines``, numbering lines from 1 per file."""
    if not Location(spark, root).exists():
        return create_empty_df(spark, SCHEMAS["run_lines"])
    raw_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        escape_glob(root)
    )
    lines_df = raw_df.filter(
        col("_metadata.file_path").rlike(rf"/({'|'.join(COLLECTED_FOLDERS)})/[^/]+\z")
    ).select(
        _extract_run_name(spark, root),
        _decode_uri_part(substring_index("_metadata.file_path", "/", -2)).alias(
            "file_path"
        ),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    numbered_df = with_running_total(
        lines_df, "earlier", lit(1), ["run", "file_path"], ["position"], col("block")
    )
    return numbered_df.selectExpr("run", "file_path", "earlier + 1 AS line_no", "line")


def archive_runs(
    spark: SparkSession, root: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Write measurements as ``run_folder=<run>/revision=<dataset>-<time>/*.csv``, each file with a header.

    A revision becomes visible only after all its files are written. It then supersedes the dataset's earlier
    revisions, but only for the runs it contains.
    """
    for name, df in datasets.items():
        revision = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        partition_cols = {
            "run_folder": _sanitize_folder_name(col("run")),
            "revision": lit(revision),
        }
        # Rebalancing writes a small run as one file while still spreading a large run across many tasks.
        writer = (
            df.withColumns(partition_cols)
            .hint("rebalance", "run_folder")
            .write.partitionBy(*partition_cols)
        )
        writer.options(
            **_ARCHIVE_CSV_OPTIONS,
            quoteAll=True,
            maxRecordsPerFile=_ARCHIVE_MAX_ROWS_PER_FILE,
        ).csv(root, mode="append")
        (Location(spark, root) / "_complete" / f"revision={revision}").create_text("")


def read_archive(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read each archived run's latest complete revision of a dataset, using its declared schema.

    Runs without the dataset yield no rows. Empty strings are read as null, since CSV doesn't distinguish the two.
    """
    archive = Location(spark, root)
    complete = {marker.name for marker in (archive / "_complete").children()}
    revisions = [
        folder.path
        for folder in archive.glob(f"run_folder=*/revision={name}-*")
        if folder.name in complete
    ]
    latest_by_run = {path.rpartition("/")[0]: escape_glob(path) for path in revisions}
    if not latest_by_run:
        return create_empty_df(spark, SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name]).options(
        **_ARCHIVE_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(list(latest_by_run.values())).fillna({"run": ""})


def _sanitize_folder_name(run: Column) -> Column:
    """Return the run name if it is safe on any file system, else a sanitized name with a hash suffix for uniqueness."""
    sanitized = substring(regexp_replace(run, r"[^\w.-]", "_"), 1, 100)
    return when((sanitized == run) & (run != ""), run).otherwise(
        concat_ws("~", sanitized, md5(run))
    )


def _extract_run_name(spark: SparkSession, root: str) -> Column:
    scheme_and_host = r"\A[^/]*(?://[^/]*)?"
    run_dir_pattern = (
        rf"{scheme_and_host}{re.escape(Location(spark, root).uri_path())}/([^/]+)/"
    )
    return _decode_uri_part(
        regexp_extract("_metadata.file_path", run_dir_pattern, 1)
    ).alias("run")


def _decode_uri_part(uri_part: Column) -> Column:
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))
