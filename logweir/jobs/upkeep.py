"""Log table maintenance: small-file compaction and reprocessing of quarantined lines.

Both jobs can run concurrently with ingestion, but only one instance of each may run at a time. Neither deletes data:
replaced files are moved to the table's hidden ``_replaced`` directory, which the table owner can clean up.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    regexp_extract,
    when,
)

from logweir.operators.logs.parsing import check_lines_leniently, stamp_ingestion_time
from logweir.operators.sorting import repartition_and_sort
from logweir.sources.appends import append_once, replace_files
from logweir.sources.log_table import FILE_SCHEMA, ORIGIN_COLUMNS, REJECTS_SCHEMA
from logweir.sources.tables import list_data_files, read_files
from logweir.streaming.ingest import store_checked_lines, table_sink

TARGET_FILE_BYTES = 128 * 1024**2


def get_file_stats_by_date(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the number of ``files``, total ``bytes`` and paths to compact (``fragments``) for each ``log_date``.

    If a partition fits in one file, all its files are fragments; otherwise only those under a quarter of the target.
    """
    log_date = (
        regexp_extract("path", r"/log_date=([^/]+)/[^/]+\z", 1)
        .try_cast("date")
        .alias("log_date")
    )
    small_files = collect_list(when(col("file_size") < target_bytes / 4, col("path")))
    fragments = when(
        F.sum("file_size") <= target_bytes, collect_list("path")
    ).otherwise(small_files)
    return (
        list_data_files(spark, table)
        .groupBy(log_date)
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            fragments.alias("fragments"),
        )
        .filter("log_date IS NOT NULL")
    )


def compact_log_table(
    spark: SparkSession,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
    dates: Collection[date] | None = None,
) -> None:
    """Compact each date partition, or only ``dates``, into time-sorted files of roughly the target size.

    Log records are unchanged. Files added during the run and partitions that are already compact are skipped.
    """

    def select_file_groups() -> list[list[str]]:
        candidates = get_file_stats_by_date(spark, table, target_bytes).filter(
            "size(fragments) > 1"
        )
        return [
            row.fragments
            for row in candidates.toLocalIterator()
            if dates is None or row.log_date in dates
        ]

    def compact_files(paths: list[str], load_id: str) -> None:
        total_bytes = list_data_files(spark, *paths).agg(F.sum("file_size")).first()[0]
        df = repartition_and_sort(
            read_files(spark, paths, FILE_SCHEMA),
            -(-total_bytes // target_bytes),
            "log_time",
        )
        partition_dir = paths[0].split("/")[-2]
        append_once(
            df.withColumn("compacted_at", current_timestamp()),
            table,
            load_id,
            within=[partition_dir],
        )

    replace_files(spark, table, select_file_groups, compact_files)


def recover_quarantined_lines(
    spark: SparkSession, quarantine: str, table: str, clock: Column | None = None
) -> None:
    """Move quarantined lines that pass :func:`check_lines_leniently` to the log table.

    The rest stay in quarantine with an updated rejection reason. Only files with changed rows are rewritten.
    """

    def select_file_groups() -> list[list[str]]:
        files = list_data_files(spark, quarantine)
        lines = read_files(
            spark, [row.path for row in files.select("path").collect()], REJECTS_SCHEMA
        )
        revalidated = check_lines_leniently(
            lines.selectExpr("_metadata.file_path", "line", "reason AS earlier")
        )
        changed_files = (
            revalidated.filter("reason IS DISTINCT FROM earlier")
            .select("file_path")
            .distinct()
        )
        return [
            [
                path
                for (path,) in files.join(changed_files, "file_path")
                .select("path")
                .collect()
            ]
        ]

    def reprocess_files(paths: list[str], load_id: str) -> None:
        lines = read_files(spark, paths, REJECTS_SCHEMA).select(*ORIGIN_COLUMNS, "line")
        revalidated = stamp_ingestion_time(check_lines_leniently(lines), clock)
        store_checked_lines(revalidated, [table_sink(table)], quarantine, load_id)

    replace_files(spark, quarantine, select_file_groups, reprocess_files)
