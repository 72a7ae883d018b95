"""Backfill raw log lines and merge daily loads into a per-minute rollup table."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, xxhash64

from logweir.functions.times import utc_date
from logweir.operators.logs.parsing import check_lines, stamp_ingestion_time
from logweir.operators.logs.rollups import Rollup
from logweir.sources.ledger import load_once
from logweir.sources.log_files import load_new_files
from logweir.sources.log_table import ORIGIN_COLUMNS
from logweir.sources.results import MergeSpec, MergedTable, ResultFolder
from logweir.sources.tables import SCHEMAS, list_data_files, read_files
from logweir.streaming.ingest import store_checked_lines, table_sink
from logweir.streaming.rollups import define_minute_table
from logweir.workspace import interim_tables

_FILE_VERSION_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def backfill_log_table(
    lines: DataFrame,
    table: str,
    quarantine: str,
    load_id: str | None = None,
    clock: Column | None = None,
) -> None:
    """Append valid lines to the log table, regardless of date, and quarantine the rest.

    A ledger tracks every backfilled topic message and log file. Reruns are therefore idempotent and load only new
    input, while identical lines from another source are still loaded. Lines that are neither topic messages nor
    whole files require a ``load_id``, which then serves as the only idempotency key.
    """
    ledger = f"{table}/_backfills"

    def write_batch(df: DataFrame, batch_id: str) -> None:
        store_checked_lines(
            stamp_ingestion_time(check_lines(df), clock),
            [table_sink(table)],
            quarantine,
            batch_id,
        )

    if load_id:
        write_batch(lines, load_id)
    elif set(ORIGIN_COLUMNS) <= set(lines.columns):
        # The digest distinguishes messages from different topics that have the same offsets.
        messages = lines.withColumn("digest", xxhash64(*sorted(lines.columns)))
        keys = [*ORIGIN_COLUMNS, "digest"]
        load_once(
            messages.select(keys),
            f"{ledger}/messages",
            lambda new_keys, batch_id: write_batch(
                messages.join(new_keys, keys, "semi"), batch_id
            ),
        )
    elif encoded_paths := {
        unquote(uri): urlsplit(uri).path for uri in lines.inputFiles()
    }:
        source_path = regexp_replace("_metadata.file_path", r"\A[^/]+:(//[^/]*)?", "")

        def load_files(paths: list[str], batch_id: str) -> None:
            write_batch(
                lines.filter(source_path.isin([encoded_paths[path] for path in paths])),
                batch_id,
            )

        load_new_files(
            lines.sparkSession, list(encoded_paths), f"{ledger}/files", load_files
        )
    elif not lines.isEmpty():
        raise ValueError(
            "Lines that come neither from the topic nor from files need a load_id."
        )


def merge_daily_loads(
    spark: SparkSession, table: str, rollup: Rollup, output: str
) -> None:
    """Incrementally update a per-minute rollup from the log table, treating each UTC ingestion date as one load.

    Only loads with new or changed files are read. Their totals replace the previous ones, so a date can be
    merged while rows are still arriving, and neither reruns nor compaction can double-count a row.
    """
    # The log table is append-only, so for a given key the total with the higher request count is the latest.
    merge_expr = "max_by({}, request_count)"
    partition_by = partial(utc_date, "minute_start")
    minute_table = MergedTable(
        define_minute_table(rollup).name,
        MergeSpec(rollup.keys, merge_expr),
        partition_by,
    )
    load_table = MergedTable(
        f"{minute_table.name}_by_load",
        MergeSpec([*rollup.keys, "stored_on"], merge_expr),
        partition_by,
    )
    results = ResultFolder(spark, output)
    ledger = f"{minute_table.name}_files"
    ingestion_date = utc_date("ingestion_time").alias("stored_on")

    def read_logs(files: DataFrame) -> DataFrame:
        return read_files(
            spark,
            [path for (path,) in files.select("path").collect()],
            SCHEMAS["stored_logs"],
        )

    with interim_tables(spark) as materialize:
        files = materialize(list_data_files(spark, table))
        snapshot = results.current()
        new_files = (
            files.join(snapshot.read(ledger), _FILE_VERSION_COLUMNS, "left_anti")
            if ledger in snapshot
            else files
        )
        version_columns = [f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS]
        new_entries = materialize(
            read_logs(new_files).select(*version_columns, ingestion_date).distinct()
        )
        if new_entries.isEmpty():
            return
        with results.next_edition() as staged:
            staged.append(ledger, new_entries)
            affected_files = files.join(
                staged.read(ledger).join(new_entries, "stored_on", "left_semi"),
                _FILE_VERSION_COLUMNS,
                "left_semi",
            )
            updates = staged.merge(
                load_table, rollup.totals(read_logs(affected_files), ingestion_date)
            )
            affected_totals = staged.read(
                load_table, load_table.partitions_of(updates)
            ).join(updates, rollup.keys, "left_semi")
            staged.merge(
                minute_table,
                define_minute_table(rollup).combine(affected_totals.drop("stored_on")),
            )
