"""Ledger for incremental loads that tracks which files, messages or pages a job has loaded."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from logweir.sources.files import Location, escape_glob


def load_once(
    keys_df: DataFrame, ledger_path: str, load_fn: Callable[[DataFrame, str], object]
) -> None:
    """Call ``load_fn`` with the input keys that are not yet in the ledger, and a load ID.

    Keys are recorded before the load starts. An interrupted load is retried with the same keys and ID, so
    ``load_fn`` must be idempotent. Raises ``ValueError`` if ``keys_df`` contains only some of that load's keys.
    """
    spark = keys_df.sparkSession
    root = Location(keys_df.sparkSession, ledger_path)
    pending_dir = root / "begun"
    committed_dir = root / "done"
    staging_dir = root / "_drafts" / uuid.uuid4().hex
    pending_dir.make_folder()
    committed_dir.make_folder()

    def read_keys(folder: Location) -> DataFrame:
        return spark.read.schema(keys_df.schema).parquet(
            escape_glob(folder.path), recursiveFileLookup=True
        )

    def load_and_commit(load_id: str) -> None:
        load_fn(read_keys(pending_dir / load_id), load_id)
        (pending_dir / load_id).move_to(committed_dir / load_id)

    for entry in pending_dir.children():
        if read_keys(entry).subtract(keys_df).isEmpty():
            load_and_commit(entry.name)
        elif not read_keys(entry).intersect(keys_df).isEmpty():
            raise ValueError(
                f"The load listed in {entry.path} was cut short, and part of its input is now missing."
            )

    keys_df.subtract(read_keys(root)).write.parquet(staging_dir.path)
    if read_keys(staging_dir).isEmpty():
        staging_dir.remove()
    else:
        staging_dir.move_to(pending_dir / staging_dir.name)
        load_and_commit(staging_dir.name)
