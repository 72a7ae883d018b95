"""Utilities for checkpointing intermediate results to shared storage and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from logweir.sources.files import Location

T = TypeVar("T")
Checkpoint = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='logweir-')}"
        Location(spark, checkpoint_dir).remove_at_exit()
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = _create_folder(spark, purpose)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder on shared storage that is deleted when the context exits."""
    folder = _create_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def checkpoint(df: DataFrame, output_folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

    ``output_folder`` must be empty and defaults to a new scratch folder.

    ``DataFrame.checkpoint`` also truncates lineage, but it retains the optimizer's size estimate. Joins
    multiply these estimates, so in a loop their digit count doubles each iteration until planning takes
    minutes. A Parquet table reports its actual size, and also supports compression and pruning.
    """
    spark = df.sparkSession
    folder = output_folder or create_scratch_folder(spark, "checkpoint")
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Checkpoint]:
    """Yield a :func:`checkpoint` function whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: checkpoint(
            df, stack.enter_context(temporary_folder(spark, "checkpoint"))
        )


def rolling_checkpoint(spark: SparkSession) -> Checkpoint:
    """Return a :func:`checkpoint` function that deletes the previous checkpoint after writing a new one."""
    folders: list[str] = []

    def write_checkpoint(df: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(spark, "pass"))
        checkpointed_df = checkpoint(df, folders[-1])
        while len(folders) > 1:
            Location(spark, folders.pop(0)).remove()
        return checkpointed_df

    return write_checkpoint


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` returns true, retaining only the latest iteration's checkpoint."""
    write_checkpoint = rolling_checkpoint(df.sparkSession)
    while not is_done(df := write_checkpoint(df)):
        df = step(df)
    return df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_folder(spark: SparkSession, purpose: str) -> Location:
    folder = Location(spark, get_shared_folder(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    folder.make_folder()
    return folder
