"""Helpers for resolving output folders and publishing the tables that named queries write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.results import ResultFolder
from logweir.workspace import create_scratch_folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or create a scratch folder if none is given."""
    return output.rstrip("/") if output else create_scratch_folder(spark, "output")


def publish(
    name: str, df: DataFrame, output: str | None, **reports: DataFrame
) -> DataFrame:
    """Write ``df`` as the table ``name``, together with any reports, and read the table back."""
    spark = df.sparkSession
    return (
        ResultFolder(spark, resolve_output_folder(spark, output))
        .publish({name: df, **reports})
        .read(name)
    )
