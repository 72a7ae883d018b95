"""Document keys, and helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from logweir.operators.joins import skew_join

# Composite key of two non-null bigints that identifies a document and defines its sort order.
DOC_KEY_COLUMNS = ["doc_rank", "doc_tag"]

_MAX_RANK = 2**63 - 1


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` together with each document's :data:`DOC_KEY_COLUMNS`."""
    doc_id = col("doc_id").cast("bigint")
    rank = coalesce(doc_id, lit(_MAX_RANK))
    doc_hash = xxhash64(doc_id, "text")
    return docs.select(rank.alias("doc_rank"), doc_hash.alias("doc_tag"), *columns)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Add the document key and nest all input columns in a ``doc`` struct to avoid name collisions."""
    return select_with_doc_key(docs, struct("*").alias("doc"))


def unpack_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct. Columns in ``results`` replace those of the same name or are appended."""
    columns = [
        results.pop(name.lower(), col("doc")[name]).alias(name)
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def find_duplicate_occurrences(
    df: DataFrame, hash_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the rows whose ``hash_cols`` values also occur in a strictly earlier row, ordered by ``order_cols``.

    First occurrences are partially aggregated before the shuffle, and hot keys are split in the join to handle skew.
    """
    position = struct(*order_cols)
    first_occurrences = df.groupBy(*hash_cols).agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    duplicate_keys = first_occurrences.filter("occurrences > 1").drop("occurrences")
    return (
        skew_join(df, duplicate_keys, hash_cols)
        .filter(position > col("first"))
        .drop("first")
    )
