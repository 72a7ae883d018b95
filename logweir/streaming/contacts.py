"""Streaming upserts into the contacts table from late, duplicate and out-of-order update calls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sha2, xxhash64
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.contacts.auth import token_holders
from logweir.operators.contacts.changes import (
    calls_to_changes,
    validate_contact_calls,
    written_row_sql,
)
from logweir.operators.contacts.model import CONTACT, ContactBook
from logweir.operators.joins import skew_join
from logweir.sources.results import MergeSpec, Edition, MergedTable, ResultFolder
from logweir.streaming.batches import start_updates
from logweir.workspace import interim_tables

_NUM_PARTITIONS = 32


def _hash_partition(column: str) -> Column:
    return pmod(xxhash64(column), lit(_NUM_PARTITIONS))


# Keep the row with the highest call ID. The struct stops max_by from ignoring original rows, whose call ID is null.
CONTACTS = MergedTable(
    "contacts",
    MergeSpec(["id"], "max_by({}, struct(last_call_id))"),
    partial(_hash_partition, "id"),
)
REJECTED_CALLS = MergedTable("refused", MergeSpec(["call_id"]))
# Token-to-user lookup table. Only token hashes are stored.
_CALLERS = MergedTable(
    "callers", MergeSpec(["token"]), partial(_hash_partition, "token")
)


def start_contact_updates(
    calls: DataFrame,
    book: ContactBook,
    output: str,
    progress: str,
    follow: bool = False,
) -> StreamingQuery:
    """Merge valid updates into a stored copy of the book's contacts, and record rejected calls.

    Each row stores the ID of the call that wrote it, so an older call never overwrites a newer one. Contacts and
    tokens are hash-partitioned, and each batch reads only the partitions that its calls reference.
    """
    results = ResultFolder(calls.sparkSession, output)
    if CONTACTS.name not in results.current():
        initial_contacts_df = book.contacts.selectExpr(
            "*", "bigint(NULL) AS last_call_id"
        )
        callers_df = (
            token_holders(book.users)
            .toDF("token", "id", "name")
            .withColumn("token", sha2("token", 256))
        )
        with results.next_edition() as initial_snapshot:
            initial_snapshot.merge(CONTACTS, initial_contacts_df)
            initial_snapshot.merge(_CALLERS, callers_df)

    def merge_batch(draft: Edition, batch_df: DataFrame) -> None:
        def lookup(table: MergedTable, keys_df: DataFrame) -> DataFrame:
            return draft.read(table, table.partitions_of(keys_df)).join(
                keys_df, keys_df.columns, "left_semi"
            )

        with interim_tables(batch_df.sparkSession) as materialize:
            batch_df = materialize(batch_df.withColumn("token", sha2("token", 256)))
            contacts_df = materialize(
                lookup(CONTACTS, batch_df.selectExpr("contact_id AS id").distinct())
            )
            batch_book = book._replace(
                users=lookup(_CALLERS, batch_df.select("token").distinct()),
                contacts=contacts_df,
            )
            validated_df = materialize(
                validate_contact_calls(batch_book, batch_df, "update_contact").drop(
                    "token"
                )
            )
            draft.merge(CONTACTS, _build_updated_rows(validated_df, contacts_df))
            draft.merge(
                REJECTED_CALLS,
                validated_df.filter("reason IS NOT NULL").select(
                    "call_id", "operation", "reason"
                ),
            )

    return start_updates(
        calls.filter("operation = 'update_contact'"),
        merge_batch,
        output,
        progress,
        follow,
    )


def read_contacts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current contacts table. ``last_call_id`` is null for contacts that no call has updated."""
    return ResultFolder(spark, output).read(CONTACTS)


def _build_updated_rows(validated_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    updates_df = calls_to_changes(validated_df.filter("reason IS NULL"), CONTACT)
    accepted_df = skew_join(updates_df, contacts_df.select("id", "created_at"), "id")
    return CONTACTS.combine(
        accepted_df.selectExpr(*written_row_sql(CONTACT), "call_id AS last_call_id")
    )
