"""Referential integrity across users, contacts and addresses: cascading deletes and orphan detection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logweir.operators.contacts.auth import with_user
from logweir.operators.contacts.model import ADDRESS, CONTACT, ContactBook, Entity
from logweir.operators.contacts.reads import filter_owned_contact_calls
from logweir.operators.joins import skew_join
from logweir.operators.projection import union_by_name
from logweir.workspace import checkpoint

DELETE_OPERATIONS = ("delete_user", "delete_contact", "delete_address")


class Deletions(NamedTuple):
    """The tables after deletion, and each ``removed`` row with the first call to delete it, directly or by cascade."""

    users: DataFrame
    contacts: DataFrame
    addresses: DataFrame
    removed: DataFrame


def cascade_deletes(book: ContactBook, calls: DataFrame) -> Deletions:
    """Apply delete calls and cascade them to all child rows. Every call is validated against the input tables."""
    requests = (
        calls.filter(col("operation").isin(*DELETE_OPERATIONS))
        .groupBy("operation", "token", "contact_id", "address_id")
        .agg(F.min("call_id").alias("call_id"))
    )
    requests = checkpoint(with_user(requests, book.users).filter("user_id IS NOT NULL"))
    user_deletes, contact_deletes, address_deletes = (
        requests.filter(col("operation") == name) for name in DELETE_OPERATIONS
    )
    contacts = book.contacts.selectExpr("id AS contact_id", "user_id")
    addresses = book.addresses.selectExpr("id AS address_id", "contact_id")

    removed_users = _earliest_call_per_key("user_id", user_deletes)
    removed_contacts = _earliest_call_per_key(
        "contact_id",
        filter_owned_contact_calls(contact_deletes, book.contacts),
        skew_join(contacts, removed_users, "user_id"),
    )
    removed_addresses = _earliest_call_per_key(
        "address_id",
        filter_owned_contact_calls(address_deletes, book.contacts).join(
            addresses, ["address_id", "contact_id"]
        ),
        skew_join(addresses, removed_contacts, "contact_id"),
    )
    removed_dfs = [
        removed_users.selectExpr("'user' AS entity", "user_id AS id", "call_id"),
        removed_contacts.selectExpr(
            "'contact' AS entity", "contact_id AS id", "call_id"
        ),
        removed_addresses.selectExpr(
            "'address' AS entity", "address_id AS id", "call_id"
        ),
    ]
    remaining_dfs = [
        table.join(removed, "id", "left_anti")
        for table, removed in zip(book, removed_dfs)
    ]
    return Deletions(*remaining_dfs, removed=union_by_name(removed_dfs))


def find_orphans(book: ContactBook) -> DataFrame:
    """Return the ``entity``, ``id`` and ``parent_id`` of contacts and addresses whose parent is missing."""

    def find_entity_orphans(
        entity: Entity, df: DataFrame, parents: DataFrame
    ) -> DataFrame:
        children = df.selectExpr(
            f"'{entity.name}' AS entity", "id", f"{entity.parent} AS parent_id"
        )
        return skew_join(
            children, parents.selectExpr("id AS parent_id"), "parent_id", "left_anti"
        )

    return find_entity_orphans(CONTACT, book.contacts, book.users).unionByName(
        find_entity_orphans(ADDRESS, book.addresses, book.contacts)
    )


def count_orphans(book: ContactBook) -> DataFrame:
    """Count the rows checked, orphaned rows and distinct missing parents for contacts and for addresses."""
    tables = {CONTACT.name: book.contacts, ADDRESS.name: book.addresses}
    row_counts = [
        df.selectExpr(f"'{name}' AS entity", "count(*) AS rows_checked")
        for name, df in tables.items()
    ]
    return (
        union_by_name([*row_counts, find_orphans(book)])
        .groupBy("entity")
        .agg(
            expr("sum(rows_checked) AS rows_checked"),
            expr("count(id) AS orphans"),
            expr("count(DISTINCT parent_id) AS missing_parents"),
        )
    )


def _earliest_call_per_key(key: str, *dfs: DataFrame) -> DataFrame:
    combined = union_by_name(df.select(key, "call_id") for df in dfs)
    return checkpoint(combined.groupBy(key).agg(F.min("call_id").alias("call_id")))
