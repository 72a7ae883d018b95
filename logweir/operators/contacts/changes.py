"""Merge ordered batches of creates, updates and deletes into the contact and address tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, max_by, struct, when

from logweir.operators.contacts.auth import user_calls
from logweir.operators.contacts.lifetimes import (
    MAX_POSITION,
    accepted_changes,
    resolve_lifetimes,
)
from logweir.operators.contacts.model import ADDRESS, CONTACT, ContactBook, Entity
from logweir.operators.contacts.reads import with_contact_owner
from logweir.operators.contacts.validation import is_valid
from logweir.operators.joins import skew_join
from logweir.operators.ordered import build_range_bucketer
from logweir.workspace import checkpoint


class ContactChanges(NamedTuple):
    """The updated contact and address tables, and the rejected calls with their ``reason``."""

    contacts: DataFrame
    addresses: DataFrame
    refused: DataFrame


class AddressChanges(NamedTuple):
    """The updated address table, and the rejected calls with their ``reason``."""

    addresses: DataFrame
    refused: DataFrame


def merge_contact_changes(book: ContactBook, calls: DataFrame) -> ContactChanges:
    """Apply contact changes in call order. Deleting a contact deletes its addresses, even if its id is reused."""
    reason = when(isnull("user_id"), "unauthorized").when(
        ~is_valid(*CONTACT.changes), "invalid"
    )
    requests = user_calls(calls, book.users, *CONTACT.changes).withColumn(
        "reason", reason
    )
    accepted, rejected = _split_accepted_rejected(book.contacts, requests, CONTACT)
    deleted_ids = (
        accepted.filter("action = 'delete'").selectExpr("id AS contact_id").distinct()
    )
    addresses = skew_join(
        book.addresses, deleted_ids, "contact_id", "left_anti"
    ).select(*book.addresses.columns)
    return ContactChanges(
        _merge_changes(book.contacts, accepted, CONTACT), addresses, rejected
    )


def merge_address_changes(book: ContactBook, calls: DataFrame) -> AddressChanges:
    """Apply address changes in call order; the caller must own the parent contact."""
    requests = validate_contact_calls(book, calls, *ADDRESS.changes)
    accepted, rejected = _split_accepted_rejected(book.addresses, requests, ADDRESS)
    return AddressChanges(_merge_changes(book.addresses, accepted, ADDRESS), rejected)


def validate_contact_calls(
    book: ContactBook, calls: DataFrame, *operations: str
) -> DataFrame:
    """Add a rejection ``reason`` to each call; it is null for valid calls made by the owner of an existing contact."""
    reason = (
        when(isnull("user_id"), "unauthorized")
        .when(~is_valid(*operations), "invalid")
        .when(expr("contact_owner IS DISTINCT FROM user_id"), "not_found")
    )
    return with_contact_owner(
        user_calls(calls, book.users, *operations), book.contacts
    ).withColumn("reason", reason)


def calls_to_changes(calls: DataFrame, entity: Entity, *extra_exprs: str) -> DataFrame:
    """Convert calls to change records with ``action``, ``id``, ``owner`` and the fields they would write."""
    return calls.selectExpr(
        "call_id",
        "called_at",
        "substring_index(operation, '_', 1) AS action",
        f"{entity.key} AS id",
        f"{entity.parent} AS owner",
        *[f"coalesce(body.{field}, '') AS {field}" for field in entity.fields],
        *extra_exprs,
    )


def written_row_sql(entity: Entity) -> list[str]:
    """Return the SQL expressions that project an accepted create or update onto the table's schema."""
    return [
        "id",
        *entity.fields,
        f"owner AS {entity.parent}",
        "created_at",
        "called_at AS updated_at",
    ]


def _split_accepted_rejected(
    table: DataFrame, requests: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    all_changes = checkpoint(
        calls_to_changes(
            requests, entity, "operation", "reason", f"{MAX_POSITION} AS expires"
        )
    )
    valid_changes = all_changes.filter("reason IS NULL")
    existing = table.selectExpr(
        "id", f"{entity.parent} AS owner", "created_at", f"{MAX_POSITION} AS expires"
    )
    lifetimes = resolve_lifetimes(
        existing, valid_changes, build_range_bucketer(valid_changes, "call_id")
    )
    accepted = checkpoint(accepted_changes(valid_changes, lifetimes))
    rejected = all_changes.join(
        accepted.select("call_id"), "call_id", "left_anti"
    ).selectExpr(
        "call_id",
        "operation",
        "coalesce(reason, if(action = 'create', 'conflict', 'not_found')) AS reason",
    )
    return accepted, rejected


def _merge_changes(table: DataFrame, accepted: DataFrame, entity: Entity) -> DataFrame:
    """Apply upserts and deletes. Writes replace all fields, so only the latest accepted change per id matters."""
    upserts = accepted.filter(f"died = {MAX_POSITION}").selectExpr(
        "call_id", *written_row_sql(entity)
    )
    latest = (
        upserts.groupBy("id")
        .agg(max_by(struct(*table.columns), "call_id").alias("row"))
        .select("row.*")
    )
    return table.join(accepted.select("id").distinct(), "id", "left_anti").unionByName(
        latest
    )
