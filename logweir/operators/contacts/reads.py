"""Batch processing of read calls, and contact exports. Callers can only read their own rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnull, sort_array, when

from logweir.operators.contacts.auth import user_calls
from logweir.operators.contacts.model import ADDRESS, CONTACT, ContactBook
from logweir.operators.contacts.validation import is_valid
from logweir.operators.joins import skew_join


def with_contact_owner(calls: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``contact_owner``, the user who owns the call's contact; null if there is no such contact."""
    return skew_join(
        calls,
        contacts.selectExpr("id AS contact_id", "user_id AS contact_owner"),
        "contact_id",
        "left",
    )


def filter_owned_contact_calls(calls: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the calls whose user owns the referenced contact."""
    ownership = contacts.selectExpr("id AS contact_id", "user_id")
    return skew_join(calls, ownership, ["contact_id", "user_id"], "left_semi")


def lookup_contacts(book: ContactBook, calls: DataFrame) -> DataFrame:
    """Return the HTTP status and contact for each ``get_contact`` call. Another user's contact results in a 404."""
    error_status = when(isnull("user_id"), 401).when(~is_valid("get_contact"), 400)
    requests = user_calls(calls, book.users, "get_contact").withColumn(
        "refusal", error_status
    )
    contacts = book.contacts.selectExpr("*", "id AS contact_id")
    response_exprs = [
        f"if(status = 200, {name}, NULL) AS {name}"
        for name in (*CONTACT.fields, "created_at", "updated_at")
    ]
    return (
        skew_join(requests, contacts, ["contact_id", "user_id"], "left")
        .selectExpr("*", "coalesce(refusal, if(id IS NULL, 404, 200)) AS status")
        .selectExpr("call_id", "contact_id", "status", *response_exprs)
    )


def owned_addresses(book: ContactBook, calls: DataFrame) -> DataFrame:
    """Return one row per address in the response to each ``list_addresses`` or ``get_address`` call.

    ``get_address`` includes the address id in the join key to avoid scanning every address of a large contact.
    """

    def lookup_addresses(operation: str, join_keys: list[str]) -> DataFrame:
        authorised_calls = filter_owned_contact_calls(
            user_calls(calls, book.users, operation), book.contacts
        )
        matched = skew_join(
            book.addresses.withColumnRenamed("id", "address_id"),
            authorised_calls.select("call_id", *join_keys),
            join_keys,
        )
        return matched.select("call_id", "address_id", *ADDRESS.fields)

    return lookup_addresses("list_addresses", ["contact_id"]).unionByName(
        lookup_addresses("get_address", ["contact_id", "address_id"])
    )


def orphan_address_calls(book: ContactBook, calls: DataFrame) -> DataFrame:
    """Return authenticated address changes whose parent contact is ``missing`` or ``not_owned``."""
    requests = user_calls(calls, book.users, *ADDRESS.changes).filter(
        "user_id IS NOT NULL"
    )
    problem_sql = "if(contact_owner IS NULL, 'missing', 'not_owned') AS problem"
    return (
        with_contact_owner(requests, book.contacts)
        .filter("contact_owner IS DISTINCT FROM user_id")
        .selectExpr("call_id", "operation", "contact_id", "user_id", problem_sql)
    )


def contact_documents(contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each contact's public fields, with all its addresses nested in id order.

    Each document is a single row and must fit in a task's memory; :func:`contact_document_parts` has no such limit.
    """
    nested_addresses = addresses.groupBy("contact_id").agg(_collect_addresses())
    documents = _public_contacts(contacts).join(nested_addresses, "contact_id", "left")
    return documents.selectExpr(
        "contact.*", "coalesce(addresses, array()) AS addresses"
    )


def contact_document_parts(
    contacts: DataFrame, addresses: DataFrame, part_size: int = 10_000
) -> DataFrame:
    """Like :func:`contact_documents`, but hash-partition a contact's addresses into ``parts`` of about ``part_size``.

    Each ``part`` is a separate document that repeats the contact fields. Every address appears in exactly one part.
    """
    part_counts = addresses.groupBy("contact_id").agg(
        expr(f"ceil(count(*) / {part_size}) AS parts")
    )
    nested_addresses = (
        skew_join(addresses, part_counts, "contact_id")
        .groupBy("contact_id", expr("1 + pmod(xxhash64(id), parts) AS part"))
        .agg(_collect_addresses())
    )
    return (
        _public_contacts(contacts)
        .join(part_counts, "contact_id", "left")
        .fillna({"parts": 1})
        .selectExpr("*", "explode(sequence(1, parts)) AS part")
        .join(nested_addresses, ["contact_id", "part"], "left")
        .selectExpr(
            "contact.*", "part", "parts", "coalesce(addresses, array()) AS addresses"
        )
    )


def _public_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        col("id").alias("contact_id"), CONTACT.public_fields().alias("contact")
    )


def _collect_addresses() -> Column:
    return sort_array(collect_list(ADDRESS.public_fields())).alias("addresses")
