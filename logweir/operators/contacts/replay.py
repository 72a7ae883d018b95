"""Replay a full call log, producing the same result as processing the calls sequentially.

Users don't depend on contacts, and contacts don't depend on addresses, so the table histories are built
in that order. Each read is then answered from the versions that were current at its log position.

History is built only for rows that a call can read or modify; all other rows pass through unchanged.

A token shared by several users resolves to the smallest user id. A logout, new login or deletion
affects only that user's row, so the token then resolves to the next user holding it. If the log includes each
login's ``issued_token``, later calls can use it, so full sessions are replayed from login to logout.
"""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, to_json

from logweir.operators.contacts.accounts import AccountHistory, account_history
from logweir.operators.contacts.auth import GUEST_OPERATIONS, deduplicate_calls
from logweir.operators.contacts.history import (
    RowHistory,
    row_history,
    join_versions_as_of,
)
from logweir.operators.contacts.lifetimes import MIN_POSITION, MAX_POSITION
from logweir.operators.contacts.model import ADDRESS, CONTACT, USER, ContactBook, Entity
from logweir.operators.contacts.search import CHUNK_SIZE, HistorySearch, valid_searches
from logweir.operators.contacts.validation import is_valid
from logweir.operators.joins import hint_shuffle_join, skew_join
from logweir.operators.ordered import Bucketing, build_range_bucketer
from logweir.operators.projection import union_by_name
from logweir.workspace import checkpoint, run_concurrently

# HTTP status code for each outcome.
STATUS_CODES = {
    "ok": 200,
    "invalid": 400,
    "unauthorized": 401,
    "not_found": 404,
    "conflict": 409,
}


class ReplayResult(NamedTuple):
    """The final state of the three tables, and the response to each call.

    ``responses`` has one row per call, with the JSON ``data`` of a single record or the ``total_item`` of a
    list. Items of search pages and address lists are in ``response_items``, so no list has to fit in a single row.
    """

    users: DataFrame
    contacts: DataFrame
    addresses: DataFrame
    responses: DataFrame
    response_items: DataFrame


class _PartialResponses(NamedTuple):
    """The successful calls for one group of operations, and the list items they returned."""

    succeeded: list[DataFrame]
    items: DataFrame


def replay_calls(
    book: ContactBook,
    calls: DataFrame,
    token_secret: str | None = None,
    shelf_size: int = CHUNK_SIZE,
) -> ReplayResult:
    """Apply all calls in ``call_id`` order.

    Logins without an ``issued_token`` get a token derived from ``token_secret``, which defaults to a random value.
    """
    bucket = build_range_bucketer(calls, "call_id")
    referenced_users, passthrough_users = _split(
        book.users, token=calls.select("token"), id=calls.select("body.id")
    )
    accounts = account_history(
        checkpoint(referenced_users), calls, token_secret or secrets.token_hex(), bucket
    )
    calls = checkpoint(
        accounts.authorise(
            deduplicate_calls(calls.drop("issued_token")).withColumn(
                "valid", is_valid()
            )
        )
    )
    authorised_calls = calls.filter("valid AND user_id IS NOT NULL")

    full_scan_user_ids = authorised_calls.filter(
        "operation IN ('search_contacts', 'delete_user')"
    ).select("user_id")
    referenced_contacts, passthrough_contacts = _split(
        book.contacts, id=calls.select("contact_id"), user_id=full_scan_user_ids
    )
    contact_history = row_history(
        checkpoint(referenced_contacts),
        accounts.first_deletions(),
        authorised_calls,
        CONTACT,
        bucket,
    )
    owned_contact_calls = checkpoint(_with_current_contact(calls, contact_history))
    (final_addresses, address_responses), search_responses = run_concurrently(
        calls.sparkSession,
        [
            lambda: _replay_addresses(
                book.addresses,
                owned_contact_calls.filter("valid"),
                contact_history,
                bucket,
            ),
            lambda: _replay_searches(
                authorised_calls, contact_history, bucket, shelf_size
            ),
        ],
    )
    success_responses = [
        *_user_responses(authorised_calls, accounts),
        *_change_responses(contact_history, CONTACT),
        owned_contact_calls.filter("valid AND operation = 'get_contact'").selectExpr(
            "call_id", "to_json(contact) AS data"
        ),
        *address_responses.succeeded,
        *search_responses.succeeded,
    ]
    return ReplayResult(
        users=accounts.final_users()
        .select(*book.users.columns)
        .unionByName(passthrough_users),
        contacts=_current_rows(contact_history.versions, book.contacts).unionByName(
            passthrough_contacts
        ),
        addresses=final_addresses,
        responses=_build_responses(
            calls, owned_contact_calls, union_by_name(success_responses)
        ),
        response_items=address_responses.items.unionByName(search_responses.items),
    )


def _split(
    table: DataFrame, **values_by_column: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into the rows that match the given values in at least one column, and the remaining rows."""
    flagged = table
    for column, values in values_by_column.items():
        match_flags = (
            values.toDF(column).distinct().withColumn(f"named_{column}", lit(True))
        )
        flagged = skew_join(flagged, hint_shuffle_join(match_flags), column, "left")
    is_referenced = coalesce(
        *[f"named_{column}" for column in values_by_column], lit(False)
    )
    return flagged.filter(is_referenced).select(*table.columns), flagged.filter(
        ~is_referenced
    ).select(*table.columns)


def _with_current_contact(calls: DataFrame, contact_history: RowHistory) -> DataFrame:
    """Keep calls whose user owns the contact at call time; add ``contact`` and its deletion position, ``expires``."""
    versions = contact_history.versions.withColumn(
        "contact", CONTACT.public_fields()
    ).selectExpr(
        "id AS contact_id",
        "user_id",
        "valid_from",
        "valid_to",
        "died AS expires",
        "contact",
    )
    return join_versions_as_of(
        calls.drop("expires", "filters"), versions, "contact_id", "user_id"
    ).drop("valid_from", "valid_to")


def _replay_addresses(
    addresses: DataFrame,
    calls: DataFrame,
    contact_history: RowHistory,
    bucket: Bucketing,
) -> tuple[DataFrame, _PartialResponses]:
    parents = contact_history.versions.filter(
        f"valid_from = {MIN_POSITION}"
    ).selectExpr("id AS contact_id", "died AS expires")
    full_scan_contact_ids = calls.select("contact_id").union(
        parents.filter(f"expires < {MAX_POSITION}").select("contact_id")
    )
    referenced_addresses, passthrough_addresses = _split(
        addresses, id=calls.select("address_id"), contact_id=full_scan_contact_ids
    )
    history = row_history(
        checkpoint(referenced_addresses), parents, calls, ADDRESS, bucket
    )
    get_calls = calls.filter("operation = 'get_address'").selectExpr(
        "call_id", "contact_id", "address_id AS id"
    )
    get_responses = join_versions_as_of(
        get_calls, history.versions, "id", "contact_id"
    ).select("call_id", _response_data(ADDRESS))
    list_calls = calls.filter("operation = 'list_addresses'").select(
        "call_id", "contact_id"
    )
    items = checkpoint(
        join_versions_as_of(list_calls, history.versions, "contact_id").select(
            "call_id", "id", _response_data(ADDRESS)
        )
    )
    item_counts = list_calls.join(
        hint_shuffle_join(items.groupBy("call_id").count()), "call_id", "left"
    )
    list_responses = item_counts.selectExpr(
        "call_id", "coalesce(count, 0) AS total_item"
    )
    final_addresses = _current_rows(history.versions, addresses).unionByName(
        passthrough_addresses
    )
    return final_addresses, _PartialResponses(
        [*_change_responses(history, ADDRESS), get_responses, list_responses], items
    )


def _replay_searches(
    calls: DataFrame, contact_history: RowHistory, bucket: Bucketing, shelf_size: int
) -> _PartialResponses:
    searches = valid_searches(calls.filter("operation = 'search_contacts'"))
    search = HistorySearch(searches, contact_history.versions, bucket, shelf_size)
    totals = search.totals().select("call_id", "total_item")
    return _PartialResponses(
        [totals], search.pages().select("call_id", "id", _response_data(CONTACT))
    )


def _user_responses(calls: DataFrame, accounts: AccountHistory) -> list[DataFrame]:
    get_calls = calls.filter("operation = 'get_user'").selectExpr(
        "call_id", "user_id AS id"
    )
    return [
        _upsert_responses(accounts.versions, USER),
        join_versions_as_of(get_calls, accounts.versions, "id").select(
            "call_id", _response_data(USER)
        ),
        accounts.events.filter(
            "operation IN ('login', 'logout', 'delete_user')"
        ).select("call_id"),
    ]


def _change_responses(history: RowHistory, entity: Entity) -> list[DataFrame]:
    return [
        _upsert_responses(history.versions, entity),
        history.accepted.filter("action = 'delete'").select("call_id"),
    ]


def _upsert_responses(versions: DataFrame, entity: Entity) -> DataFrame:
    return versions.filter(f"valid_from > {MIN_POSITION}").select(
        col("valid_from").alias("call_id"), _response_data(entity)
    )


def _response_data(entity: Entity) -> Column:
    return to_json(entity.public_fields()).alias("data")


def _build_responses(
    calls: DataFrame, owned_contact_calls: DataFrame, success_responses: DataFrame
) -> DataFrame:
    # For contact updates, the service looks up the contact before validating fields; otherwise it validates first.
    outcome_sql = f"""CASE
        WHEN succeeded THEN 'ok'
        WHEN user_id IS NULL AND operation NOT IN {GUEST_OPERATIONS} THEN 'unauthorized'
        WHEN operation = 'update_contact' AND has_contact IS NULL THEN 'not_found'
        WHEN NOT valid THEN 'invalid'
        WHEN operation = 'login' THEN 'unauthorized'
        WHEN operation IN ('register_user', 'create_contact') THEN 'conflict'
        WHEN operation = 'create_address' AND has_contact THEN 'conflict'
        ELSE 'not_found' END"""
    status_cases_sql = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in STATUS_CODES.items()
    )
    return (
        calls.join(
            hint_shuffle_join(success_responses.selectExpr("*", "true AS succeeded")),
            "call_id",
            "left",
        )
        .join(
            hint_shuffle_join(
                owned_contact_calls.selectExpr("call_id", "true AS has_contact")
            ),
            "call_id",
            "left",
        )
        .withColumn("outcome", expr(outcome_sql))
        .withColumn("status", expr(f"CASE outcome {status_cases_sql} END"))
        .select(
            "call_id", "operation", "user_id", "status", "outcome", "data", "total_item"
        )
    )


def _current_rows(versions: DataFrame, table: DataFrame) -> DataFrame:
    return versions.filter(f"valid_to = {MAX_POSITION}").select(*table.columns)
