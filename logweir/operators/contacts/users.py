"""Batch user registration and name and password updates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from logweir.operators.contacts.auth import deduplicate_calls, user_calls
from logweir.operators.contacts.model import ContactBook
from logweir.operators.contacts.validation import is_valid


class UserChanges(NamedTuple):
    """The updated users table, and the rejected calls with their ``reason``."""

    users: DataFrame
    refused: DataFrame


def first_registrations(registrations: DataFrame) -> DataFrame:
    """Build a user row from the earliest registration for each id, including its ``call_id``."""
    return (
        registrations.groupBy("body.id")
        .agg(
            expr(
                "min(struct(call_id, called_at, body.password, body.name)) AS earliest"
            )
        )
        .selectExpr(
            "id",
            "earliest.password",
            "earliest.name",
            "string(NULL) AS token",
            "earliest.called_at AS created_at",
            "earliest.called_at AS updated_at",
            "earliest.call_id",
        )
    )


def register_users(book: ContactBook, calls: DataFrame) -> UserChanges:
    """Insert the first valid registration for each unused id; reject the rest as ``invalid`` or ``conflict``."""
    requests = deduplicate_calls(calls, "register_user").withColumn(
        "valid", is_valid("register_user")
    )
    inserted = first_registrations(requests.filter("valid")).join(
        book.users, "id", "left_anti"
    )
    rejected_calls = requests.join(inserted, "call_id", "left_anti").selectExpr(
        "call_id", "operation", "if(valid, 'conflict', 'invalid') AS reason"
    )
    return UserChanges(book.users.unionByName(inserted.drop("call_id")), rejected_calls)


def patch_users(book: ContactBook, calls: DataFrame) -> UserChanges:
    """Apply partial updates in call order; an empty name or password leaves that field unchanged.

    Updates are last-write-wins per field, so each user's calls aggregate to one row without a window function.
    """
    rejection_reason = when(isnull("user_id"), "unauthorized").when(
        ~is_valid("patch_user"), "invalid"
    )
    requests = user_calls(calls, book.users, "patch_user").withColumn(
        "reason", rejection_reason
    )
    patches = (
        requests.filter("reason IS NULL")
        .groupBy(col("user_id").alias("id"))
        .agg(
            expr(
                "max_by(body.name, call_id) FILTER (WHERE body.name != '') AS new_name"
            ),
            expr(
                "max_by(body.password, call_id) FILTER (WHERE body.password != '') AS new_password"
            ),
            expr("max_by(called_at, call_id) AS new_updated_at"),
        )
    )
    patched_users = book.users.join(patches, "id", "left").withColumns(
        {
            field: coalesce(f"new_{field}", field)
            for field in ("name", "password", "updated_at")
        }
    )
    rejected_calls = requests.filter("reason IS NOT NULL").select(
        "call_id", "operation", "reason"
    )
    return UserChanges(patched_users.select(*book.users.columns), rejected_calls)
