"""Authenticate calls by resolving their tokens to users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweir.operators.joins import skew_join

GUEST_OPERATIONS = ("register_user", "login")
MAX_TOKEN_LENGTH = 100


def deduplicate_calls(calls: DataFrame, *operations: str) -> DataFrame:
    """Filter calls to ``operations``, if any are given, and deduplicate them by ``call_id``."""
    filtered = calls.filter(col("operation").isin(*operations)) if operations else calls
    return filtered.dropDuplicates(["call_id"])


def token_holders(users: DataFrame) -> DataFrame:
    """Map each valid ``token`` to its ``user_id`` and ``user_name``.

    Empty tokens are invalid because logging out sets the token to the empty string. A token shared by several
    users resolves to the smallest id.
    """
    return (
        users.filter(f"length(token) BETWEEN 1 AND {MAX_TOKEN_LENGTH}")
        .groupBy("token")
        .agg(expr("min(id) AS user_id"), expr("min_by(name, id) AS user_name"))
    )


def with_user(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Add each call's ``user_id`` and ``user_name``; both are null if its token matches no user."""
    return skew_join(calls, token_holders(users), "token", "left")


def user_calls(calls: DataFrame, users: DataFrame, *operations: str) -> DataFrame:
    """Return the deduplicated calls for the given operations, left-joined to their users."""
    return with_user(deduplicate_calls(calls, *operations), users)


def resolve_tokens(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Return each call's ``status`` (``guest``, ``ok`` or ``unauthorized``), plus the user for ``ok`` calls."""
    is_guest_sql = f"operation IN {GUEST_OPERATIONS}"
    return user_calls(calls, users).selectExpr(
        "call_id",
        "operation",
        f"CASE WHEN {is_guest_sql} THEN 'guest' WHEN user_id IS NULL THEN 'unauthorized' ELSE 'ok' END AS status",
        f"if({is_guest_sql}, NULL, user_id) AS user_id",
        f"if({is_guest_sql}, NULL, user_name) AS user_name",
    )
