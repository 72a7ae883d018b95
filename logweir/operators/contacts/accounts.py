"""Reconstruct user and token history from a call log.

A login requires the current password, changing a password requires a token, and tokens are issued by logins. This
circular dependency is solved for all users at once by fixed-point iteration. Each logout, patch and deletion is first
attributed to the user its token was intended for. Each iteration builds every account's history from that attribution,
then resolves the tokens against the history to refine it. An outcome depends only on earlier calls, so the fixed point
matches the result of processing the calls sequentially.

Convergence takes one iteration, plus one per step in the longest chain of dependent misattributions. Well-behaved
sessions add no iterations, however many a user has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    max_by,
    sha2,
    when,
)

from logweir.operators.contacts.auth import (
    GUEST_OPERATIONS,
    MAX_TOKEN_LENGTH,
    deduplicate_calls,
    token_holders,
)
from logweir.operators.contacts.history import join_versions_as_of
from logweir.operators.contacts.lifetimes import MIN_POSITION, MAX_POSITION
from logweir.operators.contacts.validation import is_valid
from logweir.operators.joins import (
    split_into_dyadic_intervals,
    hint_shuffle_join,
    skew_join,
)
from logweir.operators.ordered import Bucketing, with_next, with_previous
from logweir.workspace import checkpoint, interim_tables, rolling_checkpoint

_SIGNED_OPERATIONS = ("logout", "patch_user", "delete_user")
_CARRIED_FIELDS = ("name", "password", "created_at")


class AccountHistory(NamedTuple):
    """The history of all user accounts.

    ``events`` holds one ``snapshot`` event per pre-existing user, followed by the account calls that took effect.
    ``versions`` holds the user rows over time, without tokens. ``holdings`` holds each ``token``'s ownership intervals.
    """

    events: DataFrame
    versions: DataFrame
    holdings: DataFrame

    def authorise(self, calls: DataFrame) -> DataFrame:
        """Replace each call's token with its ``user_id`` as of that call; ``expires`` is when that user is deleted."""
        callers = _resolve_callers(
            calls.filter(f"operation NOT IN {GUEST_OPERATIONS}"), self.holdings
        )
        joined = calls.drop("token").join(hint_shuffle_join(callers), "call_id", "left")
        return joined.withColumn("expires", expr(f"coalesce(expires, {MAX_POSITION})"))

    def first_deletions(self) -> DataFrame:
        """Return each deleted ``user_id``'s first deletion call as ``expires``. Everything it owned expires with it."""
        deletions = self.events.filter("operation = 'delete_user'")
        return deletions.groupBy(col("id").alias("user_id")).agg(
            F.min("call_id").alias("expires")
        )

    def final_users(self) -> DataFrame:
        """Return the users table after the last call."""
        tokens = (
            _token_changes(self.events)
            .groupBy("id")
            .agg(max_by("token", "call_id").alias("token"))
        )
        return self.versions.filter(f"valid_to = {MAX_POSITION}").join(
            hint_shuffle_join(tokens), "id"
        )


def account_history(
    users: DataFrame, calls: DataFrame, token_secret: str, bucket: Bucketing
) -> AccountHistory:
    """Apply the valid registrations, logins, logouts, patches and user deletions in ``calls``.

    A login assigns the call's ``issued_token`` to its user. If the log has none, one is derived from ``token_secret``.
    A token shared by several users resolves to the smallest id, then to the next smallest once that user releases it.
    """
    spark = calls.sparkSession
    checkpoint_attributed, checkpoint_events, checkpoint_holdings = (
        rolling_checkpoint(spark) for _ in range(3)
    )
    snapshot = users.selectExpr(
        "*", f"{MIN_POSITION} AS call_id", "'snapshot' AS operation"
    )
    with interim_tables(spark) as interim:
        requests = interim(_valid_account_requests(calls, token_secret))
        base_events = snapshot.unionByName(
            requests.filter(f"operation IN {GUEST_OPERATIONS}").drop("sent_token")
        )
        token_requests = requests.filter(f"operation IN {_SIGNED_OPERATIONS}").drop(
            "id"
        )
        intended_holders = token_holders(base_events).selectExpr(
            "token AS sent_token", "user_id AS id"
        )
        attributed, converged = (
            checkpoint_attributed(
                skew_join(
                    token_requests,
                    hint_shuffle_join(intended_holders),
                    "sent_token",
                    "left",
                )
            ),
            False,
        )
        while not converged:
            events = base_events.unionByName(
                attributed.filter("id IS NOT NULL").select(*base_events.columns)
            )
            events = checkpoint_events(_drop_duplicate_registrations(events, bucket))
            events = checkpoint_events(_drop_failed_logins(events, bucket))
            holdings = checkpoint_holdings(_holdings(events, bucket))
            holdings = checkpoint_holdings(_resolve_shared_tokens(holdings))
            callers = _resolve_callers(
                attributed.selectExpr("call_id", "sent_token AS token"), holdings
            )
            resolved = attributed.join(hint_shuffle_join(callers), "call_id", "left")
            attributed = checkpoint_attributed(
                resolved.selectExpr(
                    *token_requests.columns,
                    "user_id AS id",
                    "user_id <=> id AS confirmed",
                )
            )
            converged = attributed.filter("NOT confirmed").isEmpty()
    return AccountHistory(
        events, checkpoint(_build_user_versions(events, bucket)), holdings
    )


def _valid_account_requests(calls: DataFrame, token_secret: str) -> DataFrame:
    """Return the valid account calls with the fields each would write. Logins carry the attempted password."""
    operations = (*GUEST_OPERATIONS, *_SIGNED_OPERATIONS)
    issued_token = sha2(concat_ws(":", lit(token_secret), "call_id", "body.id"), 256)
    if "issued_token" in calls.columns:
        issued_token = coalesce("issued_token", issued_token)
    return (
        deduplicate_calls(calls.filter(is_valid(*operations)), *operations)
        .withColumn("issued_token", issued_token)
        .selectExpr(
            "call_id",
            "operation",
            "token AS sent_token",
            "body.id",
            "CASE operation WHEN 'delete_user' THEN '' WHEN 'logout' THEN NULL ELSE nullif(body.password, '') END"
            " AS password",
            "nullif(body.name, '') AS name",
            "CASE operation WHEN 'login' THEN issued_token WHEN 'logout' THEN '' END AS token",
            "if(operation = 'register_user', called_at, NULL) AS created_at",
            "called_at AS updated_at",
        )
    )


def _user_window_args(bucket: Bucketing) -> dict:
    return {"keys": ["id"], "order": ["call_id"], "bucket": bucket(col("call_id"))}


def _drop_duplicate_registrations(events: DataFrame, bucket: Bucketing) -> DataFrame:
    """Drop registrations for an id already in use. An id is in use after any registration, even a rejected one."""
    in_use_sql = "if(operation IN ('snapshot', 'register_user', 'delete_user'), operation != 'delete_user', NULL)"
    annotated = with_previous(
        events, {"taken": expr(in_use_sql)}, **_user_window_args(bucket)
    )
    return annotated.filter("operation != 'register_user' OR taken IS NOT TRUE").drop(
        "taken"
    )


def _drop_failed_logins(events: DataFrame, bucket: Bucketing) -> DataFrame:
    """Drop logins with the wrong password. A deletion sets an empty password, which no login can match."""
    stored_password = expr("if(operation = 'login', NULL, password)")
    annotated = with_previous(
        events, {"expected": stored_password}, **_user_window_args(bucket)
    )
    return annotated.filter("operation != 'login' OR password = expected").drop(
        "expected"
    )


def _token_changes(events: DataFrame) -> DataFrame:
    return events.filter("operation != 'patch_user'").select(
        "id", "call_id", "operation", "token"
    )


def _holdings(events: DataFrame, bucket: Bucketing) -> DataFrame:
    """Return each valid token's ``holder`` and validity interval, which includes the call that revokes it."""
    end_columns = {
        "replaced": col("call_id"),
        "deleted": expr("if(operation = 'delete_user', call_id, NULL)"),
    }
    return (
        with_next(_token_changes(events), end_columns, **_user_window_args(bucket))
        .filter(f"length(token) BETWEEN 1 AND {MAX_TOKEN_LENGTH}")
        .selectExpr(
            "token",
            "struct(id AS user_id, deleted AS expires) AS holder",
            "call_id AS valid_from",
            f"coalesce(try_add(replaced, 1), {MAX_POSITION}) AS valid_to",
        )
    )


def _resolve_shared_tokens(holdings: DataFrame) -> DataFrame:
    """Split the holdings of shared tokens into dyadic intervals and keep the smallest holder per interval.

    Each call then joins to at most 64 holdings, even if a third of all users share its token.
    """
    shared_flags = holdings.groupBy("token").agg(
        expr("min(holder.user_id) != max(holder.user_id) AS shared")
    )
    full_interval = expr("array(struct(valid_from, valid_to))")
    intervals = when(
        col("shared"), split_into_dyadic_intervals("valid_from", "valid_to")
    ).otherwise(full_interval)
    exploded = skew_join(holdings, hint_shuffle_join(shared_flags), "token").select(
        "token", "holder", inline(intervals)
    )
    return exploded.groupBy("token", "valid_from", "valid_to").agg(
        F.min("holder").alias("holder")
    )


def _resolve_callers(calls: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the ``user_id`` for each call with an active token, and when that user ``expires``, if ever."""
    matched = join_versions_as_of(calls.select("call_id", "token"), holdings, "token")
    return (
        matched.groupBy("call_id")
        .agg(F.min("holder").alias("holder"))
        .select("call_id", "holder.*")
    )


def _build_user_versions(events: DataFrame, bucket: Bucketing) -> DataFrame:
    """Build one version per snapshot, registration and patch, forward-filling the fields a patch omits."""
    writes = events.filter("operation NOT IN ('login', 'logout')")
    lag_columns = {f"earlier_{field}": col(field) for field in _CARRIED_FIELDS}
    lagged = with_previous(writes, lag_columns, **_user_window_args(bucket))
    return (
        with_next(lagged, {"replaced": col("call_id")}, **_user_window_args(bucket))
        .filter("operation != 'delete_user'")
        .selectExpr(
            "id",
            *[
                f"coalesce({field}, earlier_{field}) AS {field}"
                for field in _CARRIED_FIELDS
            ],
            "updated_at",
            "call_id AS valid_from",
            f"coalesce(replaced, {MAX_POSITION}) AS valid_to",
        )
    )
