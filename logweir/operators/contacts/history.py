"""Build row version history (SCD Type 2) from a call log.

A *version* is a row with ``valid_from`` and ``valid_to``: the call that wrote it and the call that
replaced or deleted it. Calls can then be answered in any order with an as-of join on their log position.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweir.operators.contacts.changes import calls_to_changes, written_row_sql
from logweir.operators.contacts.lifetimes import (
    MIN_POSITION,
    MAX_POSITION,
    accepted_changes,
    resolve_lifetimes,
)
from logweir.operators.contacts.model import Entity
from logweir.operators.joins import range_join, hint_shuffle_join, skew_join
from logweir.operators.ordered import Bucketing, with_next
from logweir.workspace import checkpoint


class RowHistory(NamedTuple):
    """A table's versions, each with its row's deletion position (``died``), and the ``accepted`` changes."""

    versions: DataFrame
    accepted: DataFrame


def join_versions_as_of(calls: DataFrame, versions: DataFrame, *keys: str) -> DataFrame:
    """Join each call on ``keys`` to the versions that are current immediately after the call is applied."""
    return range_join(calls, versions, keys, "call_id", "valid_from", "valid_to")


def row_history(
    table: DataFrame,
    parents: DataFrame,
    calls: DataFrame,
    entity: Entity,
    bucket: Bucketing,
) -> RowHistory:
    """Build the contact or address history by applying the changes from valid, authorised calls.

    ``parents`` and ``calls`` have an ``expires`` column: the position at which a parent's delete cascades to its rows.
    """
    table = skew_join(
        table,
        hint_shuffle_join(parents.filter(f"expires < {MAX_POSITION}")),
        entity.parent,
        "left",
    )
    table = table.withColumn("expires", expr(f"coalesce(expires, {MAX_POSITION})"))
    changes = calls_to_changes(
        calls.filter(col("operation").isin(*entity.changes)), entity, "expires"
    )
    existing = table.selectExpr(
        "id", f"{entity.parent} AS owner", "created_at", "expires"
    )
    accepted = checkpoint(
        accepted_changes(changes, resolve_lifetimes(existing, changes, bucket))
    )

    initial_end_positions = (
        accepted.filter(f"born = {MIN_POSITION}")
        .groupBy("id")
        .agg(expr("min(call_id) AS replaced"), expr("min(died) AS died"))
    )
    initial_versions = table.join(
        hint_shuffle_join(initial_end_positions), "id", "left"
    ).selectExpr(
        "* EXCEPT (expires, replaced, died)",
        f"{MIN_POSITION} AS valid_from",
        "least(replaced, expires) AS valid_to",
        "least(died, expires) AS died",
    )
    upserts = accepted.filter("action != 'delete'")
    position = col("call_id")
    new_versions = with_next(
        upserts, {"replaced": position}, ["id"], ["call_id"], bucket(position)
    ).selectExpr(
        *written_row_sql(entity),
        "call_id AS valid_from",
        "least(replaced, died) AS valid_to",
        "died",
    )
    return RowHistory(checkpoint(initial_versions.unionByName(new_versions)), accepted)
