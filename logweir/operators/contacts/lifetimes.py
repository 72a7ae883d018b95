"""Determine which creates, updates and deletes in an ordered batch succeed, without sequential processing.

A create requires an unused id; an update or delete requires that the caller owns the id. Each outcome
therefore depends on earlier ones, but a hot id may account for a large share of all calls, so its calls
can't be processed in a single task. They are resolved as *lifetimes* (create-to-delete intervals) instead:

1. If a create succeeds, its row exists until the same owner's next delete. This is independent of other
   outcomes, so candidate lifetimes are computed for all creates in parallel.
2. After a lifetime ends, the next create of that id succeeds, regardless of owner. This links each end
   position to one successor lifetime.
3. The actual lifetimes are those reachable from an id's first lifetime. The links are traversed by pointer
   doubling, so n lifetimes of one id take log2(n) iterations.

Positions in the batch are ``call_id`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweir.operators.joins import range_join, hint_shuffle_join, skew_join
from logweir.operators.ordered import Bucketing, with_next
from logweir.workspace import interim_tables, iterate

# Sentinel positions before and after all calls, as SQL literals.
MIN_POSITION = f"{-(2**63)}L"
MAX_POSITION = f"{2**63 - 1}L"

_LIFETIME_STRUCT_SQL = "struct(born, died, owner, created_at)"


def resolve_lifetimes(
    existing: DataFrame, changes: DataFrame, bucket: Bucketing
) -> DataFrame:
    """Return the start (``born``), end (``died``) and ``owner`` of each lifetime of the ids in ``changes``.

    ``existing`` has ``id``, ``owner``, ``created_at`` and ``expires``, the position at which the parent's delete
    cascades to the row. ``changes`` has ``id``, ``owner``, ``expires``, ``call_id``, ``called_at`` and ``action``.
    """

    # Rows with a null ``after`` are the lifetimes resolved so far; the rest are successor links.
    def pointer_doubling_step(state: DataFrame) -> DataFrame:
        return state.filter("after IS NULL").unionByName(
            _advance_lifetimes(state, state.filter("after IS NOT NULL"))
        )

    with interim_tables(changes.sparkSession) as materialize:
        candidates = materialize(_candidate_lifetimes(existing, changes, bucket))
        first_lifetimes = candidates.groupBy("id").agg(
            expr(f"min({_LIFETIME_STRUCT_SQL}) AS life")
        )
        initial_state = first_lifetimes.unionByName(
            _next_lifetimes(candidates, bucket), allowMissingColumns=True
        )
        resolved = iterate(
            initial_state,
            pointer_doubling_step,
            lambda state: state.filter("after IS NOT NULL").isEmpty(),
        )
    return resolved.select("id", "life.*")


def accepted_changes(changes: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Return the successful changes, each joined to the lifetime it starts, updates or ends."""
    intervals = lifetimes.selectExpr(
        "*", f"if(died = {MAX_POSITION}, died, died + 1) AS gone"
    )
    matched_changes = range_join(
        changes, intervals, ["id", "owner"], "call_id", "born", "gone"
    )
    return matched_changes.filter("action != 'create' OR call_id = born").drop("gone")


def _candidate_lifetimes(
    existing: DataFrame, changes: DataFrame, bucket: Bucketing
) -> DataFrame:
    referenced_rows = existing.join(
        hint_shuffle_join(changes.select("id").distinct()), "id", "left_semi"
    )
    initial_creates = referenced_rows.selectExpr(
        "*", f"{MIN_POSITION} AS call_id", "'create' AS action"
    )
    creates_and_deletes = changes.filter("action != 'update'").withColumnRenamed(
        "called_at", "created_at"
    )
    events = initial_creates.unionByName(
        creates_and_deletes.select(*initial_creates.columns)
    )
    next_delete = {"deleted": expr("if(action = 'delete', call_id, NULL)")}
    return (
        with_next(
            events, next_delete, ["id", "owner"], ["call_id"], bucket(col("call_id"))
        )
        .filter("action = 'create'")
        .selectExpr(
            "id",
            "call_id AS born",
            "least(deleted, expires) AS died",
            "owner",
            "created_at",
        )
    )


def _next_lifetimes(candidates: DataFrame, bucket: Bucketing) -> DataFrame:
    """Link each candidate end position (``after``) to the next candidate lifetime (``life``) of the same id."""
    starts = candidates.selectExpr(
        "id", "born AS position", f"{_LIFETIME_STRUCT_SQL} AS begins"
    )
    ends = (
        candidates.filter(f"died < {MAX_POSITION}")
        .selectExpr("id", "died AS position")
        .distinct()
    )
    events = starts.unionByName(ends, allowMissingColumns=True)
    return (
        with_next(
            events,
            {"life": col("begins")},
            ["id"],
            ["position"],
            bucket(col("position")),
        )
        .filter("begins IS NULL AND life IS NOT NULL")
        .selectExpr("id", "position AS after", "life")
    )


def _advance_lifetimes(state: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each row's ``life`` with the lifetime linked from its end position, dropping rows with no link."""
    ends = state.withColumn("ended", col("life.died")).drop("life")
    return skew_join(
        ends,
        hint_shuffle_join(links.withColumnRenamed("after", "ended")),
        ["id", "ended"],
    ).select(*state.columns)
