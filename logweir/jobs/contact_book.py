"""Apply batches of API calls to a stored contact book."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from logweir.operators.contacts.model import ContactBook
from logweir.sources.results import Edition, ResultFolder
from logweir.workspace import run_concurrently

# Takes the contact book and the API calls, and returns a named tuple of updated tables and any reports.
ChangeFunction = Callable[[ContactBook, DataFrame], NamedTuple]


def load_current_book(base_book: ContactBook, snapshot: Edition) -> ContactBook:
    """Return ``base_book`` with each updated table replaced by its version in ``snapshot``."""
    return base_book._replace(
        **{
            name: snapshot.read(name)
            for name in ContactBook._fields
            if name in snapshot
        }
    )


def apply_calls(
    change_fn: ChangeFunction, base_book: ContactBook, calls: DataFrame, output: str
) -> Edition:
    """Apply ``change_fn`` to the current contact book in ``output`` and publish the resulting tables atomically.

    A failed run leaves the previous tables in place. Contact book tables are overwritten and reports are appended to.
    Each call is processed exactly once regardless of batching, because a replayed delete could affect the next holder
    of a shared token. The whole batch is rejected if it reuses an already applied id for a different call.
    """
    results = ResultFolder(calls.sparkSession, output)
    ledger = f"calls_of_{change_fn.__name__}"
    snapshot = results.current()
    content_hash = xxhash64(to_json(struct(*sorted(calls.columns))))
    if ledger in snapshot:
        applied = snapshot.read(ledger)
        if (
            conflicts := calls.join(applied, "call_id")
            .filter(content_hash != col("content"))
            .select("call_id")
            .head(5)
        ):
            raise ValueError(
                f"Other calls were already applied under ids such as {[row.call_id for row in conflicts]}."
            )
        calls = calls.join(applied, "call_id", "left_anti")
        if calls.isEmpty():
            return snapshot

    tables = change_fn(load_current_book(base_book, snapshot), calls)._asdict()
    tables[ledger] = calls.select("call_id", content_hash.alias("content")).distinct()
    with results.next_edition() as staged:
        writes = [
            partial(
                staged.replace if name in ContactBook._fields else staged.append,
                name,
                df,
            )
            for name, df in tables.items()
        ]
        run_concurrently(calls.sparkSession, writes)
    return staged
