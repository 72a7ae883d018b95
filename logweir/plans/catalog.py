"""Registry of all named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from logweir.plans import (
    contact_changes,
    contact_reads,
    dashboards,
    ingest,
    latency,
    records,
    rollups,
    runs,
    series,
    snapshots,
    traffic,
)

_MODULES = (
    ingest,
    latency,
    rollups,
    traffic,
    records,
    series,
    dashboards,
    runs,
    snapshots,
    contact_reads,
    contact_changes,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
