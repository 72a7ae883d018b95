"""Run the named queries and the long-running jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from logweir.jobs import upkeep
from logweir.jobs.backfill import backfill_log_table
from logweir.jobs.runs import compare_run_folders, import_run_folders
from logweir.operators.logs.sql import sql_over_logs
from logweir.plans.catalog import QUERIES, Query
from logweir.session import build_session
from logweir.sources.database import LogDatabase
from logweir.sources.log_files import read_log_files
from logweir.sources.log_table import follow_logs
from logweir.sources.results import ResultFolder
from logweir.sources.tables import read_as, stream_with_table_schema
from logweir.streaming import ingest, metrics, rollups

# What ``maintain`` can keep current from the log table, and from the sample table.
_FROM_LOGS = {
    "minute-rollups": rollups.start_minute_rollups,
    "live-totals": rollups.start_live_totals,
}
_FROM_SAMPLES = {
    "counter-rates": metrics.start_counter_rates,
    "level-changes": metrics.start_level_changes,
}
_MAINTAINED = _FROM_LOGS | _FROM_SAMPLES

# How to read the text of a query's parameter, by its declared type. Other types can only be given from Python.
_READERS = {
    "str": str,
    "int": int,
    "datetime": datetime.fromisoformat,
    "Mapping": json.loads,
}

_LOCATIONS = {
    "baseline": "the baseline run's folder",
    "candidate": "the candidate run's folder",
    "data": "folder that holds the tables as <name>.parquet",
    "input": "Parquet folder to follow",
    "logs": "access-log files, as a folder or a pattern",
    "output": "folder for the tables that the job writes",
    "progress": "folder in which the stream keeps its progress",
    "quarantine": "folder for lines that can't be stored",
    "runs": "folder with one sub-folder per run",
    "table": "the log table's folder, or its name in the database",
    "topic": "kafka://host:port/name, or a folder that stands in for the topic",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    print(
        "".join(f"{name:30} {query.summary}\n" for name, query in QUERIES.items()),
        end="",
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    query = QUERIES[arguments.query]
    settings = [
        *arguments.set,
        *([f"output={arguments.output}"] if arguments.output else []),
    ]
    parameters = _parse_query_parameters(query, settings)
    _save_or_show(query.run(build_session(), arguments.data, **parameters), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    """Run SQL over log files, which it sees as raw_logs(line) with the function parse_log."""
    _save_or_show(
        sql_over_logs(
            read_log_files(build_session(), arguments.logs), arguments.statement
        ),
        arguments,
    )


def _show(arguments: argparse.Namespace) -> None:
    """Read a table that a job published."""
    edition = ResultFolder(build_session(), arguments.output).current()
    if arguments.table not in edition:
        raise SystemExit(
            f"There is no table {arguments.table!r}; there are: {', '.join(edition) or 'none'}."
        )
    _save_or_show(edition.read(arguments.table), arguments)


def _ship(arguments: argparse.Namespace) -> None:
    """Publish the lines of rotated log files to the topic."""
    job = ingest.start_shipping(
        build_session(),
        arguments.logs,
        arguments.topic,
        arguments.progress,
        arguments.follow,
    )
    job.awaitTermination()


def _ingest(arguments: argparse.Namespace) -> None:
    """Store the topic's messages in the log table."""
    shared = {
        name: getattr(arguments, name)
        for name in ("topic", "quarantine", "progress", "follow")
    }
    if arguments.jdbc_url:
        password = (
            arguments.jdbc_password_file
            and arguments.jdbc_password_file.read_text().removesuffix("\n")
        )
        access = (arguments.jdbc_user, password, arguments.jdbc_driver)
        database = LogDatabase(
            arguments.jdbc_url, arguments.table, *access, arguments.jdbc_columns
        )
        job = ingest.start_database_ingest(build_session(), database=database, **shared)
    else:
        monitor = ingest.console_sink if arguments.print else None
        job = ingest.start_ingest(
            build_session(), table=arguments.table, monitor=monitor, **shared
        )
    job.awaitTermination()


def _backfill(arguments: argparse.Namespace) -> None:
    """Load a backlog of lines into the log table in one batch."""
    spark = build_session()
    read = (
        partial(read_as, name="access_lines") if arguments.parquet else read_log_files
    )
    lines = read(spark, arguments.logs)
    backfill_log_table(lines, arguments.table, arguments.quarantine)


def _maintain(arguments: argparse.Namespace) -> None:
    """Keep derived tables current from the log table or the sample table."""
    if arguments.tables in _FROM_LOGS:
        rows = follow_logs(build_session(), arguments.input, arguments.progress)
    else:
        rows = stream_with_table_schema(
            build_session(), arguments.input, "metric_samples"
        )
    start = _MAINTAINED[arguments.tables]
    start(
        rows, arguments.output, arguments.progress, follow=arguments.follow
    ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Merge the log table's small files."""
    upkeep.compact_log_table(
        build_session(), arguments.table, arguments.target_mb * 1024**2, arguments.date
    )


def _recover(arguments: argparse.Namespace) -> None:
    """Move the quarantined lines that a more lenient check accepts into the log table."""
    upkeep.recover_quarantined_lines(
        build_session(), arguments.quarantine, arguments.table
    )


def _import_runs(arguments: argparse.Namespace) -> None:
    """Turn the collectors' run folders into the run tables of a data folder."""
    import_run_folders(build_session(), arguments.runs, arguments.data)


def _compare(arguments: argparse.Namespace) -> None:
    """Compare two run folders."""
    written = compare_run_folders(
        build_session(), arguments.baseline, arguments.candidate, arguments.output
    )
    _save_or_show(written.read("comparison").drop("test").orderBy("measure"), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], *locations: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for location in locations:
            added.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        if "progress" in locations:
            added.add_argument(
                "--follow", action="store_true", help="keep waiting for new input"
            )
        return added

    add(_list)
    run = add(_run, "data")
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("--output", help=_LOCATIONS["output"])
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    sql = add(_sql, "logs")
    sql.add_argument("statement")
    compare = add(_compare, "baseline", "candidate", "output")
    show = add(_show, "output")
    show.add_argument("table")
    for answering in (run, sql, compare, show):
        answering.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        answering.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    add(_ship, "logs", "topic", "progress")
    storing = add(_ingest, "topic", "table", "quarantine", "progress")
    storing.add_argument("--jdbc-user")
    storing.add_argument(
        "--jdbc-password-file", type=Path, help="a local file that holds the password"
    )
    storing.add_argument(
        "--jdbc-driver", help="the JDBC class, if the address doesn't settle it"
    )
    storing.add_argument(
        "--jdbc-columns",
        type=json.loads,
        default={},
        help='other names, as {"log_time": "time"}',
    )
    target = storing.add_mutually_exclusive_group()
    target.add_argument("--jdbc-url", help="store in this database instead of a folder")
    target.add_argument(
        "--print", action="store_true", help="also print the first rows of each batch"
    )
    backfill = add(_backfill, "logs", "table", "quarantine")
    backfill.add_argument(
        "--parquet", action="store_true", help="the logs are a table of topic messages"
    )
    add(_maintain, "input", "output", "progress").add_argument(
        "tables", choices=_MAINTAINED
    )
    compact = add(_compact, "table")
    compact.add_argument(
        "--target-mb",
        type=int,
        default=upkeep.TARGET_FILE_BYTES // 1024**2,
        help="size of a file",
    )
    compact.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="only this date; may be repeated",
    )
    add(_recover, "quarantine", "table")
    add(_import_runs, "runs", "data")
    return parser


def _parse_query_parameters(query: Query, settings: Sequence[str]) -> dict[str, object]:
    optional = [
        each
        for each in inspect.signature(query.run).parameters.values()
        if each.default is not each.empty
    ]
    types = {each.name: re.match(r"\w+", each.annotation)[0] for each in optional}
    readers = {name: _READERS[kind] for name, kind in types.items() if kind in _READERS}
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in readers:
            raise SystemExit(
                f"The query has no parameter {name!r}; it takes: {', '.join(readers) or 'none'}."
            )
        parameters[name] = readers[name](text)
    return parameters


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)
