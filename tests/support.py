"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from mappings or tuples. ``schema`` is a table name or DDL; omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a schema, as accepted by :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def append_parquet_file(
    directory: Path, rows: Iterable[Mapping | Sequence], schema: str
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    staging_path = directory / ".incoming"
    pq.write_table(create_arrow_table(rows, schema), staging_path)
    staging_path.rename(directory / f"{len(list(directory.iterdir())):04d}.parquet")
    return str(directory)


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(entry.name)
        for entry in (checkpoint_dir / "commits").iterdir()
        if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as deterministically sorted tuples, with timestamps in UTC."""
    return sorted((tuple(row.values()) for row in collect_records(df)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to nine significant digits."""
    if isinstance(expected, DataFrame):
        expected = collect_sorted_tuples(expected.select(*actual.columns))
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row!r:.900}, expected {expected_row!r:.900}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, column types and rows match DuckDB's result for ``sql`` on the same tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual.columns == list(expected.columns)
    for (name, spark_type), sql_type in zip(actual.dtypes, expected.types):
        if not spark_type.startswith("array"):
            assert str(sql_type).startswith(
                _SQL_TYPES.get(spark_type, spark_type.upper())
            ), f"{name} is {spark_type}, not {sql_type}"
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df`` itself, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows_with_column(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


@contextmanager
def broadcast_joins(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the broadcast joins planned for the block's Parquet writes when every table fits the broadcast threshold."""
    joins = []
    original_parquet = DataFrameWriter.parquet

    def record_joins_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        joins.extend(re.findall(r"Broadcast\w+Join .*", get_physical_plan(writer._df)))
        original_parquet(writer, *args, **kwargs)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000p"}):
        with patch.object(DataFrameWriter, "parquet", record_joins_and_write):
            yield joins
