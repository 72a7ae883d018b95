"""Input table schemas and readers. Table ``x`` is stored at ``<data_dir>/x.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.operators.contacts.model import ContactBook
from logweir.sources.files import Location, escape_glob

SCHEMAS = {
    "stored_logs": """
        log_time TIMESTAMP, ip STRING, http_method STRING, response_time DOUBLE, url STRING,
        param STRING, protocol STRING, response_code INT, response_byte INT, user_agent STRING,
        ingestion_time TIMESTAMP""",
    "access_lines": "topic_partition INT, topic_offset BIGINT, arrived_at TIMESTAMP, line STRING",
    "request_records": "record_id BIGINT, payload STRING",
    "metric_samples": "metric STRING, labels MAP<STRING, STRING>, ts TIMESTAMP, sample_value DOUBLE",
    "scrape_pages": """
        scrape_id BIGINT, job STRING, instance STRING, scraped_at TIMESTAMP, body_format STRING,
        body STRING""",
    "container_stats": """
        run STRING, epoch_s BIGINT, container STRING, cpu_perc STRING, mem_usage STRING,
        mem_perc STRING, net_io STRING, block_io STRING, pids BIGINT""",
    "load_results": """
        run STRING, epoch_s BIGINT, requests_sent BIGINT, http_status STRING, response_time_ms BIGINT""",
    "run_lines": "run STRING, file_path STRING, line_no BIGINT, line STRING",
    "app_users": "id STRING, password STRING, name STRING, token STRING, created_at BIGINT, updated_at BIGINT",
    "contacts": """
        id STRING, first_name STRING, last_name STRING, email STRING, phone STRING, user_id STRING,
        created_at BIGINT, updated_at BIGINT""",
    "addresses": """
        id STRING, contact_id STRING, street STRING, city STRING, province STRING, postal_code STRING,
        country STRING, created_at BIGINT, updated_at BIGINT""",
    "api_calls": """
        call_id BIGINT, called_at BIGINT, operation STRING, token STRING, contact_id STRING,
        address_id STRING,
        body STRUCT<id STRING, password STRING, name STRING, first_name STRING, last_name STRING,
            email STRING, phone STRING, street STRING, city STRING, province STRING,
            postal_code STRING, country STRING>,
        filters STRUCT<name STRING, email STRING, phone STRING, page INT, size INT>""",
}
SCHEMAS["session_calls"] = f"{SCHEMAS['api_calls']}, issued_token STRING"

# Approximate size limit per micro-batch, regardless of how large the backlog is.
MAX_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_as(spark, table_path(data_dir, name), name)


def read_contact_book(spark: SparkSession, data_dir: str) -> ContactBook:
    """Read the users, contacts and addresses tables from ``data_dir``."""
    return ContactBook(
        *(
            read_table(spark, data_dir, name)
            for name in ("app_users", "contacts", "addresses")
        )
    )


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the named table's schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the files that Spark would read under ``paths``, with their ``path`` and ``_metadata`` fields."""
    files_df = spark.read.load(
        [escape_glob(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        "path",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet files or directories without glob expansion. ``paths`` may be empty."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def stream_with_table_schema(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first, using the named table's schema."""
    return stream_files(spark, path, SCHEMAS[name], max_files)


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first, using the given schema."""
    if Location(spark, path).is_file():
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(**file_stream_options(max_files))
    return reader.parquet(path, recursiveFileLookup=True)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    return stream_with_table_schema(spark, table_path(data_dir, name), name)


def file_stream_options(max_files: int | None) -> dict[str, object]:
    """Return file source options that limit micro-batch size and accept files of any age.

    By default Spark silently skips new files that are over a week older than the latest file it has seen.
    """
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return {"maxFileAge": "36500d", **limit}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
