"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logweir.sources.tables import table_path
from tests.support import create_df

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns.
_CONFLICTING_COLUMNS = [
    "doc",
    "doc_rank",
    "DOC_TAG",
    "key",
    "line",
    "digest",
    "size",
    "root",
    "fingerprint",
    "score",
    "spans",
    "verdict",
    "start",
    "part",
    "row",
    "word",
    "n_words",
    "first",
    "removed",
    "a.b",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate random text that shares no long word sequence with text from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ka", "lo", "mé", "ru", "ti", "ven", "os", "Na"], k=3))
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null or blank text, unusual characters, null or extreme ids, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "One"),
        (9005, "ÉCOLE İstanbul  日本語 😀\x00\x1f it's\r\nA-b,c\u0085d\n\n"),
        (9006, generate_text(9006, 60, 30)),
        (9006, generate_text(9006, 60, 30)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9008, 60)),
        (None, generate_text(9009, 60)),
        (None, generate_text(9006, 60, 30)),
        (None, None),
        (-(2**63), generate_text(9010, 5)),
        (2**63 - 2, generate_text(9011, 5)),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition corpus with extra columns whose names collide with the operators' internal ones."""
    docs_df = create_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert df.columns[: len(_CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        "text",
        *_CONFLICTING_COLUMNS,
    ]
    assert set(df.first()[2 : len(_CONFLICTING_COLUMNS) + 2]) == {"extra"}


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_distinct_documents(rows: Sequence[Document]) -> list[Document]:
    """Deduplicate documents and sort them by id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))
