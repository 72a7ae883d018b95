"""Test the named corpus queries and the pipeline on sample and synthetic tables."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logweir.llm import __main__ as command_line
from logweir.llm import queries
from logweir.sources.tables import table_path
from logweir.workspace import checkpoint
from tests.llm.support import edge_case_documents, generate_text, read_sample_rows
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    connect_duckdb,
    collect_records,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, doc STRING, removed_lines INT"


def write_input_tables(path, documents, labels, benchmark) -> str:
    tables = {
        "documents": create_arrow_table(documents, DOCUMENTS_SCHEMA),
        "labels": create_arrow_table(labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": create_arrow_table(benchmark, "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(path), name))
    return str(path)


def test_contamination_matches_reference_sql(spark, sample_data):
    connection = connect_duckdb(sample_data)
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(table_path(sample_data, name)))
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_data), expected)


def test_toxicity_precision_and_recall_on_held_out_split(spark, sample_data):
    toxic_labels = dict(read_sample_rows(sample_data, "labels", "doc_id", "toxic"))
    scored_rows = collect_records(queries.toxicity_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored_rows
    )
    outcomes = [
        (toxic_labels[row["doc_id"]], row["predicted"])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in toxic_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 2 * false_negatives
        and true_positives >= 5 * false_positives
        and true_positives
    )


def test_tokenizers_agree_and_shard_metadata_matches_texts(spark, sample_data):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_data, "documents", "doc_id", "text")
    }
    encoded_df = checkpoint(queries.bpe_round_trip(spark, sample_data))
    stored_df = queries.stored_token_ids(spark, sample_data)
    assert_rows_equal(
        stored_df.selectExpr("doc_id", "n_tokens - 1 AS n_tokens"), encoded_df
    )
    expected_digests = [
        (doc_id, hashlib.sha256(text).hexdigest()) for doc_id, text in texts.items()
    ]
    assert_rows_equal(encoded_df.select("doc_id", "decoded_sha256"), expected_digests)
    expected_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.balanced_shards(spark, sample_data).drop("shard", "slot"),
        expected_metadata,
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # "Grobnik" is an insult made up for the test.
    labelled_docs = [
        (
            n,
            f"{generate_text(n, 20)} {'grobnik ' * (n % 4 == 0)}{generate_text(-n - 1000, 9)}",
        )
        for n in range(80)
    ]
    stage_test_docs = [
        (100, f"{generate_text(100, 30)} grobnik {generate_text(101, 30)}"),
        (101, f"{generate_text(102, 30)}\nAll rights reserved 2024"),
        (102, f"All rights reserved 2025\n{generate_text(103, 30)}"),
        (103, generate_text(104, 2000)),
        (104, f"{generate_text(104, 2000)} again"),
        (105, f"{generate_text(105, 40)} {generate_text(106, 15)}"),
    ]
    documents = labelled_docs + stage_test_docs + edge_case_documents()
    rows = [
        (doc_id, text, None, None, len(text or ""), "extra", 7)
        for doc_id, text in documents
    ]
    data_dir = write_input_tables(
        tmp_path,
        rows,
        [(n, 1, int(n % 4 == 0)) for n in range(80)],
        [(1, generate_text(106, 15))],
    )
    docs, removed_ids_by_stage = queries.read_corpus_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, checkpoint(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        removed_ids_by_stage[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs.select("doc_id"))
            .collect()
        }
    assert removed_ids_by_stage == {
        "toxicity": {*range(0, 80, 4), 100},
        "line_dedup": set(),
        "simhash_near_dedup": {104, 9002, 9003},
        "decontamination": {105},
    }
    assert_rows_equal(
        docs.filter("doc_id = 102"),
        [
            (
                102,
                generate_text(103, 30),
                None,
                None,
                len(generate_text(103, 30)),
                "extra",
                7,
            )
        ],
    )
    expected_df = docs.selectExpr(
        "doc_id", "sha2(coalesce(text, ''), 256) AS decoded_sha256"
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.quality_verdicts, queries.language_model_scores],
)
def test_empty_tables(spark, tmp_path, query):
    assert_rows_equal(query(spark, write_input_tables(tmp_path, [], [], [])), [])


def test_cli_saves_query_result(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["balanced_shards", "--data", sample_data, "--save", str(tmp_path / "shards")]
    )
    assert set(pq.read_table(tmp_path / "shards")["shard"].to_pylist()) == set(
        range(16)
    )
