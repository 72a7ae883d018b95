"""Test that task retries do not change results and that the Bloom filter has no false negatives."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf, xxhash64

from logweir.llm import bloom
from logweir.llm.language_model import train_language_model
from logweir.llm.queries import tokenizer_file
from logweir.llm.sharding import assign_shards
from logweir.llm.token_files import read_token_files, write_token_files
from logweir.workspace import create_scratch_folder
from tests.llm.support import create_corpus_df, generate_text
from tests.support import assert_rows_equal


def stored(docs: DataFrame) -> DataFrame:
    path = f"{create_scratch_folder(docs.sparkSession, 'test')}/ids"
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(docs.sparkSession, path)


def sharded(docs: DataFrame) -> DataFrame:
    return assign_shards(docs, 4)


def scored(docs: DataFrame) -> DataFrame:
    return train_language_model(
        docs, iterations=0, frequent_words=5, lexicon_words=20
    ).score(docs)


@pytest.mark.parametrize("operator", [stored, sharded, scored])
def test_row_numbering_operators_are_deterministic_under_task_retries(spark, operator):
    @udf("bigint")
    def fail_on_first_attempt(doc_id):
        if doc_id % 20 == 19 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return doc_id

    docs = create_corpus_df(
        spark, [(n, generate_text(n, 30)) for n in range(60)]
    ).select("doc_id", "text")
    assert_rows_equal(
        operator(docs.withColumn("doc_id", fail_on_first_attempt("doc_id"))),
        operator(docs),
    )


@pytest.mark.parametrize("words", [4, 2**20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "_WORDS", words)
    probe_df = spark.range(5000).select("id", xxhash64("id").alias("hash"))
    members_df = probe_df.filter("id < 1000")
    candidate_hashes = (
        bloom.bloom_semi_join(probe_df, members_df, "hash").toArrow()["hash"].to_numpy()
    )
    hashes = probe_df.toArrow()["hash"].to_numpy()
    assert set(candidate_hashes) == set(
        hashes[bloom.BloomFilter(members_df, "hash").may_hold(hashes)]
    )
    assert len(candidate_hashes) > 4000 if words == 4 else len(candidate_hashes) < 1010
    assert_rows_equal(bloom.exact_semi_join(probe_df, members_df, "hash"), members_df)
