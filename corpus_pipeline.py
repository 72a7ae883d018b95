"""Convert raw documents to token ids: toxicity filtering, line dedup, near-dedup, decontamination, then BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing the labelled documents and the benchmark. Every stage except the last preserves the columns of
``docs``. See :mod:`logweir.llm` for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from logweir.llm import bpe
from logweir.llm.decontamination import drop_contaminated
from logweir.llm.documents import unpack_documents
from logweir.llm.line_dedup import dedup_lines
from logweir.llm.queries import (
    read_corpus_table,
    round_trip_digests,
    tokenizer_file,
    toxicity_model,
)
from logweir.llm.simhash import SimHash, drop_near_duplicates
from logweir.workspace import rolling_checkpoint


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one character of an earlier line and update ``n_chars``. No rows are dropped."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("doc"))
    )
    overrides = {}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = when(
            size("removed_lines") > 0, length("text")
        ).otherwise(col("doc.n_chars"))
    return unpack_documents(deduped_df, text=col("text"), **overrides).to(
        docs.schema.toNullable()
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Documents with no remaining words form a single group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=4, max_distance=4))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, the token count, both digests and the packed ids."""
    encoded_df = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded_df.select("doc_id", *round_trip_digests(), "token_ids")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint = rolling_checkpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
