"""Named queries that run each corpus operator on a data directory's ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, lpad, sha2, size

from logweir.llm import bpe
from logweir.llm.decontamination import find_contamination
from logweir.llm.documents import text_bytes
from logweir.llm.language_model import train_language_model
from logweir.llm.line_dedup import dedup_lines
from logweir.llm.quality import evaluate_quality
from logweir.llm.sharding import assign_shards, document_size
from logweir.llm.simhash import near_duplicate_groups
from logweir.llm.substring_dedup import dedup_substrings
from logweir.llm.token_files import read_token_files, write_token_files
from logweir.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the directory's labels, excluding the third that :func:`toxicity_scores` holds out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the first document in its near-duplicate group.

    Groups are connected components of documents linked by a Hamming distance of at most 4.
    """
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    rank_file = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.encode_and_decode(read_corpus_table(spark, data_dir), rank_file).select(
        "doc_id", *round_trip_digests()
    )


def round_trip_digests() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for rows that were encoded and decoded."""
    return [
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def line_dedup(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Remove from each document the lines within ``max_edits`` edits of an earlier line."""
    deduped = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), max_edits
    )
    return deduped.withColumn("n_removed_lines", size("removed_lines"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS given(is_item, id, text)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's calibrated cutoffs."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "stratum",
        "broken_rules",
        "false_rejection_bound",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram model and an HMM; a seventh is held out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and 50-word passages from each document and report the removed spans."""
    deduped = dedup_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    removed_chars_expr = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return deduped.withColumn("n_removed_chars", expr(removed_chars_expr))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a position in one of ``shards`` shards of nearly equal byte size."""
    metadata_cols = [
        document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
    ]
    assigned = assign_shards(
        read_corpus_table(spark, data_dir), shards, "doc_id", *metadata_cols
    )
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and toxic spans; a third of the labels is held out of training."""
    scored = toxicity_model(spark, data_dir).score(read_corpus_table(spark, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted, "spans"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as Re-Pair grammars, read them back, and return each document's offset and checksum."""
    path = f"{resolve_output_folder(spark, output)}/token_ids"
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
