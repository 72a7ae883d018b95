"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles, ordered by ascending frequency in the corpus and the benchmark.
A matching document must contain all of them, so the join prefix is just the rarest shingle. Occurrences of those
shingles are joined to their windows, filtered by length and position, and verified word by word.

The benchmark can be any size: only a fixed-size Bloom filter is broadcast to the tasks that scan the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from logweir.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from logweir.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from logweir.llm.tasks import map_partition_batches, map_binary_column, iter_slices
from logweir.llm.words import NOT_ALPHANUMERIC, Words
from logweir.operators.bloom import BloomFilter
from logweir.operators.joins import skew_join
from logweir.workspace import checkpoint

_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, hit_percent: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark ``text``, or the whole text if it is shorter. Every word covered
    by a matching window is a hit. A document is contaminated if it has hits and they make up at least
    ``hit_percent`` percent of its words. ``hit_spans`` lists the hits as zero-based, half-open word index ranges.

    Null or empty text has no words in either input. Items with a null ``item_id`` match but are not listed.
    Duplicate items count once, and duplicate document rows each get an output row. An empty benchmark yields no hits.
    """
    return _score_contamination(docs, benchmark, window_words, hit_percent).drop(
        *DOC_KEY_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, hit_percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all input columns."""
    contaminated = checkpoint(
        _score_contamination(docs, benchmark, window_words, hit_percent)
        .filter("contaminated")
        .select(*DOC_KEY_COLUMNS)
    )
    return unpack_documents(
        pack_documents(docs).join(contaminated, DOC_KEY_COLUMNS, "left_anti")
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, hit_percent: int
) -> DataFrame:
    windows = checkpoint(_benchmark_windows(benchmark, window_words))
    shingle_sizes = [
        size for (size,) in windows.select("shingle_words").distinct().collect()
    ]
    prefixes = checkpoint(_rarest_shingles(windows, docs, shingle_sizes))
    docs_with_probes = checkpoint(
        _extract_probes(docs, prefixes, shingle_sizes, window_words)
    )

    probes = docs_with_probes.select(*DOC_KEY_COLUMNS, "n_words", inline("probes"))
    matches = (
        skew_join(probes, prefixes, "shingle")
        .withColumn("start", expr("position - offset"))
        .filter(
            "size(window) <= n_words AND start BETWEEN 0 AND n_words - size(window)"
        )
        .filter(
            "slice(context, greatest(start - context_start, 0) + 1, size(window)) = window"
        )
        .select(
            *DOC_KEY_COLUMNS,
            "window",
            expr("sequence(start, start + size(window) - 1) AS positions"),
        )
    )
    hits = (
        skew_join(matches, windows.select("window", "item_id"), "window")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(array_distinct(flatten(collect_set("positions")))).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        skew_join(docs_with_probes.drop("probes"), hits, DOC_KEY_COLUMNS, "left")
        .withColumns({name: coalesce(name, array()) for name in ("hit", "item_ids")})
        .withColumn("after", expr("transform(hit, position -> position + 1)"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "n_words",
            "bigint(size(hit)) AS n_hit",
            "zip_with(array_except(hit, after), array_except(after, hit), (start, stop) -> (start, stop)) AS hit_spans",
            "item_ids",
            f"size(hit) > 0 AND 100L * size(hit) >= {hit_percent} * n_words AS contaminated",
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct windows, as both words and shingle hashes."""
    max_shingle_size = min(_SHINGLE_WORDS, window_words)

    def tokenize_and_shingle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in (Words(texts, NOT_ALPHANUMERIC) for texts in batches):
            shingle_sizes = np.minimum(np.diff(words.bounds), max_shingle_size)[
                words.text_of
            ]
            shingles = np.choose(
                shingle_sizes - 1,
                [words.shingle_hashes(n) for n in range(1, max_shingle_size + 1)],
            )
            word_bytes = words.vocabulary.take(words.codes)
            yield to_struct_array(
                words=to_list_array(word_bytes, words.bounds),
                shingles=to_list_array(shingles, words.bounds),
            )

    item = map_binary_column(
        benchmark.sparkSession,
        text_bytes(),
        tokenize_and_shingle,
        "STRUCT<words ARRAY<BINARY>, shingles ARRAY<BIGINT>>",
    )
    return (
        benchmark.select("item_id", item.alias("item"))
        .selectExpr(
            "item_id", "item.*", f"least(size(item.words), {window_words}) AS width"
        )
        .filter("width > 0")
        .selectExpr("*", f"least(width, {max_shingle_size}) AS shingle_words")
        .selectExpr("*", "explode(sequence(1, size(words) - width + 1)) AS start")
        .selectExpr(
            "item_id",
            "shingle_words",
            "slice(words, start, width) AS window",
            "slice(shingles, start, width - shingle_words + 1) AS shingles",
        )
        .distinct()
    )


def _rarest_shingles(
    windows: DataFrame, docs: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Return each distinct ``window`` with its least frequent ``shingle`` and that shingle's ``offset`` within it."""
    window_shingles = windows.select(
        "window", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(window_shingles, "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for texts in iter_slices(batch[0] for batch in batches):
            _, shingles = _find_candidate_shingles(
                Words(texts, NOT_ALPHANUMERIC), bloom_filter.value, shingle_sizes
            )
            yield dict(
                zip(("shingle", "uses"), np.unique(shingles, return_counts=True))
            )

    corpus_counts = map_partition_batches(
        docs.select(text_bytes()), count_shingles, "shingle BIGINT, uses BIGINT"
    )
    total_counts = (
        corpus_counts.union(window_shingles.select("shingle", lit(1)))
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    rarest = F.min(struct("uses", "shingle", "offset")).alias("rarest")
    rarest_by_window = (
        skew_join(window_shingles, total_counts, "shingle")
        .groupBy("window")
        .agg(rarest)
    )
    return rarest_by_window.select("window", "rarest.shingle", "rarest.offset")


def _extract_probes(
    docs: DataFrame, prefixes: DataFrame, shingle_sizes: list[int], window_words: int
) -> DataFrame:
    """Return each row's word count and candidate prefix shingles, with positions and context words for verification."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(prefixes, "shingle")
    )

    def build_probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in (Words(texts, NOT_ALPHANUMERIC) for texts in batches):
            positions, shingles = _find_candidate_shingles(
                words, bloom_filter.value, shingle_sizes
            )
            doc_start = words.bounds[words.text_of[positions]]
            doc_end = words.bounds[words.text_of[positions] + 1]
            start = np.maximum(positions - window_words + 1, doc_start)
            stop = np.minimum(positions + window_words, doc_end)
            context = to_list_array(
                words.vocabulary.take(words.codes[concat_ranges(start, stop)]),
                lengths_to_offsets(stop - start),
            )
            probes = to_struct_array(
                shingle=shingles,
                position=positions - doc_start,
                context_start=start - doc_start,
                context=context,
            )
            yield to_struct_array(
                n_words=np.diff(words.bounds),
                probes=to_list_array(probes, np.searchsorted(positions, words.bounds)),
            )

    return_type = """STRUCT<n_words BIGINT,
        probes ARRAY<STRUCT<shingle BIGINT, position INT, context_start INT, context ARRAY<BINARY>>>>"""
    probe_col = map_binary_column(
        docs.sparkSession, text_bytes(), build_probes, return_type
    )
    return select_with_doc_key(docs, "doc_id", probe_col.alias("found")).select(
        *DOC_KEY_COLUMNS, "doc_id", "found.*"
    )


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, shingle_sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the shingles that pass the Bloom filter, sorted by position."""
    candidates = [np.empty((2, 0), np.int64)]
    for size in shingle_sizes:
        hashes = words.shingle_hashes(size)
        positions = words.fit(np.flatnonzero(bloom_filter.may_hold(hashes)), size)
        candidates.append(np.stack([positions, hashes[positions]]))
    positions, hashes = np.hstack(candidates)
    order = np.argsort(positions, kind="stable")
    return positions[order], hashes[order]
