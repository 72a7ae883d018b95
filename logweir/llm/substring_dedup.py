"""Line and passage deduplication: normalise text units, group by digest and remove all but the first occurrence.

Line-level deduplication misses a passage pasted into the middle of a line, so each text is also split into overlapping,
content-defined chunks, called paragraphs here. Consecutive sliding windows of words belong to one paragraph as long as
they share an ``anchor``, their minimum shingle hash. Paragraphs inside a repeated passage are identical wherever it
occurs. Those at its boundaries share an anchor but differ in content, and only they are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    struct,
    when,
)

from logweir.llm.arrays import to_list_array, to_struct_array
from logweir.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    find_duplicate_occurrences,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from logweir.llm.tasks import map_binary_column
from logweir.llm.words import WHITE_SPACE, Words
from logweir.operators.bloom import exact_semi_join, bloom_semi_join, bloom_anti_join
from logweir.operators.joins import skew_join
from logweir.workspace import Checkpoint, checkpoint, interim_tables

_DIGEST = ["anchor", "digest"]
_SPAN = [*DOC_KEY_COLUMNS, "start", "stop"]
_UNITS = (
    "ARRAY<STRUCT<anchor BIGINT, digest BIGINT, start INT, stop INT, is_line BOOLEAN>>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def dedup_substrings(
    docs: DataFrame, passage_words: int = 50, line_words: int = 25
) -> DataFrame:
    """Remove duplicate substrings from ``text`` and add ``removed_spans``, as character offsets into the original.

    Removes every line of at least ``line_words`` words that matches an earlier line in any document, and every passage
    of at least ``passage_words`` words that occurs in an earlier document. Words are split on ASCII whitespace;
    matching ignores the type and amount of whitespace and the case of A-Z. Spans are zero-based and end-exclusive, and
    include the whitespace on one side. All rows are kept: a null text stays null, and a fully duplicated text becomes
    empty. Rows with the same id and text count as one document and have the same spans removed. Other columns pass
    through, and empty input gives an empty result.
    """
    if min(passage_words, line_words) < 1:
        raise ValueError("Passages and lines must have at least one word.")
    spark = docs.sparkSession
    texts = select_with_doc_key(docs, text_bytes().alias("text"))

    def extract_units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(Words, batches):
            yield _units(
                words, _lines(words, line_words), _paragraphs(words, passage_words)
            )

    with interim_tables(spark) as interim:
        units_df = _sharing_anchors(
            texts.select(
                *DOC_KEY_COLUMNS,
                inline(map_binary_column(spark, col("text"), extract_units, _UNITS)),
            ),
            interim,
        )
        paragraphs_df = units_df.filter("NOT is_line")
        windows_df = interim(
            _single_windows(texts, interim(_passage_ends(paragraphs_df)), passage_words)
        )
        duplicates_df = (
            find_duplicate_occurrences(
                units_df.filter("is_line"), _DIGEST, [*DOC_KEY_COLUMNS, "start"]
            )
            .select(*_SPAN)
            .union(
                find_duplicate_occurrences(
                    paragraphs_df, _DIGEST, DOC_KEY_COLUMNS
                ).select(*_SPAN)
            )
            .union(
                find_duplicate_occurrences(windows_df, _DIGEST, DOC_KEY_COLUMNS).select(
                    *_SPAN
                )
            )
        )
        spans_df = checkpoint(
            duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
                collect_set(struct("start", "stop")).alias("spans")
            )
        )

    # Most documents have no spans to remove, so use a Bloom filter to avoid shuffling them.
    joined_df = bloom_semi_join(pack_documents(docs), spans_df, "doc_tag").join(
        spans_df, DOC_KEY_COLUMNS, "left"
    )
    combined_df = joined_df.unionByName(
        bloom_anti_join(pack_documents(docs), spans_df, "doc_tag"),
        allowMissingColumns=True,
    )
    remove_spans_udf = arrow_udf(
        _cut_out, "STRUCT<text BINARY, spans ARRAY<STRUCT<start INT, stop INT>>>"
    )
    has_spans = col("spans").isNotNull()
    combined_df = combined_df.withColumn(
        "cut", remove_spans_udf(when(has_spans, text_bytes("doc.text")), "spans")
    )
    deduplicated_text = when(has_spans, col("cut.text").cast("string")).otherwise(
        col("doc.text")
    )
    return unpack_documents(
        combined_df, text=deduplicated_text, removed_spans=col("cut.spans")
    )


def _sharing_anchors(units_df: DataFrame, checkpoint_fn: Checkpoint) -> DataFrame:
    """Return the units whose anchor occurs more than once. Counting anchors first avoids a wider shuffle for most."""
    with interim_tables(units_df.sparkSession) as interim:
        units_df = interim(units_df)
        shared_anchors_df = interim(
            units_df.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return checkpoint_fn(exact_semi_join(units_df, shared_anchors_df, "anchor"))


def _passage_ends(paragraphs_df: DataFrame) -> DataFrame:
    """Find paragraphs that share an anchor but differ in digest, and collect each in its first document's ``ends``."""
    conflicting_anchors_df = (
        paragraphs_df.groupBy("anchor")
        .agg(expr("min(digest) != max(digest) AS differing"))
        .filter("differing")
    )
    candidates_df = skew_join(
        paragraphs_df, conflicting_anchors_df, "anchor", "left_semi"
    )
    first_docs_df = (
        candidates_df.groupBy(*_DIGEST)
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("first"))
        .select(*_DIGEST, "first.*")
    )
    boundaries_df = skew_join(
        candidates_df, first_docs_df, [*_DIGEST, *DOC_KEY_COLUMNS], "left_semi"
    )
    return boundaries_df.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("anchor", "start", "stop")).alias("ends")
    )


def _single_windows(
    texts: DataFrame, boundaries_df: DataFrame, window_size: int
) -> DataFrame:
    """Explode the boundary paragraphs into one unit per sliding window."""

    def extract_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(Words, batches):
            window_starts = words.fit(np.arange(len(words)), window_size)
            byte_starts, byte_stops = words.byte_spans(
                window_starts, window_starts + window_size
            )
            windows = to_struct_array(
                digest=words.shingle_hashes(window_size)[window_starts],
                start=byte_starts,
                stop=byte_stops,
            )
            yield to_list_array(windows, np.searchsorted(window_starts, words.bounds))

    paragraphs_df = (
        bloom_semi_join(texts, boundaries_df, "doc_tag")
        .join(boundaries_df, DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "text", inline("ends"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "anchor",
            "start AS origin",
            "substring(text, start + 1, stop - start) AS words",
        )
    )
    windows_col = map_binary_column(
        texts.sparkSession,
        col("words"),
        extract_windows,
        "ARRAY<STRUCT<digest BIGINT, start INT, stop INT>>",
    )
    # The shuffle also prevents the full text from being buffered with each paragraph while the Python UDF runs.
    return (
        paragraphs_df.hint("rebalance")
        .select(*DOC_KEY_COLUMNS, "anchor", "origin", inline(windows_col))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            *_DIGEST,
            "origin + start AS start",
            "origin + stop AS stop",
        )
    )


def _lines(words: Words, min_words: int) -> np.ndarray:
    """Return a 3 x N array of anchors, start and stop word indices for lines of at least ``min_words`` words.

    A line's anchor is a second digest, computed with a different seed.
    """
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    boundaries = np.union1d(line_breaks, words.bounds)
    is_long_enough = np.diff(boundaries) >= min_words
    word_starts = boundaries[:-1][is_long_enough]
    word_stops = boundaries[1:][is_long_enough]
    return np.stack(
        [_digests(words, word_starts, word_stops, seed=1), word_starts, word_stops]
    )


def _paragraphs(words: Words, window_size: int) -> np.ndarray:
    """Return a 3 x N array of anchors, start and stop word indices for maximal runs of windows sharing an anchor."""
    shingle_words = (window_size + 3) // 4
    anchors = words.shingle_hashes(shingle_words)
    covered = 1
    shingles_per_window = window_size - shingle_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    window_starts = words.fit(np.arange(len(words)), window_size)
    anchors = anchors[window_starts]
    text_indices = words.text_of[window_starts]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return np.stack(
        [
            anchors[is_boundary[:-1]],
            window_starts[is_boundary[:-1]],
            window_starts[is_boundary[1:]] + window_size,
        ]
    )


def _units(words: Words, lines: np.ndarray, paragraphs: np.ndarray) -> pa.Array:
    combined = np.hstack([lines, paragraphs])
    order = np.argsort(combined[1], kind="stable")
    anchors, word_starts, word_stops = combined[:, order]
    byte_starts, byte_stops = words.byte_spans(word_starts, word_stops)
    digests = _digests(words, word_starts, word_stops)
    is_line = order < lines.shape[1]
    units = to_struct_array(
        anchor=anchors,
        digest=digests,
        start=byte_starts,
        stop=byte_stops,
        is_line=is_line,
    )
    return to_list_array(units, np.searchsorted(word_starts, words.bounds))


def _digests(
    words: Words, word_starts: np.ndarray, word_stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    hashes = memoryview(words.hashes)
    digests = [
        xxhash.xxh3_64_intdigest(hashes[start:stop], seed)
        for start, stop in zip(word_starts.tolist(), word_stops.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the byte spans from each text, returning the remaining text and the merged spans as character offsets."""
    results = [
        _cut(text.as_py(), text_spans.values) if text_spans.is_valid else (None, [])
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(results, pa.struct([("text", pa.binary()), ("spans", _SPANS)]))


def _cut(text: bytes, spans: pa.StructArray) -> tuple[bytes, list[tuple[int, int]]]:
    merged: list[list[int]] = []
    for start, stop in sorted(
        zip(*(field.to_numpy().tolist() for field in spans.flatten()))
    ):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])

    fragments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, stop in merged:
        fragment = text[byte_offset:start].rstrip(WHITE_SPACE.replace(b"\n", b""))
        start = byte_offset + len(fragment)
        if not start or text[start - 1] == ord("\n"):
            while (
                stop < len(text)
                and text[stop] in WHITE_SPACE
                and text[stop - 1] != ord("\n")
            ):
                stop += 1
        fragments.append(fragment)
        char_start = char_offset + len(fragment.decode(errors="replace"))
        byte_offset = stop
        char_offset = char_start + len(text[start:stop].decode(errors="replace"))
        removed_spans.append((char_start, char_offset))
    return b"".join([*fragments, text[byte_offset:]]), removed_spans
