"""Exact and fuzzy line deduplication using a deletion-neighbourhood join (Bocek et al., 2007).

Two strings within edit distance k become equal after deleting at most k characters from each. Each line emits its
deletion variants as hashed join keys, and matching pairs are verified by edit distance, all in native Spark SQL.

A line has one variant per character. For edit distance 1, two lossless filters prune nearly all of them: a single edit
leaves one half of the line unchanged, and in fact everything outside one short block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from logweir.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    find_duplicate_occurrences,
    pack_documents,
    unpack_documents,
)
from logweir.operators.bloom import exact_semi_join
from logweir.operators.joins import skew_join
from logweir.workspace import Checkpoint, checkpoint, interim_tables, iterate

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_DIGEST_COLUMNS = ["digest", "digest_check"]
_BLOCK_CHARS = 24
_BLOCKS_PER_PASS = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return all rows, removing from ``text`` every line within ``max_edits`` edits of an earlier line in the corpus.

    Lines are split on LF and ordered by document, then position; an earlier line counts even if it is itself removed.
    Blank lines are kept, null text stays null, and a document with all its lines removed gets an empty text.
    Rows with the same id and text are treated as one document and have the same lines removed. ``removed_lines`` lists
    the original zero-based line numbers and overwrites any column of that name. Empty input returns an empty result.

    For ``max_edits`` above 1, a line of n characters has about n ** max_edits variants, so only short lines are practical.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    lines = (
        select_with_doc_key(docs, "text")
        .select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(btrim("line", lit(string.whitespace)) != "")
        .select("*", *_digest("line"))
    )
    with interim_tables(docs.sparkSession) as materialize:
        index = materialize(
            lines.withColumn("size", length("line")).select(
                *_POSITION_COLUMNS, *_DIGEST_COLUMNS, _half_hashes()
            )
        )
        duplicates = find_duplicate_occurrences(
            index.drop("halves"), _DIGEST_COLUMNS, _POSITION_COLUMNS
        ).select(*_POSITION_COLUMNS)
        if max_edits == 1:
            candidates = materialize(
                _first_occurrences(
                    exact_semi_join(
                        lines, _find_candidate_digests(index, materialize), "digest"
                    )
                )
            )
            duplicates = duplicates.union(
                _find_near_duplicates(_find_candidate_blocks(candidates), max_edits)
            )
        elif max_edits:
            full_lines = _first_occurrences(lines).select(
                "place", lit(0).alias("context"), col("line").alias("block")
            )
            duplicates = duplicates.union(
                _find_near_duplicates(materialize(full_lines), max_edits)
            )
        duplicates_by_doc = checkpoint(
            duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
                sort_array(collect_set("line_no")).alias("removed")
            )
        )
    return _remove_lines(
        pack_documents(docs).join(duplicates_by_doc, DOC_KEY_COLUMNS, "left")
    )


def _digest(*cols: Column | str) -> list[Column]:
    """Return two 64-bit hashes with different seeds, since a single hash would collide at a trillion lines."""
    return [
        xxhash64(lit(seed), *cols).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]


def _half_hashes() -> Column:
    """Hash both halves of a line, splitting it once as the shorter line of a pair and once as the longer."""
    hash_exprs = [
        f"xxhash64({side}, {shorter_len}, {half})"
        for shorter_len in ("size", "(size - 1)")
        for side, half in enumerate(
            [
                f"left(line, {shorter_len} DIV 2)",
                f"right(line, {shorter_len} - {shorter_len} DIV 2)",
            ]
        )
    ]
    return array(*map(expr, hash_exprs)).alias("halves")


def _find_candidate_digests(index: DataFrame, materialize: Checkpoint) -> DataFrame:
    """Return the digests of lines that share a half hash with a different line."""
    halves = index.select("digest", explode("halves").alias("half"))
    has_multiple_digests = (F.min("digest") != F.max("digest")).alias("differing")
    shared_halves = materialize(
        halves.groupBy("half")
        .agg(has_multiple_digests)
        .filter("differing")
        .select("half")
    )
    return materialize(
        exact_semi_join(halves, shared_halves, "half").select("digest").distinct()
    )


def _first_occurrences(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line").agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"))


def _find_candidate_blocks(lines: DataFrame) -> DataFrame:
    """Return the short blocks whose ``context`` (the rest of the line) is shared with another line.

    Each line is emitted once as the shorter of a pair and once as the longer, and is split by the ``shorter`` length.
    Each pass splits the remaining candidate blocks into sixteen, so a line of n characters costs about n log n.
    """

    def refine_blocks(blocks: DataFrame) -> DataFrame:
        sub_blocks = (
            blocks.selectExpr(
                "*",
                f"int(greatest(ceil(shorter / {_BLOCKS_PER_PASS}), {_BLOCK_CHARS})) AS width",
            )
            .selectExpr(
                "*", "explode(sequence(0, greatest(shorter - 1, 0), width)) AS head"
            )
            .selectExpr("*", "least(shorter - head, width) AS middle")
            .selectExpr(
                "*",
                "left(block, head) AS before",
                "right(block, shorter - head - middle) AS after",
            )
            .select(
                "place",
                "surplus",
                struct(*_digest("context", "shorter", "before", "after")).alias(
                    "context"
                ),
                expr("substring(block, head + 1, middle + surplus) AS block"),
                col("middle").alias("shorter"),
            )
        )
        return skew_join(
            sub_blocks,
            sub_blocks.groupBy("context").count().filter("count > 1"),
            "context",
            "left_semi",
        )

    full_lines = lines.selectExpr(
        "place", "0 AS context", "line AS block", "explode(array(0, 1)) AS surplus"
    )
    full_lines = full_lines.withColumn("shorter", expr("length(block) - surplus"))
    return iterate(
        refine_blocks(full_lines),
        refine_blocks,
        lambda blocks: blocks.filter(f"shorter > {_BLOCK_CHARS}").isEmpty(),
    )


def _find_near_duplicates(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines whose block is within ``max_edits`` of an earlier block with the same context.

    Blocks that produce the same variant by deleting the same positions differ only at those positions, so any match
    that the variant establishes for one of them also holds for the earliest. Only the earliest is joined, regardless
    of group size.
    """
    variants = blocks.selectExpr("*", "block AS variant", "array(1) AS deleted")
    for _ in range(max_edits):
        # Deletion positions are non-decreasing, and the position past the last character is a no-op.
        variants = variants.withColumn(
            "position",
            expr("explode(sequence(element_at(deleted, -1), length(variant) + 1))"),
        ).withColumns(
            {
                "variant": expr(
                    "concat(left(variant, position - 1), substring(variant, position + 1))"
                ),
                "deleted": expr("array_append(deleted, position)"),
            }
        )
    variants = variants.select(
        xxhash64("context", "variant").alias("key"),
        "deleted",
        "place",
        "context",
        "block",
    )
    variant_groups = variants.groupBy("key", "deleted", length("block"))
    earliest = variant_groups.agg(
        F.min(struct("place", "context", "block")).alias("earlier")
    )
    pairs = skew_join(
        variants.drop("deleted"), earliest.select("key", "earlier").distinct(), "key"
    )
    match_condition = f"earlier.context = context AND levenshtein(earlier.block, block) <= {max_edits}"
    return pairs.filter(f"earlier.place < place AND {match_condition}").select(
        "place.*"
    )


def _remove_lines(df: DataFrame) -> DataFrame:
    has_removals = col("removed").isNotNull()
    df = df.withColumn("lines", when(has_removals, split("doc.text", "\n")))
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    return unpack_documents(
        df,
        text=when(has_removals, array_join(remaining_lines, "\n")).otherwise(
            col("doc.text")
        ),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )
