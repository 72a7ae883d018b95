"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and multi-index hashing (Norouzi et al., CVPR 2012).

Two fingerprints within a small Hamming distance are within an even smaller distance in at least one segment. Each
segment therefore gets an index from segment value to fingerprints. Probing a small Hamming ball around each value finds
the neighbouring index entries, and only those candidates are compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from logweir.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from logweir.llm.tasks import map_partition_batches, map_binary_column
from logweir.operators.components import connected_components
from logweir.operators.joins import hint_shuffle_join, skew_join
from logweir.operators.ordered import array_literal
from logweir.workspace import checkpoint, interim_tables

_SEED = 42


class SimHash(NamedTuple):
    """Configuration for near-duplicate detection.

    Only the first two fields affect results. ``segments`` must be at least 2 and works best near 64 / log2(documents).
    An index entry with more than ``shelf_size`` fingerprints is salted into several buckets (the ``shelf`` column) to
    spread it across tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 2
    shelf_size: int = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id in its group.

    Groups are connected components, so matching is transitive. Null texts and texts without words have fingerprint 0
    and are matched normally. Rows with a null id are matched too, but ``component_id`` is null only if the group has no
    other id. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    members_df, representatives_df = _groups(docs, config)
    return skew_join(
        members_df,
        hint_shuffle_join(representatives_df.select("root", "component_id")),
        "root",
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the first document of each group with all its columns: exactly one row, even if the input repeats it."""
    _, representatives_df = _groups(docs, config)
    return unpack_documents(
        pack_documents(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(hint_shuffle_join(representatives_df), DOC_KEY_COLUMNS, "left_semi")
    )


def hamming_links(fingerprints_df: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    segments = _segments(config)
    index_df = fingerprints_df.select(
        "fingerprint",
        explode(array(*[segment.key() for segment in segments])).alias("key"),
    )
    with interim_tables(fingerprints_df.sparkSession) as interim:
        entries_df = interim(
            index_df.groupBy("key").agg(
                ceil(count("*") / config.shelf_size).alias("shelves")
            )
        )
        buckets_df = (
            skew_join(index_df, hint_shuffle_join(entries_df), "key")
            .groupBy("key", pmod(xxhash64("fingerprint"), "shelves").alias("shelf"))
            .agg(collect_list("fingerprint").alias("fingerprints"))
        )
        bucket_pairs_df = (
            _neighbouring_entries(entries_df, segments)
            .withColumn("shelf", expr("explode(sequence(0, shelves - 1))"))
            .withColumn(
                "other_shelf",
                expr(
                    "explode(sequence(if(key = other_key, shelf, 0), other_shelves - 1))"
                ),
            )
        )
        candidates_df = skew_join(
            skew_join(bucket_pairs_df, hint_shuffle_join(buckets_df), ["key", "shelf"]),
            hint_shuffle_join(buckets_df.toDF("other_key", "other_shelf", "others")),
            ["other_key", "other_shelf"],
        )
        matched_df = candidates_df.select("fingerprints", "others").filter(
            f"exists(fingerprints, one -> exists(others, other -> bit_count(one ^ other) <= {config.max_distance}))"
        )

        def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                edges = [
                    edge
                    for left, right in zip(*batch.columns)
                    for edge in _spanning_links(
                        left.values.to_numpy(),
                        right.values.to_numpy(),
                        config.max_distance,
                    )
                ]
                yield {
                    "one": [src for src, _ in edges],
                    "other": [dst for _, dst in edges],
                }

        return checkpoint(
            map_partition_batches(matched_df, build_edges, "one BIGINT, other BIGINT")
        )


class _Segment(NamedTuple):
    number: int
    low_bit: int
    width: int
    radius: int

    def key(self) -> Column:
        """Return the index key: the segment's value in the low 32 bits and its number in the high bits."""
        bits = shiftright("fingerprint", self.low_bit).bitwiseAND(2**self.width - 1)
        return bits + (self.number << 32)

    def ball(self, entries_df: DataFrame, radius: int) -> DataFrame:
        """Explode this segment's entries into one row per ``point`` within Hamming distance ``radius`` of the key."""
        bits = [1 << bit for bit in range(self.width)]
        masks = [
            sum(flipped_bits)
            for distance in range(radius + 1)
            for flipped_bits in combinations(bits, distance)
        ]
        segment_df = entries_df.filter(shiftright("key", 32) == self.number).withColumn(
            "mask", explode(array_literal(masks))
        )
        return segment_df.selectExpr("key ^ mask AS point", "key", "shelves")


def _segments(config: SimHash) -> list[_Segment]:
    """Build segments with minimal search radii: exceeding all of them takes exactly ``max_distance + 1`` bits."""
    num_segments = config.segments
    if not 2 <= num_segments <= 64 or config.max_distance < 0:
        raise ValueError("SimHash needs 2 to 64 segments and a distance of at least 0.")
    offsets = [64 * index // num_segments for index in range(num_segments + 1)]
    return [
        _Segment(
            index,
            offsets[index],
            offsets[index + 1] - offsets[index],
            (config.max_distance - index) // num_segments,
        )
        for index in range(min(num_segments, config.max_distance + 1))
    ]


def _neighbouring_entries(entries_df: DataFrame, segments: list[_Segment]) -> DataFrame:
    """Return all pairs of index entries whose keys are within their segment's radius, including self-pairs.

    Uses a meet-in-the-middle join, expanding each side by half the radius. For a radius of 2 in 32 bits, this needs two
    Hamming balls of 33 points instead of one of 529.
    """
    probes_df = reduce(
        DataFrame.union,
        (segment.ball(entries_df, (segment.radius + 1) // 2) for segment in segments),
    )
    targets_df = reduce(
        DataFrame.union,
        (segment.ball(entries_df, segment.radius // 2) for segment in segments),
    )
    pairs_df = probes_df.join(
        hint_shuffle_join(targets_df.toDF("point", "other_key", "other_shelves")),
        "point",
    ).filter("key < other_key")
    return (
        pairs_df.drop("point")
        .distinct()
        .union(entries_df.select("key", "shelves", "key", "shelves"))
    )


def _spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges, fewer than there are fingerprints, with the same connectivity as all matches between two buckets."""
    adjacency = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        start_row = unvisited.argmax()
        column_mask = adjacency[start_row]
        while True:
            row_mask = adjacency[:, column_mask].any(axis=1)
            previous_mask, column_mask = column_mask, adjacency[row_mask].any(axis=0)
            if (previous_mask == column_mask).all():
                break
        unvisited &= ~row_mask
        root = int(left[start_row])
        yield from (
            (member, root)
            for member in {*left[row_mask].tolist(), *right[column_mask].tolist()}
            - {root}
        )


def _groups(docs: DataFrame, config: SimHash) -> tuple[DataFrame, DataFrame]:
    """Return all rows labelled with their group's ``root`` fingerprint, and the first document for each root."""

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [fingerprint(text, config.shingle_words) for text in batch.to_pylist()],
                pa.int64(),
            )

    fingerprint_col = map_binary_column(
        docs.sparkSession, text_bytes(), compute_fingerprints, "BIGINT"
    )
    fingerprints_df = checkpoint(
        select_with_doc_key(docs, "doc_id", fingerprint_col.alias("fingerprint"))
    )
    components_df = connected_components(
        hamming_links(fingerprints_df.select("fingerprint").distinct(), config),
        "one",
        "other",
    )
    members_df = skew_join(
        fingerprints_df,
        hint_shuffle_join(components_df.withColumnRenamed("node", "fingerprint")),
        "fingerprint",
        "left",
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives_df = members_df.groupBy("root").agg(
        F.min(struct(*DOC_KEY_COLUMNS, col("doc_id").alias("component_id"))).alias(
            "first"
        )
    )
    return members_df, representatives_df.select("root", "first.*")
