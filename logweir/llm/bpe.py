"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark partition.

A rank file has one line per token: its base64-encoded bytes and its rank, which is also its id. Ranks must come from
BPE training, so that each token's rank is greater than those of the two it was merged from. No shuffle is required,
and there are no special tokens. Ids are packed into one binary value per text as little-endian uint32 values.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from logweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    segment_ids,
    to_struct_array,
)
from logweir.llm.documents import text_bytes, unpack_documents
from logweir.llm.pieces import SPLIT_PATTERN, TOKEN_ID_DTYPE, ChunkCache
from logweir.llm.tasks import WorkerSingleton, map_binary_column, iter_slices

# Bytes of packed ids per query; the ordered aggregation uses roughly 20x that much memory.
_DECODE_BATCH_SIZE = 1_200_000

# Each row is a token covering the byte range [start, stop). Each iteration merges the leftmost lowest-rank pair in
# every word. Later occurrences of that pair would be merged next anyway, so they are merged in the same iteration,
# which avoids one iteration per byte on very long words. If occurrences overlap ("aaaaa"), every other one is merged.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE state(word, start, stop, token, settled) AS (
    SELECT word, start, start + 1, token, false FROM letters JOIN byte_tokens USING (byte)
    UNION ALL (
        WITH live AS MATERIALIZED (SELECT word, start, stop, token FROM state WHERE NOT settled),
        pairs AS MATERIALIZED (
            SELECT a.*, b.stop AS reach, merges.rank, a.token = b.token AS twins
            FROM live a
            LEFT JOIN live b ON a.stop = b.start AND a.word = b.word
            LEFT JOIN merges ON merges.pair = (a.token::BIGINT << 32 | b.token)
        ),
        ranked AS MATERIALIZED (
            SELECT *, lowest IS NULL AS settled, coalesce(rank = lowest, false) AS is_lowest
            FROM pairs JOIN (SELECT word, min(rank) AS lowest FROM pairs GROUP BY word) USING (word)
        ),
        overlapped AS (
            SELECT start
            FROM (
                SELECT word, start, start - (stop - start) * row_number() OVER (ORDER BY start) AS run
                FROM ranked WHERE is_lowest AND twins
            )
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 0
        ),
        decided AS MATERIALIZED (SELECT *, is_lowest AND start NOT IN (FROM overlapped) AS contracts FROM ranked)
        SELECT word, start, if(contracts, reach, stop), if(contracts, rank, token), settled
        FROM decided ANTI JOIN (SELECT stop AS start FROM decided WHERE contracts) USING (start)
    )
)
SELECT start, token FROM state WHERE settled ORDER BY start
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT text, if(count(spelling) = count(*), unhex(string_agg(spelling, '' ORDER BY position)), NULL) AS decoded
FROM tokens LEFT JOIN spellings USING (token)
GROUP BY text
"""

_TABLES_SQL = """
CREATE TABLE merges AS FROM given_merges;
CREATE TABLE spellings AS SELECT token, hex(bytes) AS spelling FROM given_tokens;
CREATE TABLE byte_tokens AS SELECT ('0x' || spelling)::UTINYINT AS byte, token FROM spellings WHERE len(spelling) = 2;
"""


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. Null or empty text produces no tokens."""
    return docs.withColumn(
        "token_ids",
        _apply_codec(
            docs.sparkSession, text_bytes(), rank_file, Codec.encode, "BINARY"
        ),
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for null input, null if any id is unknown."""
    return df.withColumn(
        "decoded",
        _apply_codec(
            df.sparkSession, col("token_ids"), rank_file, Codec.decode, "BINARY"
        ),
    )


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    return_type = "STRUCT<token_ids BINARY, decoded BINARY>"
    round_trip = _apply_codec(
        docs.sparkSession, text_bytes(), rank_file, Codec.encode_and_decode, return_type
    )
    df = docs.select(struct("*").alias("doc"), round_trip.alias("both"))
    return unpack_documents(
        df, token_ids=col("both.token_ids"), decoded=col("both.decoded")
    )


def read_vocabulary(rank_file: str) -> tuple[pa.Table, pa.Table]:
    """Return the token table and the merge table, which lists every token pair that concatenates to a later token."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    merges = {
        left << 32 | right: rank
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if (left := ranks.get(token[:split_at], rank)) < rank
        and (right := ranks.get(token[split_at:], rank)) < rank
    }
    lengths = [len(token) for token in ranks]
    if lengths.count(1) != 256 or len(set(merges.values())) != sum(
        length > 1 for length in lengths
    ):
        raise ValueError(
            f"{rank_file} must hold all 256 bytes, and otherwise only merges of two earlier tokens."
        )
    return (
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}),
        pa.table(
            {
                "pair": pa.array(merges, pa.int64()),
                "rank": pa.array(merges.values(), pa.int32()),
            }
        ),
    )


class Codec:
    """BPE encoder and decoder backed by an in-process DuckDB database that holds the vocabulary."""

    def __init__(self, tokens: pa.Table, merges: pa.Table):
        # Use one thread and disable spilling: Spark already runs one task per core, and each batch fits in memory.
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_tokens", tokens).register(
            "given_merges", merges
        ).execute(_TABLES_SQL)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = ChunkCache()
        self._neighbours = np.zeros((256, 256), bool)
        for pair in {
            pair for token in tokens["bytes"].to_pylist() for pair in pairwise(token)
        }:
            self._neighbours[pair] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self._cache.encode(texts, self._encode_stretches))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._decode(batch)
                for batch in iter_slices([packed_ids], _DECODE_BATCH_SIZE)
            ]
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        packed_ids = self.encode(texts)
        return to_struct_array(token_ids=packed_ids, decoded=self.decode(packed_ids))

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(packed_ids)
        ids = np.frombuffer(data, "<i4")
        text_ids = segment_ids(offsets // ids.itemsize).astype(np.int32)
        tokens = pa.table(
            {
                "text": text_ids,
                "position": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
        )
        decoded = dict(
            self._database.register("tokens", tokens)
            .execute(JOIN_TOKEN_BYTES_SQL)
            .fetchall()
        )
        return pa.array(
            [decoded.get(text_id, b"") for text_id in range(len(packed_ids))],
            pa.large_binary(),
        )

    def _encode_stretches(self, chunks: list[bytes]) -> np.ndarray:
        words = (
            word
            for chunk in chunks
            for word in self._split(chunk.decode(errors="surrogateescape"))
        )
        data = np.frombuffer(b"".join(chunks), np.uint8)
        # Bytes that are never adjacent within a token cannot be merged, so it is safe to split words between them.
        is_word_start = ~self._neighbours[np.roll(data, 1), data]
        is_word_start[
            lengths_to_offsets(
                [len(word.encode(errors="surrogateescape")) for word in words]
            )[:-1]
        ] = True
        word_ids = np.cumsum(is_word_start, dtype=np.int32)
        byte_table = pa.table(
            {
                "word": word_ids,
                "start": np.arange(len(data), dtype=np.int32),
                "byte": data,
            }
        )
        merged = (
            self._database.register("letters", byte_table)
            .execute(MERGE_TO_FIXPOINT_SQL)
            .fetchnumpy()
        )
        offsets = np.searchsorted(
            merged["start"], lengths_to_offsets([len(chunk) for chunk in chunks])
        )
        return to_binary_array(
            merged["token"].astype(TOKEN_ID_DTYPE), offsets
        ).to_numpy(zero_copy_only=False)


def _apply_codec(
    spark: SparkSession,
    values: Column,
    rank_file: str,
    func: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    codec = spark.sparkContext.broadcast(
        WorkerSingleton(Codec, *read_vocabulary(rank_file))
    )
    return map_binary_column(
        spark,
        values,
        lambda batches: (func(codec.value.built, b) for b in batches),
        return_type,
    )
