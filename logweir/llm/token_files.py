"""Storage for a tokenized corpus in document order, compressed as Re-Pair grammars with random access by document.

A token store is a directory of Parquet files, so Spark's commit protocol handles executor failures and any file system
is supported. Each row is one shard: the four binary sections of its :class:`~logweir.llm.grammar.Grammar`, its document
ids, and each document's token offsets. ``part`` identifies the partition, the consecutive shards written by one task.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from logweir.llm.arrays import to_binary_array
from logweir.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, text_bytes
from logweir.llm.grammar import Grammar, compress
from logweir.llm.pieces import TOKEN_ID_DTYPE, ChunkCache
from logweir.llm.tasks import WorkerSingleton, map_partition_batches, row_ranges

_SHARD_SCHEMA = """
    start_in_part BIGINT, n_tokens BIGINT, min_doc_id BIGINT, max_doc_id BIGINT, doc_ids ARRAY<BIGINT>,
    doc_bounds ARRAY<BIGINT>, terminals BINARY, rules BINARY, lengths BINARY, sequence BINARY"""
# Rows are about a megabyte each, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_TOKENIZE_BATCH_BYTES = 8 * 1024**2

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and all other bytes to code points from 256 up.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**19,
) -> None:
    """Tokenize each row with a ``tokenizers`` file, append ``end_id``, and write the ids to the new directory ``path``.

    No other special tokens are added. A null or empty text is encoded as just ``end_id``, and duplicate rows are
    preserved. Each shard holds whole documents totalling up to about ``shard_tokens`` tokens. Documents are sorted by
    ascending id, nulls last. Other columns are ignored, and empty input produces a store with no shards.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        WorkerSingleton(_Encoder, tokenizer_json)
    )

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch_slice in (
            batch[row_range]
            for batch in batches
            for row_range in row_ranges(batch["text"], _TOKENIZE_BATCH_BYTES)
        ):
            token_ids, offsets = broadcast_encoder.value.built.encode(
                batch_slice["text"]
            )
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for row_range in row_ranges(
                to_binary_array(token_ids, offsets),
                shard_tokens * TOKEN_ID_DTYPE.itemsize,
            ):
                doc_offsets = offsets[row_range.start : row_range.stop + 1]
                yield batch_slice["doc_id"][row_range], token_ids[
                    doc_offsets[0] : doc_offsets[-1]
                ], doc_offsets - doc_offsets[0]

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_written = 0
        for doc_ids, token_ids, offsets in tokenize_batches(batches):
            row = {
                "start_in_part": tokens_written,
                "n_tokens": len(token_ids),
                "min_doc_id": pc.min(doc_ids).as_py(),
                "max_doc_id": pc.max(doc_ids).as_py(),
                "doc_ids": doc_ids.to_pylist(),
                "doc_bounds": offsets,
                **compress(token_ids).to_bytes(),
            }
            tokens_written += len(token_ids)
            yield {name: [value] for name, value in row.items()}

    texts_df = select_with_doc_key(
        docs, col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    sorted_df = (
        texts_df.repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
    )
    shards_df = map_partition_batches(
        sorted_df, build_shards, _SHARD_SCHEMA
    ).withColumn("part", spark_partition_id())
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``token_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers. If ``doc_ids`` is given as a contiguous range, only
    the shards containing those documents are read, and only those documents' tokens are decompressed.
    """
    shards_df = spark.read.schema(f"part INT, {_SHARD_SCHEMA}").parquet(path)
    tokens_per_partition = dict(
        sorted(shards_df.groupBy("part").sum("n_tokens").collect())
    )
    partition_offsets = dict(
        zip(tokens_per_partition, accumulate(tokens_per_partition.values(), initial=0))
    )
    if doc_ids is not None:
        shards_df = shards_df.filter(
            f"max_doc_id >= {doc_ids.start} AND min_doc_id < {doc_ids.stop}"
        )

    def decompress_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            shard_doc_ids = shard["doc_ids"]
            selected_indices = [
                index
                for index, doc_id in enumerate(shard_doc_ids)
                if doc_ids is None or doc_id is not None and doc_id in doc_ids
            ]
            if not selected_indices:
                continue
            offsets = np.array(
                shard["doc_bounds"][selected_indices[0] : selected_indices[-1] + 2]
            )
            token_ids = Grammar.from_bytes(
                *(shard[name] for name in Grammar._fields)
            ).expand(offsets[0], offsets[-1])
            yield {
                "doc_id": shard_doc_ids[selected_indices[0] : selected_indices[-1] + 1],
                "start": partition_offsets[shard["part"]]
                + shard["start_in_part"]
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(token_ids, offsets - offsets[0]),
            }

    return map_partition_batches(
        shards_df,
        decompress_documents,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY",
    )


class _Encoder:
    """A tokenizer with a chunk cache. Texts that the tokenizer might split differently are encoded without chunking."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = ChunkCache()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added_tokens = [token.encode() for token in added_tokens]
        self._is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(token.strip().isalpha() for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unsplit_indices = [
            index
            for index, text in enumerate(texts.to_pylist())
            if not self._is_plain or any(token in text for token in self._added_tokens)
        ]
        return self._cache.encode(texts, self._encode_stretches, unsplit_indices)

    def _encode_stretches(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Encode each chunk. Single words skip pre-tokenization and go straight to the model, at a quarter of the cost."""
        tokenize_word = self._tokenizer.model.tokenize
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            if self._is_plain and text.removeprefix(" ").isalpha():
                token_ids = [
                    token.id
                    for token in tokenize_word(
                        codecs.charmap_decode(chunk, "strict", _BYTE_LEVEL_ALPHABET)[0]
                    )
                ]
            else:
                token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            yield array("I", token_ids).tobytes()
