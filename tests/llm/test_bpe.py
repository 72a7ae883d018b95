"""Test that the DuckDB BPE encoder matches tiktoken and round-trips losslessly."""

from __future__ import annotations

import base64
import random
import string
import struct
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import bpe
from logweir.llm.pieces import ChunkCache
from logweir.llm.queries import tokenizer_file
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

RANK_FILE = tokenizer_file("byte_bpe_50k.tiktoken")
EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\r'sdtrelaZ09.-é日  \u0085\x1c😀", max_size=25),
    min_size=1,
    max_size=20,
)


@cache
def library() -> tiktoken.Encoding:
    with open(RANK_FILE, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec() -> bpe.Codec:
    return bpe.Codec(*bpe.read_vocabulary(RANK_FILE))


def pack_token_ids(text: str | None) -> bytes:
    ids = library().encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_round_trip(texts: list[str]) -> None:
    actual_rows = (
        codec().encode_and_decode(pa.array(texts).cast(pa.binary())).to_pylist()
    )
    for text, row in zip(texts, actual_rows, strict=True):
        assert row == {
            "token_ids": pack_token_ids(text),
            "decoded": text.encode(),
        }, ascii(text[:80])


def test_document_encoding_matches_tiktoken(spark, sample_data):
    rows = [
        *read_sample_rows(sample_data, "documents", "doc_id", "text"),
        *edge_case_documents(),
        (1, generate_text(1, 400_000)),
    ]
    result_df = bpe.encode_and_decode(create_corpus_df(spark, rows), RANK_FILE)
    expected = [
        (doc_id, pack_token_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "token_ids", "decoded"), expected)


@settings(max_examples=60, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizes_whitespace_and_apostrophes(texts):
    assert_round_trip(texts)


def test_very_long_words_and_overlapping_pairs():
    random_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=1500))
    char_runs = ["a" * size + "b" + "a" * (size + 1) for size in range(1, 12)]
    assert_round_trip(
        [
            *char_runs,
            "a" * 20_001,
            "hello" * 3000,
            " " * 5000,
            "=-" * 999 + "===",
            random_word,
            "<|endoftext|>",
        ]
    )


def test_round_trip_across_unicode_scripts():
    assigned_chars = [
        chr(code)
        for code in range(0, 0x20000, 7)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    assert_round_trip([f"a{character}'s {character}1" for character in assigned_chars])


def test_encode_and_decode_as_separate_steps(spark):
    decoded_df = bpe.decode(
        bpe.encode(create_corpus_df(spark, edge_case_documents()), RANK_FILE), RANK_FILE
    )
    assert_extra_columns_preserved(decoded_df)
    assert_rows_equal(
        decoded_df.select("decoded"),
        [((text or "").encode(),) for _, text in edge_case_documents()],
    )
    invalid_ids_df = create_df(
        spark,
        [(1, None), (2, struct.pack("<2I", 64, 99_999))],
        "n INT, token_ids BINARY",
    )
    assert_rows_equal(
        bpe.decode(invalid_ids_df, RANK_FILE).drop("token_ids"), [(1, b""), (2, None)]
    )


def test_invalid_utf8_round_trips_without_shuffle(spark):
    # Synthetic input with deliberately invalid UTF-8.
    result_df = bpe.encode_and_decode(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF20C362') AS text"), RANK_FILE
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df.select("decoded"), [(b"a\xff \xc3b",)])


def test_cache_eviction_preserves_token_ids():
    cache_misses = []
    chunk_cache = ChunkCache(capacity=2000)

    def encode(chunks: list[bytes]) -> list[bytes]:
        cache_misses.extend(chunks)
        return [pack_token_ids(chunk.decode()) for chunk in chunks]

    for text in [
        "first",
        *(f"first {generate_text(seed, 50 * seed)}" for seed in range(8)),
    ]:
        assert chunk_cache.encode(pa.array([text.encode()]), encode)[
            0
        ].tobytes() == pack_token_ids(text)
    assert cache_misses.count(b"first") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_empty_corpus(spark):
    assert_rows_equal(bpe.encode_and_decode(create_corpus_df(spark, []), RANK_FILE), [])


def test_rejects_incomplete_vocabulary(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.read_vocabulary(str(tmp_path / "ranks"))
