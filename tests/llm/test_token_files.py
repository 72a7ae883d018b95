"""Test Re-Pair compression round trips, and stored token ids against the tokenizers library."""

from __future__ import annotations

import struct
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm.grammar import Grammar, compress
from logweir.llm.queries import tokenizer_file
from logweir.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_records


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 2, 70_000]), min_size=1, max_size=200),
    st.integers(1, 4),
    st.data(),
)
def test_any_range_decompresses_to_original_ids(pattern, repeats, data):
    token_ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(
        **compress(token_ids, min_uses=2, min_gain=0).to_bytes()
    )
    start = data.draw(st.integers(0, len(token_ids)))
    stop = data.draw(st.integers(start, len(token_ids)))
    assert grammar.expand(start, stop).tolist() == (pattern * repeats)[start:stop]


def test_repeated_sequences_compress_into_nested_rules():
    for token_ids in (np.full(10_000, 7), np.tile(np.arange(100), 100)):
        grammar = compress(token_ids, min_uses=2, min_gain=0)
        assert len(grammar.sequence) < 10 and len(grammar.rules) < 130
        assert (
            grammar.lengths[len(grammar.terminals) :]
            == grammar.lengths[grammar.rules].sum(axis=1)
        ).all()


def test_round_trip_when_symbol_count_exceeds_uint16():
    token_ids = np.tile(np.random.default_rng(1).permutation(60_000), 6)
    grammar = Grammar.from_bytes(**compress(token_ids).to_bytes())
    assert (
        len(grammar.lengths) > 2**16
        and (grammar.expand(0, len(token_ids)) == token_ids).all()
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_token_ids_match_reference_tokenizer(
    spark, sample_data, tmp_path, vocabulary
):
    chars = [
        chr(code_point)
        for code_point in range(0, 0x20000, 11)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    extra_texts = [
        "a <|endoftext|> b",
        "it's  \n\n we'll  x  ",
        " ".join(f"{c}s a{c}" for c in chars),
        generate_text(1, 50_000),
    ]
    rows = [
        *read_sample_rows(sample_data, "documents", "doc_id", "text")[:300],
        *edge_case_documents(),
        *enumerate(extra_texts, 400),
    ]
    path = str(tmp_path / "ids")
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    write_token_files(
        create_corpus_df(spark, rows),
        path,
        tokenizer_file(vocabulary),
        end_id=2,
        shard_tokens=20_000,
    )

    token_ids_per_doc = [
        [*encoding.ids, 2]
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    ]
    stored_df = read_token_files(spark, path)
    expected = [
        (doc_id, len(token_ids), struct.pack(f"<{len(token_ids)}I", *token_ids))
        for (doc_id, _), token_ids in zip(rows, token_ids_per_doc)
    ]
    assert_rows_equal(stored_df.drop("start"), expected)
    sorted_rows = sorted(collect_records(stored_df), key=lambda row: row["start"])
    assert [row["doc_id"] for row in sorted_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
        None,
    ]
    assert [row["start"] for row in sorted_rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in sorted_rows[:-1])]
    ).tolist()
    assert_rows_equal(
        read_token_files(spark, path, range(90, 170)),
        stored_df.filter("doc_id BETWEEN 90 AND 169"),
    )


def test_empty_corpus(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []),
        str(tmp_path / "ids"),
        tokenizer_file("byte_bpe_50k.json"),
        end_id=2,
    )
    assert_rows_equal(read_token_files(spark, str(tmp_path / "ids")), [])
