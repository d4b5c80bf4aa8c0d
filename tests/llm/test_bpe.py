"""Tests that BPE encoding matches tiktoken on unchunked text and round-trips losslessly."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from devtide.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
    read_vocabulary,
)
from devtide.llm.queries import bpe_round_trip
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def finely_cut(vocabulary):
    return Vocabulary(vocabulary.ranks, piece_chars=2)


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=1_000)
@given(st.text("'stlre a1.!  \n\t\x1c\x85\xa0　é日😀́²", max_size=40))
def test_chunking_preserves_token_ids(finely_cut, encode_whole, text):
    assert finely_cut.encode(text).tolist() == encode_whole(text)


def test_edge_case_rows_round_trip(spark, vocabulary, encode_whole):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|>"), (2, "日本語。" * 30_000)]
    result = decode_tokens(
        encode_texts(make_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.token_ids == encode_whole(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_long_whitespace_run_round_trips(vocabulary):
    text = "a" + " " * 2_000_000 + "b"
    assert vocabulary.decode(vocabulary.encode(text).tolist()) == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, vocabulary):
    rows = [
        ([vocabulary.ranks[b"\xe6"]],),
        ([],),
        (None,),
        ([1, None],),
        ([10**6],),
        ([-1],),
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xe6",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_query_digests_match_reference(spark, sample_dir, encode_whole):
    def make_expected_row(row):
        token_ids = encode_whole(row["text"])
        texts = " ".join(map(str, token_ids)), row["text"]
        return (
            row["doc_id"],
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_same_rows(
        bpe_round_trip(spark, sample_dir),
        map(make_expected_row, read_table_rows(sample_dir, "documents")),
    )


def test_empty_table(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
