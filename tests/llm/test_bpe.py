"""Tests that chunked BPE encoding matches tiktoken's encoding of the full text."""

import random

import pytest
import tiktoken

from tests.llm.corpus import make_documents_df, random_text, with_conflicting_columns
from tripwright.llm.bpe import decode_documents, encode_documents
from tripwright.llm.datasets import load_vocabulary

FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "re",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x1c",
    "word",
    "É",
    "日本語",
    "😀",
    "1",
    "2024",
    "!",
    "<|endoftext|>",
    "e\u0301",
    "\0",
    "a" * 45,
    " " * 45,
    "7" * 45,
    "'" * 21,
]
DIGIT_GROUP_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "whole", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, rows, vocabulary, **chunk_options):
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary,
        **chunk_options,
    )
    actual = [
        (doc_id, ids, bytes(decoded))
        for doc_id, ids, decoded in decode_documents(encoded_df, vocabulary).collect()
    ]
    encode = make_reference_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("chunk_size", "pattern"),
    [(1, None), (7, None), (50, None), (20, DIGIT_GROUP_PATTERN)],
)
def test_token_ids_are_independent_of_chunk_boundaries(spark, chunk_size, pattern):
    rng = random.Random(chunk_size)
    vocabulary = load_vocabulary()
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 50))))
        for doc_id in range(300)
    ]
    vocabulary = type(vocabulary)(vocabulary.tokens, pattern or vocabulary.pattern)
    assert_round_trip(spark, rows, vocabulary, chunk_size=chunk_size, overlap=8)


def test_round_trips_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    other_text = random_text(2, 9000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, other_text),
        (3, other_text),
        (None, other_text),
        (None, "x"),
        (4, "ab" * 40_000),
    ]
    assert_round_trip(spark, rows, load_vocabulary())
    assert_round_trip(spark, [], load_vocabulary())


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(spark):
    vocabulary = load_vocabulary()
    token_id_lists = [
        [vocabulary.tokens.index(b"\xc3")],
        [],
        None,
        [None],
        [-1],
        [1, 99_999],
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "ids array<int>"
        ).coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]
