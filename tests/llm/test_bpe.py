"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scrollgauge.llm import queries
from scrollgauge.llm.bpe import SPLIT_PATTERN, Tokenizer, decode, encode
from scrollgauge.llm.merging import MAX_ROW_WIDTH
from scrollgauge.sources.literals import create_df
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.spellings.to_pylist())}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


UNASSIGNED_CATEGORIES = ("Cn", "Cs")
assigned_chars = st.characters(exclude_categories=UNASSIGNED_CATEGORIES)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text(assigned_chars) | st.text("ae nst'\n1é.", max_size=80), min_size=1)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_assigned_unicode_characters_match_tiktoken(tokenizer, expected_ids):
    characters = (
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in UNASSIGNED_CATEGORIES
    )
    text = "".join(f" {character}'s" for character in characters)
    assert tokenizer.encode(pa.array([text]))[0].as_py() == expected_ids(text)


@pytest.mark.parametrize("length", [MAX_ROW_WIDTH, MAX_ROW_WIDTH + 1, 30_000])
def test_long_pieces_match_tiktoken(tokenizer, expected_ids, length):
    texts = [
        "a" * length,
        " " * length,
        "".join(random.Random(0).choices("aeinrst", k=length)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_merges_leftmost_lowest_rank_pair_and_preserves_whole_tokens():
    ranks = {bytes([n]): n for n in range(256)} | {b"ab": 256, b"aa": 257, b"xyz": 258}
    ids = Tokenizer(ranks).encode(pa.array(["aaa", "aab", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[257, 97], [97, 256], [258], list(b"xyzx")]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, expected_ids):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = decode(encode(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer, expected_ids):
    rows = [(None,), ([],), ([-1, *expected_ids("hi"), None, 10**6],)]
    decoded_df = decode(create_df(spark, rows, "token_ids array<int>"), tokenizer)
    assert [row.decoded for row in decoded_df.collect()] == [b"", b"", b"hi"]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode(encode(make_documents(spark, []), tokenizer), tokenizer).collect() == []
    )


def test_query_matches_tiktoken_on_supplied_documents(
    spark, supplied_dir, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )

    docs = pq.read_table(f"{supplied_dir}/documents.parquet").to_pydict()
    expected = list(map(build_expected_row, docs["doc_id"], docs["text"]))
    assert_same_rows(queries.token_round_trip(spark, supplied_dir), expected)
