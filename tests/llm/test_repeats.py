"""Tests for repeated substring removal against brute-force sliding-window counts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrollgauge.llm import queries
from scrollgauge.llm.arrays import WINDOWS_PER_CHUNK, sizes_to_offsets
from scrollgauge.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeat_starts,
    build_suffix_array,
)
from scrollgauge.llm.repeats import annotate_repeats, strip_repeated_text
from tests.llm.made_up import (
    make_documents,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

small_alphabet_bytes = st.text("abc", max_size=40).map(str.encode)


def brute_force_repeat_starts(texts: list[bytes], length: int) -> list[list[int]]:
    windows = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        [n for n, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    for text, starts in zip(encoded, brute_force_repeat_starts(encoded, length)):
        repeat_mask = np.zeros(len(text), bool)
        for start in starts:
            repeat_mask[start : start + length] = True
        boundaries = np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
        cleaned = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append((list(map(tuple, boundaries.reshape(-1, 2).tolist())), cleaned))
    return results


def assert_removals_match_brute_force(docs, length, **options):
    rows = annotate_repeats(docs, length, **options).collect()
    assert len(rows) == docs.count()
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert actual == brute_force_remove_repeats([row.text for row in rows], length)


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 12))
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    text += b"$"
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=6), st.integers(1, 9))
def test_repeats_in_block_do_not_cross_string_boundaries(texts, length):
    offsets = sizes_to_offsets(list(map(len, texts)))
    actual = find_repeat_starts(
        np.frombuffer(b"".join(texts), np.uint8), offsets, length
    )
    by_text = zip(offsets, brute_force_repeat_starts(texts, length))
    assert actual.tolist() == [
        offset + start for offset, starts in by_text for start in starts
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_removals_match_brute_force(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())), 200
    )


def test_handles_length_threshold_periodic_text_and_document_boundaries(spark):
    passage = prose(200, 0)
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[300:500]}{delimiter}" for delimiter in "34"),
        passage[600:700],
        passage[700:800],
        passage[600:800],
        *("y" * 200, "z" * 201, "ab" * 101, "lmnop" * 41, prose(15, 1) * 5),
        prose(60, 2) + " | " + prose(60, 2),
    ]
    assert_removals_match_brute_force(make_documents(spark, texts, partitions=1), 200)


def test_finds_repeats_at_hash_chunk_boundaries(spark):
    text = prose(30_000, 0)
    starts = WINDOWS_PER_CHUNK - 1, 2 * WINDOWS_PER_CHUNK, 3 * WINDOWS_PER_CHUNK - 100
    text_with_repeats = "|".join(
        [text, *(text[start : start + 200] for start in starts)]
    )
    assert_removals_match_brute_force(make_documents(spark, [text_with_repeats]), 200)


@pytest.mark.parametrize("length", [30, 200])
def test_finds_all_repeats_when_frequent_passage_is_split_across_blocks(
    spark, as_if_large, length
):
    passage = prose(70, 0)
    texts = [
        f"{prose(n % 9, n)} {passage[n % 7 :]} {prose(20, -n)}" for n in range(1, 120)
    ]
    texts += [make_near_duplicate(passage, 2, n) for n in range(40)]
    assert_removals_match_brute_force(
        make_documents(spark, texts), length, block_bytes=4 * length
    )


def test_returns_valid_utf8_and_preserves_other_columns(spark):
    shared, clean = prose(60, 0), prose(60, 1)
    texts = [f"1é{shared}è2", f"3©{shared}é4", shared, clean, "", None]
    docs = with_conflicting_columns(make_documents(spark, texts))
    cleaned = strip_repeated_text(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [(0, "12"), (1, "34"), (3, clean), (4, ""), (5, None)]
    assert_same_rows(
        cleaned.select("doc_id", "text", "kept"), [(*r, "extra") for r in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_repeated_text(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_supplied_documents(spark, supplied_dir):
    docs = pq.read_table(f"{supplied_dir}/documents.parquet").to_pydict()
    sizes = [len(text.encode()) for text in docs["text"]]
    removals = brute_force_remove_repeats(docs["text"], 200)
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, (spans, cleaned) in zip(docs["doc_id"], sizes, removals)
    ]
    assert_same_rows(queries.repeated_substrings(spark, supplied_dir), expected)
