"""Word shingles hashed to 64-bit tokens, with a global rarest-first token ordering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scrollgauge.llm.arrays import sizes_to_offsets, ranges, run_offsets, splitmix64
from scrollgauge.llm.batches import lengths_of, iter_row_ranges
from scrollgauge.llm.frames import BATCH_BYTES
from scrollgauge.llm.words import hash_strings, split_words

# Corpus frequencies are counted in fixed-size hash tables, which are aggregated slice by slice.
SHINGLE_COUNTERS = 1 << 21
WORD_COUNTERS = 1 << 19
COUNTER_SLICES = 160


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, with the word hashes they were built from.

    ``words`` is zero-padded after each text, so a text with too few words still yields one shingle.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    first_words: np.ndarray


def build_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every ``width`` consecutive words, ASCII-lowercased, or all of a text's words if fewer."""
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(word_counts + width - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_strings(vocabulary)[
        word_ids
    ]

    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes[:-1] * np.uint64(0xD1342543DE82EF95) + word_hashes[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = ranges(padded_offsets[:-1], shingle_counts)
    return Shingles(
        splitmix64(hashes[starts]),
        sizes_to_offsets(shingle_counts),
        word_hashes,
        starts,
    )


def _counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


@dataclass(frozen=True)
class RarityOrder:
    """Orders shingles by estimated frequency. The order affects performance, not which pairs match.

    A shingle's frequency is the product of its word frequencies, unless its own counter is unusually
    high, as with duplicated passages. Both tables hold log2 relative frequencies in the corpus.
    """

    width: int
    word_shares: np.ndarray
    shingle_shares: np.ndarray

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle tokens, rarest first.

        A token is the shingle's hash with its frequency estimate in the high bits.
        """
        shingles = build_shingles(texts, self.width)
        word_log_freqs = self.word_shares[
            _counter_indices(shingles.words, WORD_COUNTERS)
        ].astype(np.int16)
        expected_log_freqs = sum(
            word_log_freqs[shift:][shingles.first_words] for shift in range(self.width)
        )
        observed_log_freqs = self.shingle_shares[
            _counter_indices(shingles.hashes, SHINGLE_COUNTERS)
        ]
        freq_levels = (
            np.maximum(expected_log_freqs, observed_log_freqs).astype(np.int64) + 127
        )
        tokens = freq_levels << 56 | (shingles.hashes >> np.uint64(8)).view(np.int64)
        rows = (
            np.sort(tokens[start:stop])
            for start, stop in pairwise(shingles.offsets.tolist())
        )
        return [row[run_offsets(row)[:-1]] for row in rows]


def fit_rarity_order(texts: DataFrame, width: int) -> RarityOrder:
    """Count the words and shingles in ``text``. Only aggregated counts are collected to the driver."""
    schema = "slice long, counts binary"
    task_counts = texts.select("text").mapInArrow(
        partial(_count_words_and_shingles, width=width), schema
    )
    counts = np.zeros(SHINGLE_COUNTERS + WORD_COUNTERS, np.float32)
    for slice_id, totals in (
        task_counts.groupBy("slice").applyInArrow(_sum_counter_slices, schema).collect()
    ):
        counts.reshape(COUNTER_SLICES, -1)[slice_id] = np.frombuffer(totals, np.float32)

    shingles, words = np.split(counts, [SHINGLE_COUNTERS])
    excess = np.maximum(shingles - np.quantile(shingles, 2 / 3), 0)
    return RarityOrder(
        width,
        _log_frequencies(words, words.sum()),
        _log_frequencies(excess, shingles.sum()),
    )


def _log_frequencies(counts: np.ndarray, total: float) -> np.ndarray:
    return (
        np.log2(np.clip(counts / max(total, 1), 2.0**-126, 1)).round().astype(np.int8)
    )


def _count_words_and_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SHINGLE_COUNTERS + WORD_COUNTERS, np.int64)
    for batch in batches:
        for start, stop in iter_row_ranges(lengths_of(batch["text"]), BATCH_BYTES):
            shingles = build_shingles(batch["text"][start:stop], width)
            np.add.at(counts, _counter_indices(shingles.hashes, SHINGLE_COUNTERS), 1)
            np.add.at(
                counts,
                SHINGLE_COUNTERS + _counter_indices(shingles.words, WORD_COUNTERS),
                1,
            )
    if counts.any():
        slices = [
            row.tobytes()
            for row in counts.astype(np.float32).reshape(COUNTER_SLICES, -1)
        ]
        yield pa.record_batch({"slice": np.arange(COUNTER_SLICES), "counts": slices})


def _sum_counter_slices(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (counts.as_buffer() for batch in batches for counts in batch["counts"])
    total = sum(
        np.frombuffer(counts, np.float32).astype(np.float64) for counts in slices
    )
    yield pa.record_batch(
        {"slice": [key[0]], "counts": [total.astype(np.float32).tobytes()]}
    )
