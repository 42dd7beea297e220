"""Document fingerprinting with closed syncmers, and positional similarity between fingerprints.

A k-mer (k consecutive bytes) is a closed syncmer if its smallest s-mer is its first or last one.
See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological
sequences" (2021). Selection depends only on the k-mer, so a passage has the same anchors regardless
of its position, and consecutive anchors are at most k - s bytes apart.

A fingerprint encodes a text's anchors in order, as eight Base64 characters each: 40 bits of the
k-mer's hash, plus its distance from the previous anchor.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from scrollgauge.llm.arrays import (
    ranges,
    run_offsets,
    splitmix64,
    sliding_min,
    iter_overlapping_chunks,
    window_hashes,
)
from scrollgauge.llm.batches import binary_array, flatten_to_bytes
from scrollgauge.llm.frames import valid_text, with_arrow_columns

ANCHOR_BYTES = 6
ANCHOR_CHARS = 8


@dataclass(frozen=True)
class Syncmers:
    """Syncmer selection with given k-mer and s-mer lengths. Density is about 2 / (k - s + 1)."""

    k: int = 40
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k from 1 to 255 longer")

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return syncmer start offsets and hashes for a buffer of concatenated texts."""
        chunk_anchors = [
            self._closed(chunk, offset)
            for offset, chunk in iter_overlapping_chunks(data, self.k)
        ]
        starts, hashes = map(np.concatenate, zip(*chunk_anchors))
        in_one_text = starts + self.k <= offsets[offsets.searchsorted(starts, "right")]
        return starts[in_one_text], hashes[in_one_text]

    def _closed(
        self, data: np.ndarray, chunk_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        smer_hashes = window_hashes(data, self.s)
        min_hashes = sliding_min(smer_hashes, self.k - self.s + 1)
        is_closed = (smer_hashes[: len(min_hashes)] == min_hashes) | (
            smer_hashes[self.k - self.s :] == min_hashes
        )
        starts = np.flatnonzero(is_closed)
        hashes = smer_hashes[starts + self.k - self.s]
        for smer_offset in range(0, self.k - self.s, self.s):
            hashes = splitmix64(hashes) + smer_hashes[starts + smer_offset]
        return chunk_offset + starts, hashes

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text."""
        data, offsets = flatten_to_bytes(texts)
        starts, hashes = self.anchors(data, offsets)
        anchor_offsets = starts.searchsorted(offsets)
        unanchored_rows = np.flatnonzero(
            (np.diff(anchor_offsets) == 0) & (np.diff(offsets) > 0)
        )
        text_hashes = np.uint64(
            [
                xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
                for i in unanchored_rows
            ]
        )
        starts = np.insert(
            starts, anchor_offsets[unanchored_rows], offsets[unanchored_rows]
        )
        hashes = np.insert(hashes, anchor_offsets[unanchored_rows], text_hashes)

        relative_starts = starts - offsets[offsets.searchsorted(starts, "right") - 1]
        gaps = np.minimum(np.diff(starts, prepend=0), relative_starts)
        packed = (hashes << np.uint64(8) | gaps.astype(np.uint64)).astype("<u8")
        encoded = base64.b64encode(
            packed.view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES].tobytes()
        )
        encoded_offsets = ANCHOR_CHARS * starts.searchsorted(offsets)
        return binary_array(encoded, encoded_offsets).cast(pa.string())


def read_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into the byte positions and hashes of its anchors."""
    raw = base64.b64decode(fingerprint)
    packed = np.ndarray(
        len(raw) // ANCHOR_BYTES, "<i8", raw + bytes(8), strides=(ANCHOR_BYTES,)
    )
    return np.cumsum(packed & 0xFF), packed >> 8 & (2**40 - 1)


def _disambiguate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique keys that pack (hash, occurrence index), along with the sort order."""
    order = hashes.argsort(kind="stable")
    sorted_hashes = hashes[order]
    return sorted_hashes << 23 | ranges(0, np.diff(run_offsets(sorted_hashes))), order


def likeness(left: str, right: str) -> float:
    """Return the fraction of two fingerprints' anchors that match by position, from 0 to 1.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other text. A pair
    matches if its byte shift is zero or equals that of an adjacent pair, so moved passages count
    but isolated k-mers don't. Identical fingerprints score 1, even if both are empty.
    """
    if left == right or not left or not right:
        return float(left == right)
    matches, _ = _match_anchors(*sorted([left, right]))
    return 2 * ANCHOR_CHARS * len(matches) / (len(left) + len(right))


def find_common_passages(
    left: str, right: str, syncmers: Syncmers = Syncmers()
) -> list[tuple[int, int, int]]:
    """Return (left start, right start, length) in bytes for each passage two fingerprints share.

    A passage is two or more matching anchors (see :func:`likeness`) that have the same shift and
    cover a contiguous byte range. For a passage that occurs once in each text, both boundaries are
    accurate to within k - s bytes.
    """
    if not left or not right:
        return []
    left_pos, right_pos = _match_anchors(left, right)
    is_boundary = np.ones(len(left_pos) + 1, bool)
    is_boundary[1:-1] = (np.diff(left_pos) != np.diff(right_pos)) | (
        np.diff(left_pos) > syncmers.k
    )
    bounds = (
        left_pos[is_boundary[:-1]],
        right_pos[is_boundary[:-1]],
        left_pos[is_boundary[1:]],
    )
    return [
        (left_start, right_start, left_last - left_start + syncmers.k)
        for left_start, right_start, left_last in np.column_stack(bounds).tolist()
        if left_start < left_last
    ]


def _match_anchors(left: str, right: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching anchors in both texts, ordered by left position."""
    (left_pos, left_hashes), (right_pos, right_hashes) = read_anchors(
        left
    ), read_anchors(right)
    (left_keys, left_order), (right_keys, right_order) = _disambiguate_hashes(
        left_hashes
    ), _disambiguate_hashes(right_hashes)
    right_indices = np.minimum(right_keys.searchsorted(left_keys), len(right_keys) - 1)
    paired = np.flatnonzero(right_keys[right_indices] == left_keys)
    paired = paired[left_order[paired].argsort()]
    left_pos = left_pos[left_order[paired]]
    right_pos = right_pos[right_order[right_indices[paired]]]
    run_lengths = np.diff(run_offsets(left_pos - right_pos))
    is_match = (run_lengths.repeat(run_lengths) > 1) | (left_pos == right_pos)
    return left_pos[is_match], right_pos[is_match]


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add fingerprint columns; ``columns`` maps each output column to its source text column.

    Fingerprints are deterministic and cover the full text, regardless of length. Null or empty text
    yields an empty fingerprint, and text too short for a syncmer is hashed as a single anchor. If
    several s-mers tie for smallest, the k-mer is selected when any of them is first or last. All
    rows are preserved, including duplicates, and empty input yields empty output. Existing columns
    with an output column's name are overwritten; other columns are unchanged.
    """
    return with_arrow_columns(
        docs,
        lambda *texts: map(syncmers.fingerprints, texts),
        list(map(valid_text, columns.values())),
        ", ".join(f"`{name}` string" for name in columns),
    )


def with_similarity(
    docs: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add similarity columns computed with :func:`likeness`.

    ``columns`` maps each output column to two fingerprint columns. Nulls are treated as empty.
    """

    def compute_similarities(*fingerprints: pa.Array) -> list[list[float]]:
        values = [array.to_pylist() for array in fingerprints]
        return [
            list(map(likeness, left, right))
            for left, right in zip(values[::2], values[1::2])
        ]

    return with_arrow_columns(
        docs,
        compute_similarities,
        list(map(valid_text, chain.from_iterable(columns.values()))),
        ", ".join(f"`{name}` double" for name in columns),
    )


def with_common_passages(
    pairs: DataFrame,
    left_column: str,
    right_column: str,
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add a ``passages`` column by applying :func:`find_common_passages` to two fingerprint columns.

    The result is empty if either fingerprint is null, empty, or from a text too short for two
    syncmers. Rows and other columns are handled as in :func:`with_fingerprints`.
    """

    def align_batch(left: pa.Array, right: pa.Array) -> list[list]:
        fingerprint_pairs = zip(left.to_pylist(), right.to_pylist())
        return [[find_common_passages(*pair, syncmers) for pair in fingerprint_pairs]]

    schema = "passages array<struct<start: long, other_start: long, length: long>>"
    return with_arrow_columns(
        pairs, align_batch, list(map(valid_text, (left_column, right_column))), schema
    )
