"""Tokenise and dictionary-encode a batch of texts, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from scrollgauge.llm.arrays import sizes_to_offsets
from scrollgauge.llm.batches import flatten_to_bytes, lengths_of

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` into a ``vocabulary``, with each text's ``offsets``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Keep only the words whose entry in ``vocabulary_mask`` is true."""
        word_mask = vocabulary_mask[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.offsets)
        return Words(
            self.vocabulary, self.codes[word_mask], self.offsets - dropped_before
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words matching ``WORD_PATTERN``. Null texts yield no words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(lengths_of(tokens)),
    )
    return words.only(lengths_of(words.vocabulary) > 0)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and each string's offsets."""
    text = flatten_to_bytes(strings)[0].tobytes().decode()
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
