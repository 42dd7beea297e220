"""Document-level features for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrollgauge.llm.arrays import offsets_to_row_indices, run_offsets, splitmix64
from scrollgauge.llm.words import hash_strings, matches_pattern, split_words

# RE2 patterns for word types. The fraction of a text's words matching each pattern is one signal.
WORD_TYPE_PATTERNS = {
    "upper case": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "without a letter": r"^\PL*$",
    "with a digit": r"\pN",
    "with a symbol": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "ends a sentence": r"\.$",
    "ends a clause": r"[,;:]$",
    "exclaims or asks": r"[!?]$",
    "short": r"^.{1,3}$",
    "very long": r"^.{20}",
}

# Number of feature-hashing buckets for words. These columns follow the other signals.
WORD_HASH_BUCKETS = 128

# Added to the word count in each ratio's denominator, so short texts don't produce extreme values.
SMOOTHING = 4


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, layout, word types, repetition, then hashed words.

    The first column is 0 if and only if the text has no words.
    """
    vocabulary, word_ids, offsets = split_words(texts)
    rows = offsets_to_row_indices(offsets)
    word_counts = np.diff(offsets)
    word_hashes = hash_strings(vocabulary)[word_ids]

    def count_if(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(offsets))

    def count_duplicates(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).view(np.int64))
        return word_counts - np.diff(run_offsets(keys).searchsorted(offsets))

    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[offsets[:-1][word_counts > 0]] = 0
    counts = [
        pc.count_substring(texts, "\n").to_numpy(),
        *(
            count_if(matches_pattern(vocabulary, pattern)[word_ids])
            for pattern in WORD_TYPE_PATTERNS.values()
        ),
        count_if(word_hashes == prev_hashes),
        count_duplicates(word_hashes),
        count_duplicates(splitmix64(prev_hashes) + word_hashes),
    ]
    bins = rows * WORD_HASH_BUCKETS + (word_hashes % np.uint64(WORD_HASH_BUCKETS)).view(
        np.int64
    )
    bucket_counts = np.bincount(bins, minlength=len(texts) * WORD_HASH_BUCKETS).reshape(
        -1, WORD_HASH_BUCKETS
    )
    ratios = np.column_stack([*counts, bucket_counts]) / (
        word_counts[:, None] + SMOOTHING
    )
    chars_per_word = pc.utf8_length(texts).to_numpy() / np.maximum(word_counts, 1)
    return np.column_stack(
        [np.log1p(word_counts), np.log1p(chars_per_word), ratios]
    ).astype(np.float32)
