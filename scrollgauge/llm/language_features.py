"""Word features for language identification: affixes, character n-grams and lexicon membership."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrollgauge.llm.arrays import offsets_to_row_indices, splitmix64
from scrollgauge.llm.words import Words, code_points, matches_pattern, split_words

# Number of feature hashing buckets, each with one weight per language.
NUM_FEATURES = 1 << 16

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
_PREFIX = np.uint64(1 << 61)
_SUFFIX = np.uint64(1 << 62)
_LEXICON = np.uint64(1 << 63)


def extract_alphabetic_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words that contain a letter, and their word indices within each text.

    Words are lowercased and stripped of everything but letters and combining marks.
    """
    vocabulary, codes, offsets = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    words = Words(encoded.dictionary, encoded.indices.to_numpy()[codes], offsets)
    has_letter = matches_pattern(words.vocabulary, r"\pL")
    alpha_words = words.only(has_letter)
    return (
        alpha_words,
        np.flatnonzero(has_letter[words.codes])
        - offsets[offsets_to_row_indices(alpha_words.offsets)],
    )


class WordFeatures(NamedTuple):
    """A sparse word-by-feature matrix, with a 1 at each (``words[i]``, ``features[i]``)."""

    words: np.ndarray
    features: np.ndarray
    n_words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the (language, feature) weights of each word into a (word, language) score matrix."""
        language_scores = [
            np.bincount(self.words, w[self.features], self.n_words) for w in weights
        ]
        return np.stack(language_scores, axis=1)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by language and feature. This is the transpose of :meth:`scores`."""
        return np.stack(
            [
                np.bincount(self.features, x[self.words], NUM_FEATURES)
                for x in word_values.T
            ]
        )


def build_word_features(
    vocabulary: pa.Array, lexicons: Sequence[pa.Array]
) -> WordFeatures:
    """Build hashed features for a vocabulary of distinct words, given each language's lexicon."""
    chars, offsets = code_points(vocabulary)
    word_indices = offsets_to_row_indices(offsets)
    char_positions = np.arange(len(chars)) - offsets[word_indices]
    remaining = np.diff(offsets)[word_indices] - char_positions

    feature_groups = []
    ngram_hashes = np.zeros(len(chars), np.uint64)
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = splitmix64(ngram_hashes + np.roll(chars, 1 - size))
        in_bounds = remaining >= size
        if size <= MAX_NGRAM_LENGTH:
            feature_groups.append((word_indices[in_bounds], ngram_hashes[in_bounds]))
        if size <= MAX_AFFIX_LENGTH:
            for salt, is_affix in (
                (_PREFIX, in_bounds & (char_positions == 0)),
                (_SUFFIX, remaining == size),
            ):
                feature_groups.append(
                    (word_indices[is_affix], splitmix64(ngram_hashes[is_affix] ^ salt))
                )

    vocab_indices = (
        pc.index_in(pa.chunked_array(lexicons), vocabulary).fill_null(-1).to_numpy()
    )
    lang_indices = np.arange(len(lexicons), dtype=np.uint64).repeat(
        list(map(len, lexicons))
    )
    feature_groups.append(
        (
            vocab_indices[vocab_indices >= 0],
            splitmix64(lang_indices[vocab_indices >= 0] ^ _LEXICON),
        )
    )

    words, hashes = map(np.concatenate, zip(*feature_groups))
    return WordFeatures(
        words, hashes.view(np.int64) & (NUM_FEATURES - 1), len(vocabulary)
    )
