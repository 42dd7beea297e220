"""Byte-level byte-pair encoding (BPE) and decoding with tiktoken-compatible token ids."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scrollgauge.llm.arrays import sizes_to_offsets, ranges
from scrollgauge.llm.batches import (
    binary_array,
    flatten_to_bytes,
    lengths_of,
    list_array,
)
from scrollgauge.llm.frames import BATCH_BYTES, valid_text, with_arrow_columns
from scrollgauge.llm.merging import PairTable, merge_pieces

# Pre-tokenization regex for the public 50k vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """Byte-level BPE tokenizer. Token ids are merge ranks, and every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.spellings = pa.array(
            [id_to_token.get(n) for n in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairTable(ranks)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Merges run once per distinct piece in the batch."""
        pieces = [
            pa.array(self.pattern.findall(text), pa.binary())
            for text in texts.to_pylist()
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids, offsets = self._encode_pieces(dict_encoded.dictionary)
        piece_indices = dict_encoded.indices.to_numpy()
        sizes = np.diff(offsets)[piece_indices]
        text_offsets = sizes_to_offsets(sizes)[sizes_to_offsets(list(map(len, pieces)))]
        return list_array(ids[ranges(offsets[piece_indices], sizes)], text_offsets)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map in-vocabulary pieces directly to their ids and merge the rest from byte tokens."""
        data, offsets = flatten_to_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self.spellings).fill_null(-1).to_numpy()
        sizes = np.where(vocab_ids >= 0, 1, np.diff(offsets))
        tokens = self.byte_ids[data[ranges(offsets[:-1], sizes)]]
        offsets = sizes_to_offsets(sizes)
        tokens[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        return merge_pieces(tokens, offsets, self.pairs)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = flatten_to_bytes(self.spellings.take(valid_ids))
        return binary_array(data, offsets[sizes_to_offsets(lengths_of(id_lists))])


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids``, treating special-token strings as ordinary text.

    Null texts are treated as empty and produce no ids. Texts and words are never truncated. When
    pairs have equal rank, the leftmost merges first. All rows are kept, including duplicates, and
    empty input gives empty output. Any existing ``token_ids`` column is overwritten; other columns
    are preserved.
    """
    input_columns = [valid_text(text_column)]
    return with_arrow_columns(
        docs, lambda x: [tokenizer.encode(x)], input_columns, "token_ids array<int>"
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, skipping null and unknown ids."""
    input_columns = [col(ids_column)]
    return with_arrow_columns(
        docs,
        lambda x: [tokenizer.decode(x)],
        input_columns,
        "decoded binary",
        batch_bytes=BATCH_BYTES // 2,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    output_schema = "token_ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, round_trip, [valid_text(text_column)], output_schema
    )
