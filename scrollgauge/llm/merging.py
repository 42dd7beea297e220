"""Vectorized byte-pair encoding (BPE) merges, using padded matrices with one piece per row."""

import heapq
from collections.abc import Mapping

import numpy as np

from scrollgauge.llm.arrays import sizes_to_offsets, ranges

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

# Each merge costs a full pass over the row, so longer pieces use a heap instead.
MAX_ROW_WIDTH = 4096


class PairTable:
    """An open-addressing hash table that maps a token pair to its merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.bits = (3 * len(pairs) + 1).bit_length()
        self.keys = np.full(2**self.bits, -1, np.int64)
        self.ranks = np.full(2**self.bits, NO_TOKEN, np.int32)
        keys = np.fromiter(pairs, np.int64)
        merged = np.fromiter(pairs.values(), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def _first_slots(self, keys):
        return (keys * 0x2545F4914F6CDD1D >> 63 - self.bits) & (2**self.bits - 1)

    def _next(self, slots):
        return (slots + 1) & (2**self.bits - 1)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self.ranks[slots].reshape(left.shape)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or ``NO_TOKEN`` if it cannot be merged."""
        key = left << 32 | right
        slot = self._first_slots(key)
        while self.keys.item(slot) not in (key, -1):
            slot = self._next(slot)
        return self.ranks.item(slot)


def merge_pieces(
    tokens: np.ndarray, offsets: np.ndarray, pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly merge each piece's leftmost lowest-rank pair until no mergeable pair remains.

    Pieces are bucketed by length, in powers of two, so that a matrix is less than half padding.
    """
    tokens, lengths = tokens.copy(), np.diff(offsets)
    widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for width in np.unique(widths[widths <= MAX_ROW_WIDTH]):
        bucket = np.flatnonzero(widths == width)
        positions = ranges(offsets[bucket], lengths[bucket])
        is_token = np.arange(width + 1) < lengths[bucket, None]
        matrix = np.full(is_token.shape, NO_TOKEN, np.int32)
        matrix[is_token] = tokens[positions]
        tokens[positions] = _merge_rows(matrix, pair_table)[is_token]
    for piece in np.flatnonzero(widths > MAX_ROW_WIDTH):
        positions = slice(offsets[piece], offsets[piece + 1])
        tokens[positions] = _merge_long_piece(tokens[positions].tolist(), pair_table)
    return tokens[tokens != NO_TOKEN], sizes_to_offsets(tokens != NO_TOKEN)[offsets]


def _merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge one pair per row per pass, shifting the rest left. The last column must be padding."""
    result = np.full_like(tokens, NO_TOKEN)
    row_ids = np.arange(len(tokens))
    ranks = pair_table.look_up(tokens, np.roll(tokens, -1, axis=1))
    while len(tokens):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        can_merge = merged != NO_TOKEN
        result[row_ids[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
        row_ids, tokens, ranks, pos, merged = (
            values[can_merge] for values in (row_ids, tokens, ranks, pos, merged)
        )

        shift_mask = np.arange(tokens.shape[1] - 1) > pos[:, None]
        tokens, ranks = (
            np.where(shift_mask, x[:, 1:], x[:, :-1]) for x in (tokens, ranks)
        )
        row = np.arange(len(pos))
        tokens[row, pos] = merged
        ranks[row, pos] = pair_table.look_up(merged, tokens[row, pos + 1])
        ranks[row, pos - 1] = pair_table.look_up(tokens[row, pos - 1], merged)
    return result


def _merge_long_piece(tokens: list[int], pair_table: PairTable) -> list[int]:
    """Apply BPE merges to one long piece using a heap. Vacated positions hold ``NO_TOKEN``."""
    size = len(tokens)
    tokens.append(NO_TOKEN)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [(pair_table.rank(tokens[pos], tokens[pos + 1]), pos) for pos in range(size)]
    heapq.heapify(heap)
    while heap[0][0] != NO_TOKEN:
        rank, pos = heapq.heappop(heap)
        if rank == pair_table.rank(tokens[pos], tokens[next_pos[pos]]):
            tokens[pos], tokens[next_pos[pos]] = rank, NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            heapq.heappush(heap, (pair_table.rank(rank, tokens[next_pos[pos]]), pos))
            heapq.heappush(
                heap, (pair_table.rank(tokens[prev_pos[pos]], rank), prev_pos[pos])
            )
    return tokens[:size]
