"""Find long repeated substrings in a block of byte strings with the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, as in
Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). The search stops at the minimum repeat length, so any entry still
unresolved at that point is a repeat.
"""

import numpy as np

from scrollgauge.llm.arrays import ranges, run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Each iteration packs as many of the previous iteration's ranks as fit into one sort key.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, min(ranks_per_key * prefix_length, size), prefix_length
        ):
            keys <<= np.uint64(rank_bits)
            keys[:-offset] |= ranks[offset:]
        keys <<= np.uint64(position_bits)
        keys |= positions
        keys.sort()
        order = (keys & np.uint64(2**position_bits - 1)).view(np.int64)
        keys >>= np.uint64(position_bits)
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key


def build_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Build the LCP array from the BWT, capped at ``max_length`` and with a trailing 0.

    Suffixes with a common prefix form an interval of rows. Iteration n extends each prefix of
    length n backwards by every symbol that precedes it. The first time an extended interval's end
    is visited, the suffixes on either side have an LCP of exactly n. Only those intervals need
    another iteration.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    bucket_offsets = run_offsets(bwt[sorted_rows])
    low = bucket_offsets[:-1]
    high = bucket_offsets[1:]

    # Per row: the LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    prev_row[sorted_rows[1:]], next_row[sorted_rows[:-1]] = (
        sorted_rows[:-1],
        sorted_rows[1:],
    )
    prev_row[sorted_rows[low]], next_row[sorted_rows[high - 1]] = -1, size

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[bucket_offsets] = 0
    for length in range(1, max_length):
        if not len(low):
            break
        widths = high - low
        rows = ranges(low, widths)
        first_rows = rows.compress(prev_row[rows] < low.repeat(widths))
        last_rows = rows.compress(next_row[rows] >= high.repeat(widths))
        # The new intervals are disjoint, so sorting pairs their starts with their ends.
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp.take(high) == max_length
        low = low.compress(is_new)
        high = high.compress(is_new)
        lcp[high] = length
    return lcp


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start positions of all ``min_length``-byte substrings that occur more than once."""
    num_strings = len(offsets) - 1
    # Append a unique sentinel to each string so that matches cannot cross string boundaries.
    symbols = data.astype(np.min_scalar_type(256 + num_strings))
    symbols = np.insert(symbols, offsets[1:], 256 + np.arange(num_strings))
    suffix_array = build_suffix_array(symbols)
    is_long_match = build_lcp_array(symbols[suffix_array - 1], min_length) == min_length
    is_repeat_start = np.zeros(len(symbols), bool)
    is_repeat_start[suffix_array.compress(is_long_match[:-1] | is_long_match[1:])] = (
        True
    )
    return np.flatnonzero(is_repeat_start[symbols < 256])
