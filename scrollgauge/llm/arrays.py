"""NumPy utilities for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterator

import numpy as np

# Number of windows hashed per chunk, sized so the hashes fit in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 16


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return shifts + np.arange(len(shifts))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def iter_overlapping_chunks(
    data: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start, chunk) pairs that overlap so each sliding window is in exactly one chunk."""
    for start in range(0, len(data) + 1, WINDOWS_PER_CHUNK):
        yield start, data[start : start + WINDOWS_PER_CHUNK + width - 1]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each ``width``-byte sliding window, based only on its content."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    current_width = min(width, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - current_width + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(uint64_view & np.uint64(256**current_width - 1))
    while current_width < width:
        step = min(current_width, width - current_width)
        odd_factor = np.uint64(pow(0xD1342543DE82EF95, current_width, 2**64))
        hashes = hashes[:-step] * odd_factor + hashes[step:]
        current_width += step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
