"""Utilities for rebatching Arrow data within a task and converting it to and from NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrollgauge.llm.arrays import sizes_to_offsets, run_offsets


def lengths_of(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list. Nulls have length 0."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a byte array and offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_row_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into [start, stop) ranges that exceed ``target_size`` by at most one row."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key_and_size(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`rebatch_by_key`, then split batches by the total length of ``column``.

    Each batch exceeds ``target_size`` by at most one key group.
    """
    for batch in rebatch_by_key(batches, key):
        group_offsets = run_offsets(batch[key].to_numpy())
        group_sizes = np.add.reduceat(lengths_of(batch[column]), group_offsets[:-1])
        for start, stop in iter_row_ranges(group_sizes, target_size):
            yield batch[group_offsets[start] : group_offsets[stop]]
