"""Batched forward-backward inference for linear-chain conditional random fields (CRFs)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scrollgauge.llm.arrays import sizes_to_offsets, offsets_to_row_indices, ranges


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.add.reduce(weights, axis=1, keepdims=True)


def non_final_positions(offsets: np.ndarray) -> np.ndarray:
    """Return all positions except the last of each chain."""
    return np.flatnonzero(np.diff(offsets_to_row_indices(offsets)) == 0)


class Beliefs(NamedTuple):
    """Forward-backward results per position and label, each up to a scale factor.

    ``own`` holds the unary potentials. The ``forward`` messages cover the current and all earlier
    positions, and the ``backward`` messages cover all later positions.
    """

    own: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the full chain."""
        return _normalise_rows(self.forward * self.backward)

    def transition_counts(self, positions: np.ndarray) -> np.ndarray:
        """Return the expected count of each label transition starting at ``positions``."""
        left = self.forward[positions]
        right = self.own[positions + 1] * self.backward[positions + 1]
        totals = (left @ self.transitions * right).sum(axis=1, keepdims=True)
        return self.transitions * ((left / totals).T @ right)


def forward_backward(
    unary_potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Beliefs:
    """Run exact inference from the unary and transition potentials.

    Positions are packed in time-major order, longest chain first, so that one matrix product
    advances all active chains.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    pack_indices = offsets[np.argsort(-lengths, kind="stable")][
        ranges(0, batch_sizes)
    ] + offsets_to_row_indices(step_offsets)
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, (start, stop) in zip(
            step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
        )
    ]

    potentials = unary_potentials.take(pack_indices, axis=0)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for prev_step, next_step in step_slices:
        forward[next_step] = _normalise_rows(
            forward[prev_step] @ transitions * potentials[next_step]
        )
    for prev_step, next_step in reversed(step_slices):
        backward[prev_step] = _normalise_rows(
            backward[next_step] * potentials[next_step] @ transitions.T
        )

    unpack_indices = np.empty_like(pack_indices)
    unpack_indices[pack_indices] = np.arange(len(pack_indices))
    return Beliefs(
        unary_potentials,
        forward.take(unpack_indices, 0),
        backward.take(unpack_indices, 0),
        transitions,
    )


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, subtracting each row's maximum to avoid overflow."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))
