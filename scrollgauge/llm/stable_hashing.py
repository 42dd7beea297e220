"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

Uses the p-stable hashes of Datar, Immorlica, Indyk and Mirrokni (2004) and the probe sequence of
Lv, Josephson, Wang, Charikar and Li (2007). These target Euclidean distance, so vectors are first
mapped onto the unit sphere, where the nearest neighbours are those with the largest inner product.
"""

from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 32

# The low bits of a bucket id identify its cell, the unit for partitioning buckets across tasks.
CELL_BITS = 32
CELL_MASK = 2**CELL_BITS - 1


def augment_rows(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Divide vectors by ``radius``, a bound on their norms, and append a coordinate for unit norm."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def augment_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalise each vector to unit length and append a zero coordinate."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.zeros(len(unit_vectors))])


@dataclass(frozen=True)
class HashTables:
    """LSH parameters per table and hash: a projection in slot widths, a shift and an odd multiplier.

    A bucket id is a per-table offset plus the first ``hashes`` slot indices weighted by their
    multipliers (``codes``). Only the first ``routing`` hashes affect the id's cell bits. Tables are
    assigned round-robin to ``families`` that share those hashes, so a row maps to one cell per family.
    """

    directions: np.ndarray
    shifts: np.ndarray
    codes: np.ndarray
    radius: float
    hashes: int = 0
    probes: int = 1
    routing: int = 0
    families: int = 1
    # Recall on known neighbours, measured during tuning.
    recall: float = 1.0

    @classmethod
    def draw(cls, tables: int, dimensions: int, radius: float, width: float, seed: int):
        """Generate random tables. Each has a single bucket until ``hashes`` is increased."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(tables, MAX_HASHES, dimensions + 1)) / width
        codes = rng.integers(2**63, size=(tables, MAX_HASHES + 1)) | 1
        return cls(directions, rng.random((tables, MAX_HASHES)), codes, radius)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors before augmentation."""
        return self.directions.shape[2] - 1

    def _in_use(self, params: np.ndarray) -> np.ndarray:
        """Select each table's active hash parameters. Routing hashes come from its family's first table."""
        table_idx, hash_idx = np.ogrid[: len(params), : self.hashes]
        return params[
            np.where(hash_idx < self.routing, table_idx % self.families, table_idx),
            hash_idx,
        ]

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        projected = np.tensordot(augmented, self._in_use(self.directions), axes=(1, 2))
        return projected + self._in_use(self.shifts)

    def _slot_codes(self) -> np.ndarray:
        is_routing_hash = np.arange(self.hashes) < self.routing
        return self._in_use(self.codes) << np.where(is_routing_hash, 0, CELL_BITS)

    def _numbers(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        member_idx, family_idx = np.divmod(np.arange(len(self.codes)), self.families)
        table_codes = self.codes[family_idx, -1] + (member_idx << CELL_BITS)
        return (slots * self._slot_codes()).sum(axis=2) + table_codes

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return self._numbers(self._positions(augment_rows(vectors, self.radius)))

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return the ``probes`` buckets most likely to hold a neighbour, best first, per query and table.

        Perturbing a hash to an adjacent slot costs the squared distance to that slot. Costs are
        additive, so a beam search over the hashes finds the lowest-cost combinations exactly.
        """
        positions = self._positions(augment_queries(queries))
        buckets = self._numbers(positions)[..., None]
        costs = np.zeros(buckets.shape)
        for slot_offset, code in zip(
            np.moveaxis(positions % 1, 2, 0), self._slot_codes().T
        ):
            slot_offset = slot_offset[..., None]
            code = code[:, None]
            buckets = np.concatenate([buckets, buckets - code, buckets + code], axis=2)
            costs = np.concatenate(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2], axis=2
            )
            best_indices = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            buckets, costs = (
                np.take_along_axis(x, best_indices, axis=2) for x in (buckets, costs)
            )
        return buckets

    def tuned(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        target_recall: float,
        max_probes: int,
    ) -> "HashTables":
        """Return tables with the most hashes, then fewest probes, reaching ``target_recall`` on known pairs.

        At most half of the hashes are used for routing, so that tables within a family still differ.
        """
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
        best = self
        for num_hashes in range(1, MAX_HASHES + 1):
            routing = min(self.routing, num_hashes // 2)
            candidate = replace(
                self, hashes=num_hashes, probes=max_probes, routing=routing
            )
            hits = (
                candidate.probe_order(unique_queries)[inverse]
                == candidate.buckets(neighbours)[..., None]
            )
            recall_by_probe = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
                axis=0
            )
            if recall_by_probe[-1] < target_recall:
                break
            last_probe = int(recall_by_probe.searchsorted(target_recall))
            best = replace(
                candidate,
                probes=last_probe + 1,
                recall=float(recall_by_probe[last_probe]),
            )
        return best
