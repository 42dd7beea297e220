"""Verify text similarity within candidate groups, using tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile is one or two blocks. A text is shuffled once
per tile, not once per candidate pair, and a tile only needs to emit enough links to connect its
matches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scrollgauge.llm.arrays import run_offsets
from scrollgauge.llm.batches import rebatch_by_key_and_size
from scrollgauge.llm.frames import BATCH_BYTES, Store
from scrollgauge.llm.prefixes import Similarity
from scrollgauge.llm.shingles import RarityOrder
from scrollgauge.session import get_shuffle_partitions

# Fixed overhead added to each set's token count, so that blocks of tiny sets are also bounded.
SET_WEIGHT = 256


def _total_weight() -> Column:
    return F.sum(col("size") + SET_WEIGHT)


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _tile_id(*block_ids: Column) -> Column:
    return xxhash64("hub", *block_ids).alias("tile")


def build_spanning_tiles(
    members_df: DataFrame, block_tokens: int, store: Store
) -> DataFrame:
    """Build tiles (tile, node, label) pairing each block of a group with its binary tree parent.

    Every tile includes the hub. The cost is linear, and the tiles connect most of a group of
    near-duplicates regardless of its size.
    """
    members_df = members_df.filter("node <> hub")
    groups_df = store(
        members_df.groupBy("hub").agg(
            ceil(_total_weight() / block_tokens).alias("blocks")
        )
    )
    hubs_df = groups_df.withColumn("node", col("hub"))
    block_id = _block_id("blocks")
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    # Tiles are numbered by their child block; the root only gets its own tile if it has no children.
    tile_numbers = F.filter(
        when(expr("node = hub"), all_block_ids).otherwise(
            array(block_id, 2 * block_id + 1, 2 * block_id + 2)
        ),
        lambda number: (number < col("blocks")) & ((number > 0) | (col("blocks") == 1)),
    )
    tiled_df = members_df.join(groups_df, "hub").select(hubs_df.columns).union(hubs_df)
    tiled_df = tiled_df.withColumn("number", explode(tile_numbers))
    return tiled_df.select(_tile_id(col("number")), "node", col("node").alias("label"))


def build_cross_label_tiles(
    members_df: DataFrame, block_tokens: int, store: Store
) -> DataFrame:
    """Build tiles (tile, node, label) covering every pair of group members with different labels.

    A group's core is the label with the largest total weight. Core blocks are never paired with
    each other, so a single-label group has no tiles. A group is also skipped if its members were
    all compared in one spanning tile, because it fits in one block and is each member's ``home``.
    """
    in_spanning_tiles = bool_and(expr("hub IN (home, node)")).alias("were_there")
    labels_df = members_df.groupBy("hub", "label").agg(
        _total_weight().alias("weight"), in_spanning_tiles
    )
    groups_df = labels_df.groupBy("hub").agg(
        (bool_and("were_there") & (F.sum("weight") <= block_tokens)).alias("all_met"),
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / block_tokens).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_tokens).alias("stray_blocks"),
    )
    is_core = col("label") == col("core")
    non_core_blocks = col("stray_blocks")
    block_id = when(is_core, non_core_blocks + _block_id("core_blocks")).otherwise(
        _block_id("stray_blocks")
    )
    num_partner_blocks = when(is_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    pending_groups_df = store(groups_df.filter((non_core_blocks > 0) & ~col("all_met")))
    assigned_df = members_df.join(pending_groups_df, "hub").withColumn("own", block_id)
    # Each non-core block shares a tile with at least one other, which also covers its internal pairs.
    partner_block_ids = array_remove(
        sequence(lit(0), num_partner_blocks - 1), col("own")
    )
    tiled_df = assigned_df.withColumn("other", explode(partner_block_ids))
    return tiled_df.select(
        _tile_id(least("own", "other"), greatest("own", "other")), "node", "label"
    )


@dataclass(frozen=True)
class Verifier:
    """Compares the texts within each tile of a task's record batches."""

    similarity: Similarity
    order: RarityOrder

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each label to the smallest in its component, skipping already connected pairs."""
        for tile in self._tiles_in(batches):
            roots = tile.labels.copy()
            for row in tile.probers:
                similar_indices, _ = tile.partners(row, roots[:row] != roots[row])
                if len(similar_indices):
                    merged_roots = np.append(roots[similar_indices], roots[row])
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()
            is_relabelled = roots < tile.labels
            yield pa.record_batch(
                {"node": tile.labels[is_relabelled], "root": roots[is_relabelled]}
            )

    def pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the labels and Jaccard similarity of every pair of similar sets."""
        for tile in self._tiles_in(batches):
            for row in tile.probers:
                similar_indices, jaccard = tile.partners(row, np.ones(row, bool))
                node = np.full(len(similar_indices), tile.labels[row])
                other = tile.labels[similar_indices]
                yield pa.record_batch(
                    {"node": node, "other": other, "jaccard": jaccard}
                )

    def _tiles_in(self, batches: Iterable[pa.RecordBatch]) -> Iterator["_Tile"]:
        for batch in rebatch_by_key_and_size(batches, "tile", "text", BATCH_BYTES):
            token_sets = self.order.token_sets(batch["text"])
            for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
                yield _Tile(batch[start:stop], token_sets[start:stop], self.similarity)


def verified_links(
    tiles_df: DataFrame, texts_df: DataFrame, verifier: Verifier
) -> DataFrame:
    """Return links (node, root) between labels connected by similar texts within a tile.

    ``texts_df`` has the columns node, size, text and matches. ``matches`` is 0 for a set that is
    known not to be similar to any smaller set.
    """
    return _join_tile_texts(tiles_df, texts_df).mapInArrow(
        verifier.links, "node long, root long"
    )


def verified_pairs(
    tiles_df: DataFrame, texts_df: DataFrame, verifier: Verifier
) -> DataFrame:
    """Like :func:`verified_links`, but return every similar pair as (node, other, jaccard)."""
    schema = "node long, other long, jaccard double"
    return (
        _join_tile_texts(tiles_df, texts_df)
        .mapInArrow(verifier.pairs, schema)
        .distinct()
    )


def _join_tile_texts(tiles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    tiled_df = tiles_df.join(texts_df, "node").repartition(
        get_shuffle_partitions(texts_df.sparkSession), "tile"
    )
    return tiled_df.sortWithinPartitions("tile", "size", "node")


class _Tile:
    """The token sets of one tile, sorted by ascending size."""

    def __init__(
        self, rows: pa.RecordBatch, token_sets: list[np.ndarray], similarity: Similarity
    ):
        self.similarity = similarity
        self.labels = rows["label"].to_numpy()
        self.matches = rows["matches"].to_numpy()
        self.probers = np.flatnonzero(self.matches)
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        self.sets = _BitSets(token_sets)
        self.prefixes = _BitSets(similarity.longest_prefixes(token_sets))

    def partners(
        self, row: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of earlier sets similar to set ``row``.

        Only sets in ``candidate_mask`` that share the required number of prefix tokens are verified.
        """
        similarity = self.similarity
        size = self.sizes[row]
        min_matches = self.matches[row]
        is_large_enough = similarity.is_met(self.sizes[:row], size, self.sizes[:row])
        candidates = np.flatnonzero(candidate_mask & is_large_enough)
        if not len(candidates):
            return candidates, np.empty(0)
        prefix_overlaps = self.prefixes.overlaps(
            row, candidates, similarity.slack(size) + min_matches
        )
        candidates = candidates[prefix_overlaps >= min_matches]
        overlaps = self.sets.overlaps(row, candidates, size)
        sizes = self.sizes[candidates]
        is_similar = similarity.is_met(overlaps, size, sizes)
        return (
            candidates[is_similar],
            (overlaps / (size + sizes - overlaps))[is_similar],
        )


class _BitSets:
    """A bit matrix with one row per set and one column per token shared by two or more sets."""

    def __init__(self, token_sets: list[np.ndarray]):
        sizes = [len(tokens) for tokens in token_sets]
        _, codes, counts = np.unique(
            np.concatenate(token_sets), return_inverse=True, return_counts=True
        )
        # Tokens that occur in only one set map to column 0, whose bit is never set.
        columns = (np.cumsum(counts > 1) * (counts > 1))[codes]
        self.columns = np.split(columns, np.cumsum(sizes[:-1], dtype=np.int64))
        self.width = 64 * (int(columns.max()) // 64 + 1)
        self.rows = np.stack([self._pack(row) for row in self.columns])

    def _pack(self, columns: np.ndarray) -> np.ndarray:
        bits = np.zeros(self.width, bool)
        bits[columns] = columns > 0
        return np.packbits(bits).view(np.uint64)

    def overlaps(self, row: int, candidates: np.ndarray, length: int) -> np.ndarray:
        """Count how many of the first ``length`` tokens of set ``row`` occur in each candidate."""
        intersection = self.rows[candidates] & self._pack(self.columns[row][:length])
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
