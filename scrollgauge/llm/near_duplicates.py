"""Group near-duplicate documents using an exact Jaccard join on their word shingle sets.

Documents with identical sets are collapsed into one node. Adaptive prefix filtering builds groups
of candidate nodes, which are verified in two passes. The first pass compares each node with a
bounded subset of just one of its groups. The second covers every candidate pair that the first left
unconnected. This finds every edge that affects the connected components, while avoiding all-pairs
comparison within large groups of near duplicates.

Shingles are compared by 56-bit hashes. For two texts of a million words each, a collision inflates
the overlap by one shingle in about 1 of 70,000 comparisons.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    max_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from scrollgauge.llm.components import connected_components
from scrollgauge.llm.frames import (
    Store,
    row_key,
    temp_column_name,
    stored_steps,
    with_arrow_columns,
)
from scrollgauge.llm.prefixes import Similarity, build_candidate_groups
from scrollgauge.llm.shingles import RarityOrder, fit_rarity_order
from scrollgauge.llm.verification import (
    Verifier,
    build_cross_label_tiles,
    build_spanning_tiles,
    verified_links,
    verified_pairs,
)
from scrollgauge.sources.scratch import materialize

# Number of shingles per block of a candidate group. A task holds two blocks at a time.
BLOCK_TOKENS = 200_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles`` and ``component_id``.

    Documents are linked when the similarity of their shingle sets meets or exceeds the threshold.
    ``component_id`` is the smallest id in the connected component. A text shorter than the shingle
    size forms a single shingle. A null text or one without words has no shingles and is never
    linked. Texts are never truncated.

    Duplicate rows and rows that share an id are all preserved. Null ids are linked normally, but
    ``component_id`` is null only if every id in the component is. Other columns are ignored, and
    empty input produces empty output. ``block_tokens`` only affects how the work is partitioned.
    """
    rows = _find_group_representatives(
        _select_keyed_texts(docs, id_column, text_column), similarity, block_tokens
    )
    return rows.select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`.

    All columns are preserved. Among rows with the same id and text, an arbitrary one is kept.
    """
    rows = _find_group_representatives(
        _select_keyed_texts(docs, id_column, text_column), similarity, block_tokens
    )
    join_key = temp_column_name()
    representatives = (
        rows.filter("key = first").select(col("key").alias(join_key)).distinct()
    )
    deduplicated = docs.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return deduplicated.join(representatives, join_key, "left_semi").drop(join_key)


class JaccardJoin(NamedTuple):
    """Join result. Documents with identical sets form a class, identified by its smallest id."""

    # One row per document: its id and its class_id.
    classes: DataFrame
    # One row per pair of similar classes: class_id, the larger other_id, and their jaccard.
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardJoin:
    """Return all similar pairs, handling edge cases as :func:`near_duplicate_groups` does.

    Exact duplicates add no cost, but n near duplicates can produce n² / 2 pairs. Prefer
    :func:`near_duplicate_groups` unless the individual pairs are needed.
    """
    texts = _select_keyed_texts(docs, id_column, text_column)
    with stored_steps(docs.sparkSession) as store:
        verifier = Verifier(similarity, fit_rarity_order(texts, similarity.words))
        rows, sets = _deduplicate_shingle_sets(texts, verifier.order, similarity, store)
        groups, candidates = _generate_candidates(sets, texts, similarity, store)
        singletons = candidates.selectExpr(
            "node", "size", "node AS label", "-1L AS home"
        )
        tiles = build_cross_label_tiles(
            store(groups.join(singletons, "node")), block_tokens, store
        )
        pairs = verified_pairs(tiles, candidates, verifier).selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other", "jaccard"
        )
        class_ids = sets.select("node", "signature", col("key.id").alias("class_id"))
        other_ids = class_ids.selectExpr("node AS other", "class_id AS other_id")
        pairs = pairs.join(class_ids, "node").join(other_ids, "other")
        class_id = coalesce("class_id", "key.id").alias("class_id")
        classes = rows.join(class_ids, "signature", "left")
        return JaccardJoin(
            materialize(classes.select(col("key.id").alias(id_column), class_id)),
            materialize(pairs.select("class_id", "other_id", "jaccard")),
        )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = col(text_column).cast("string")
    return docs.select(row_key(id_column, text_column).alias("key"), text.alias("text"))


def _find_group_representatives(
    texts: DataFrame, similarity: Similarity, block_tokens: int
) -> DataFrame:
    """Return each row's ``key``, set ``size``, and its component's smallest key as ``first``."""
    with stored_steps(texts.sparkSession) as store:
        verifier = Verifier(similarity, fit_rarity_order(texts, similarity.words))
        rows, sets = _deduplicate_shingle_sets(texts, verifier.order, similarity, store)
        groups, candidates = _generate_candidates(sets, texts, similarity, store)
        roots = _find_component_roots(groups, candidates, verifier, block_tokens, store)
        set_roots = sets.join(roots, "node", "left")
        set_roots = set_roots.select(
            "signature", coalesce("root", "node").alias("node")
        )
        representatives = store(
            set_roots.join(sets.select("node", col("key").alias("first")), "node")
        )
        first_key = coalesce("first", "key").alias("first")
        return materialize(
            rows.join(representatives, "signature", "left").select(
                "key", "size", first_key
            )
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, order: RarityOrder, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return set metadata for each row, and for each distinct non-empty set with its ``node`` id.

    Node ids are assigned in order of each set's smallest key.
    """
    compute_metadata = partial(_compute_set_metadata, order, similarity)
    schema = "size long, slack long, signature binary, prefix array<long>"
    rows = store(
        with_arrow_columns(texts, compute_metadata, [col("text")], schema).drop("text")
    )
    grouped = rows.filter("size > 0").groupBy("signature", "size", "slack")
    sets = grouped.agg(F.min("key").alias("key"), first("prefix").alias("prefix"))
    return rows, store(
        sets.orderBy("key").withColumn("node", monotonically_increasing_id())
    )


def _compute_set_metadata(
    order: RarityOrder, similarity: Similarity, texts: pa.Array
) -> list:
    """Return the size, slack, full-set signature and longest prefix of each text's shingle set."""
    sets = order.token_sets(texts)
    sizes = np.array([len(tokens) for tokens in sets])
    prefixes = similarity.longest_prefixes(sets)
    return [sizes, similarity.slack(sizes), list(map(xxh3_128_digest, sets)), prefixes]


def _generate_candidates(
    sets: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate groups, and their nodes with text and primary group hub (``home``)."""
    groups, required_matches = build_candidate_groups(sets, similarity, store)
    primary_groups = groups.groupBy("node").agg(
        max_by("hub", struct("lists", "hub")).alias("home")
    )
    nodes = (
        sets.join(primary_groups, "node")
        .join(required_matches, "node", "left")
        .fillna({"matches": 0})
    )
    nodes = nodes.join(texts.dropDuplicates(["key"]), "key")
    return groups, store(nodes.select("node", "home", "size", "matches", "text"))


def _find_component_roots(
    groups: DataFrame,
    candidates: DataFrame,
    verifier: Verifier,
    block_tokens: int,
    store: Store,
) -> DataFrame:
    """Map each linked non-root ``node`` to ``root``, the smallest node in its component."""
    primary_members = candidates.select(col("home").alias("hub"), "node", "size")
    tiles = build_spanning_tiles(primary_members, block_tokens, store)
    roots = connected_components(verified_links(tiles, candidates, verifier), store)

    labelled = candidates.join(roots, "node", "left")
    labelled = labelled.select(
        "node", "size", "home", coalesce("root", "node").alias("label")
    )
    tiles = build_cross_label_tiles(
        store(groups.join(labelled, "node")), block_tokens, store
    )
    return connected_components(
        roots.union(verified_links(tiles, candidates, verifier)), store
    )
