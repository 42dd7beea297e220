"""Mix sources to target weights by upsampling and downsampling whole documents.

A source's target gives all its documents the same fractional copy count. Rounding each count
independently would add random error to the total, so size-weighted pivotal sampling is used (Deville
and Tillé, 1998): mass, measured in words, moves at random between two undecided documents until
one has an integer copy count. Each step preserves their total and each document's expected mass.
Sampling runs as a tree reduction: each group's undecided document moves up to the next level, and
only the last one in each source is rounded independently.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scrollgauge.llm.arrays import splitmix64
from scrollgauge.llm.frames import (
    Store,
    row_key,
    temp_column_name,
    stored_steps,
    left_join_results,
)
from scrollgauge.llm.words import WORD_PATTERN
from scrollgauge.operators.joins import join_null_safe
from scrollgauge.operators.ordering import with_position
from scrollgauge.sources.scratch import materialize

# Average number of documents per node of the reduction tree.
FAN_IN = 256


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_column: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, repeating ``cycle`` in source code point order, nulls last."""
    sources = docs.select(col(source_column).cast("string").alias("source")).distinct()
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight")
    return with_position(sources, [asc_nulls_last("source")]).select("source", weight)


class MixPlan:
    """The number of copies of each document, as computed by :func:`plan_mix`."""

    def __init__(self, docs: DataFrame, key: Column, decisions: DataFrame):
        self._docs = docs
        self._key = key
        self._decisions = decisions

    def annotated(self) -> DataFrame:
        """Return each row with ``size``, ``source_size``, its source's ``target`` and ``copies``."""
        return left_join_results(self._docs, self._key, self._decisions)

    def mixed(self) -> DataFrame:
        """Return each row repeated by its copy count, with the original columns."""
        copies_column = temp_column_name()
        decisions = self._decisions.select("key", col("copies").alias(copies_column))
        joined = left_join_results(self._docs, self._key, decisions)
        return joined.withColumn(
            copies_column, explode(array_repeat(lit(0), copies_column))
        ).drop(copies_column)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Compute each document's copy count so that word counts per source follow ``weights``.

    ``weights`` has one (source, weight) row per source; unlisted sources are excluded. The mix
    targets ``fraction`` of the total word count. No document appears more than ``max_copies`` times,
    and a source's shortfall is redistributed to the others by weight. Each source is within half a
    document of its target. The same rows and ``seed`` give the same plan regardless of partitioning.

    Null is treated as a regular source. Texts are never truncated; a null text or one without words
    has size 0 and is excluded. Ids may be null or duplicated. Rows with the same id, source and text
    count as one document with their combined size. Empty input produces an empty plan. Other columns
    are ignored, regardless of their names.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    source = col(source_column).cast("string").alias("source")
    key = struct(row_key(id_column, text_column).alias("row"), source)
    word_count = regexp_count(col(text_column).cast("string"), lit(WORD_PATTERN))
    size = coalesce(word_count, lit(0)).cast("long").alias("size")
    doc_sizes = docs.select(key.alias("key"), source, size)
    with stored_steps(docs.sparkSession) as store:
        units = store(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.sum("size").alias("room"))
        )
        sources = units.groupBy("source").agg(
            F.sum("room").alias("source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
        weights = weights.select("source", col("weight").cast("double"))
        sources = store(
            join_null_safe(sources, weights, ["source"], "left").fillna({"weight": 0})
        )
        units = store(
            join_null_safe(
                units, with_targets(sources, fraction, max_copies), ["source"]
            )
        )
        max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        copy_counts = _round_copies(units, max_copies, max_leaves, fan_in, seed, store)
        return MixPlan(docs, key, materialize(copy_counts))


def with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``weight`` and ``source_size``.

    Uses water-filling: words per unit of weight increase until uncapped sources cover the remainder.
    """
    capacity = col("source_size") * float(max_copies)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = capacity <= weight * rate
        remaining = F.sum("source_size") * fraction - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return sources.withColumn("target", least(capacity, weight * rate))
        rate = next_rate


def _round_copies(
    units: DataFrame,
    max_copies: int,
    max_leaves: int,
    fan_in: int,
    seed: int,
    store: Store,
) -> DataFrame:
    """Round each sampling unit's ``copies`` down, then sample which units get one extra copy.

    ``room`` is the word count of the extra copy, and ``mass`` is the portion allocated to the unit.
    """
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    rate = least(rate, lit(max_copies))
    draw = xxhash64("key", lit(seed))
    candidates = units.withColumns(
        {
            "copies": floor(rate),
            "mass": (rate - floor(rate)) * col("room"),
            "draw": draw,
            "node": pmod(draw, "leaves"),
        }
    )
    is_undecided = (col("mass") > 0) & (col("mass") < col("room"))
    decided_dfs = []
    while True:
        sampled = store(
            candidates.groupBy("source", "node").applyInArrow(
                _apply_pivotal_sampling, candidates.schema
            )
        )
        if max_leaves <= fan_in ** len(decided_dfs):
            break
        decided_dfs.append(sampled.filter(~is_undecided))
        parent_columns = {"node": floor(col("node") / fan_in), "draw": xxhash64("draw")}
        candidates = sampled.filter(is_undecided).withColumns(parent_columns)

    copies = col("copies") + (2 * col("mass") > col("room")).cast("int")
    return reduce(DataFrame.union, decided_dfs, sampled).select(
        "key", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def _apply_pivotal_sampling(node: pa.Table) -> pa.Table:
    node = node.sort_by("draw")
    draws = node["draw"].to_numpy().view(np.uint64)
    masses = pivotal_sample(node["mass"].to_numpy(), node["room"].to_numpy(), draws)
    return node.set_column(
        node.schema.get_field_index("mass"), "mass", pa.array(masses)
    )


def pivotal_sample(
    masses: np.ndarray, capacities: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Transfer mass pairwise until at most one unit is strictly between zero and its capacity.

    Preserves the total mass, and each unit's expected mass over the random 64-bit ``draws``.
    """
    masses = masses.copy()
    while len(undecided := np.flatnonzero((masses > 0) & (masses < capacities))) > 1:
        left, right = undecided[:-1:2], undecided[1::2]
        total = masses[left] + masses[right]
        left_max = np.minimum(total, capacities[left])
        right_max = np.minimum(total, capacities[right])
        left_gain = left_max - masses[left]
        right_gain = right_max - masses[right]
        draws = splitmix64(draws)
        select_left = draws[left] / 2.0**64 * (left_gain + right_gain) < right_gain
        masses[left] = np.where(select_left, left_max, total - right_max)
        masses[right] = np.where(select_left, total - left_max, right_max)
    return masses
