"""Exact order statistics, computed by histogram refinement instead of sorting.

The first pass counts values into coarse bins. Later passes subdivide only the bins containing a
target rank, until each has a single distinct value. Input rows are never shuffled, a heavily skewed
value is just one large count, and the amount collected to the driver doesn't grow with the data.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, rint, signum, when

# Doubles span about 2,100 powers of two on either side of zero: at most 68,000 coarse bins.
BINS_PER_DOUBLING = 16

# Each subdivision resolves 11 of the 49 bits left in a coarse bin, so five passes always suffice.
BINS_PER_SUBDIVISION = 2048


class _Bin(NamedTuple):
    lowest: float | None
    highest: float | None
    rows: int

    @property
    def is_mixed(self) -> bool:
        return self.lowest is not None and self.lowest < self.highest

    @property
    def sort_key(self) -> tuple[int, float]:
        if self.lowest is None:
            return -1, 0.0
        return (1, 0.0) if math.isnan(self.lowest) else (0, self.lowest)


def get_values_at_ranks(
    df: DataFrame, column: str, ranks_fn: Callable[[int], Sequence[int]]
) -> list[float | None]:
    """Return a numeric column's values at the target ranks, or an empty list if ``df`` is empty.

    ``ranks_fn`` takes the row count and returns the target ranks, where 0 is the highest value.
    NaN sorts above all numbers and null below them. ``df`` is scanned several times, so it must
    be deterministic.
    """
    values_df = df.select(col(column).cast("double").alias("value"))
    magnitude = rint(log2(F.abs("value")) * BINS_PER_DOUBLING)
    bins = _count_into_bins(values_df, signum("value"), magnitude)
    if not bins:
        return []
    target_ranks = ranks_fn(sum(b.rows for b in bins))
    while True:
        bins.sort(key=lambda b: b.sort_key, reverse=True)
        cumulative_counts = list(accumulate(b.rows for b in bins))
        target_bins = [
            bins[bisect_right(cumulative_counts, rank)] for rank in target_ranks
        ]
        mixed_bins = {b for b in target_bins if b.is_mixed}
        if not mixed_bins:
            return [b.lowest for b in target_bins]
        bins = [b for b in bins if b not in mixed_bins] + _subdivide_bins(
            values_df, mixed_bins
        )


def _subdivide_bins(values_df: DataFrame, bins: set[_Bin]) -> list[_Bin]:
    value = col("value")
    in_any_bin, bin_keys = lit(False), []
    for lowest, highest, _ in bins:
        in_any_bin |= value.between(lowest, highest)
        sub_bin_index = floor(
            (value - lowest) / (highest - lowest) * BINS_PER_SUBDIVISION
        )
        bin_keys.append(when(value.between(lowest, highest), sub_bin_index))
    return _count_into_bins(values_df.filter(in_any_bin), *bin_keys)


def _count_into_bins(values_df: DataFrame, *bin_keys: Column) -> list[_Bin]:
    histogram_df = values_df.groupBy(*bin_keys).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        count("*").alias("rows"),
    )
    return [_Bin(*row) for row in histogram_df.select(*_Bin._fields).collect()]
