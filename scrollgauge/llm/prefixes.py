"""Generate candidates for a Jaccard join using adaptive prefix filtering.

Under a global token ordering, two similar sets share a token in their prefixes. Extending those
prefixes by m - 1 tokens guarantees m shared tokens. A longer prefix reads more posting lists but
leaves fewer candidates to verify; see Wang, Li and Feng, "Can we beat the prefix
filtering?" (2012). Every set is indexed by its longest prefix, and probes the index for smaller
similar sets using its lowest-cost prefix.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from scrollgauge.llm.frames import Store

# Posting lists with more sets than this count as long and are never expanded into pairs.
SHORT_POSTING_LIST_LENGTH = 8

# Base cost of verifying a candidate, measured in postings read. Each token adds one more.
VERIFY_COST = 50


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity, in ``percent``, over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def is_met(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of each set's tokens can be missing from a similar set."""
        return sizes * (100 - self.percent) // 100

    def longest_prefixes(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Return each ordered set's prefix for the maximum number of matches it can require.

        That number grows no faster than the required overlap, so the longest prefix of a smaller
        similar set always contains those matches.
        """
        sizes = np.array([len(tokens) for tokens in sets])
        min_overlap = sizes - self.slack(sizes)
        max_matches = 3 + min_overlap * (100 - self.percent) // 400
        return [
            tokens[:length]
            for tokens, length in zip(sets, self.slack(sizes) + max_matches)
        ]


def build_candidate_groups(
    sets: DataFrame, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return (hub, node) groups covering every similar pair, and each probing set's ``matches``.

    ``sets`` has the columns node, size, slack and prefix. Candidate pairs from short posting lists
    are grouped by their smaller set. A long list is assigned to the group of its most representative
    set, the one with the fewest unshared tokens. ``lists`` counts the long lists per membership.
    """
    postings = sets.select(
        "node",
        "size",
        "slack",
        F.size("prefix").alias("longest"),
        posexplode("prefix").alias("position", "token"),
    )
    shared_postings = store(_find_shared_postings(postings, similarity, store))
    plans = store(choose_prefixes(shared_postings))
    probes = shared_postings.join(plans, "node").filter("position < slack + matches")

    is_long_list = col("length") > SHORT_POSTING_LIST_LENGTH
    pairs = _find_matching_pairs(
        probes.filter(~is_long_list), shared_postings.filter(~is_long_list), similarity
    )
    pair_members = pairs.select("other", explode(array("node", "other")), lit(0))

    long_postings = shared_postings.filter(is_long_list)
    probed_tokens = (
        probes.filter(is_long_list & col("opens_crowded")).select("token").distinct()
    )
    hubs = long_postings.groupBy("token").agg(
        F.min(struct("unshared", "node"))["node"].alias("hub")
    )
    long_list_members = long_postings.join(
        store(hubs.join(probed_tokens, "token")), "token"
    )
    members = long_list_members.select("hub", "node", lit(1).alias("lists")).union(
        pair_members
    )
    groups = store(members.groupBy("hub", "node").agg(F.sum("lists").alias("lists")))
    return groups, plans.select("node", "matches")


def _find_shared_postings(
    postings: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the postings that could produce a similar pair, with each posting list's ``length``.

    ``unshared`` counts a set's tokens before the first one found in another prefix. No similar set
    contains them, so a posting is dropped if too few tokens remain to match its list's smallest set.
    """
    list_stats = postings.groupBy("token").agg(
        count("*").alias("length"), F.min("size").alias("least")
    )
    shared_postings = postings.join(store(list_stats.filter("length > 1")), "token")
    shared_postings = shared_postings.withColumn(
        "unshared", F.min("position").over(Window.partitionBy("node"))
    )
    size = col("size")
    return shared_postings.filter(
        similarity.is_met(size - col("unshared"), size, col("least"))
    )


def choose_prefixes(shared_postings: DataFrame) -> DataFrame:
    """Choose the number of required ``matches`` with the lowest estimated cost for each set.

    ``shared_postings`` holds prefix tokens found in multiple sets, with their posting list lengths.
    A set that requires more matches than it has long lists can skip those lists, since the
    remaining ``short_matches`` must come from short lists. A set that can require more matches
    than it has lists has no candidates and is omitted.
    """
    is_long_list = col("length") > SHORT_POSTING_LIST_LENGTH
    other_count = col("length") - 1
    min_matches = greatest(col("position") - col("slack") + 1, lit(1)).alias(
        "enters_at"
    )
    increments = shared_postings.groupBy(
        "node", "size", "slack", "longest", min_matches
    ).agg(
        count("*").alias("lists"),
        count_if(is_long_list).alias("crowded"),
        F.sum(when(is_long_list, 0).otherwise(other_count)).alias("short_entries"),
        F.sum(other_count).alias("entries"),
    )
    window = Window.partitionBy("node").orderBy("enters_at")
    cumulative_columns = ("lists", "crowded", "short_entries", "entries")
    max_matches = coalesce(lead("enters_at").over(window) - 1, expr("longest - slack"))
    options = increments.select(
        "node",
        "size",
        max_matches.alias("matches"),
        *(F.sum(name).over(window).alias(name) for name in cumulative_columns),
    )

    reads_long_lists = col("crowded") >= col("matches")
    required_matches = col("matches") - when(reads_long_lists, 0).otherwise(
        col("crowded")
    )
    postings_read = when(reads_long_lists, col("entries")).otherwise(
        col("short_entries")
    )
    estimated_candidates = postings_read / required_matches
    cost = postings_read + estimated_candidates * (VERIFY_COST + col("size"))
    option = struct(
        when(col("lists") < col("matches"), 0.0).otherwise(cost).alias("cost"),
        "matches",
        required_matches.alias("short_matches"),
        reads_long_lists.alias("opens_crowded"),
    )
    cheapest = options.groupBy("node").agg(F.min(option).alias("option"))
    return cheapest.select("node", "option.*").filter("cost > 0").drop("cost")


def _find_matching_pairs(
    probes: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, other) pairs with enough short-list matches; ``other`` is the smaller set."""
    postings = postings.select(
        "token",
        col("node").alias("other"),
        col("size").alias("other_size"),
        col("position").alias("other_position"),
    )
    size = col("size")
    other_size = col("other_size")
    is_smaller = (other_size < size) | (other_size == size) & (
        col("other") < col("node")
    )
    # Positional filter: bound the overlap, assuming this is among the first ``matches`` shared tokens.
    remaining_tokens = least(size - col("position"), other_size - col("other_position"))
    max_overlap = least(remaining_tokens + col("matches") - 1, other_size)
    may_be_similar = similarity.is_met(max_overlap, size, other_size)
    hits = probes.join(postings, "token").filter(is_smaller & may_be_similar)
    match_counts = hits.groupBy("node", "other", "short_matches").count()
    return match_counts.filter("count >= short_matches").select("node", "other")
