"""Compare distributed ranking, selection and tiering with a sort-based reference."""

import math
import random
from math import inf, nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, percent_rank, spark_partition_id

from scrollgauge.functions.codes import is_high
from scrollgauge.operators.ordering import (
    SINGLE_TASK_MAX_ROWS,
    running_totals,
    with_percent_rank,
    with_position,
)
from scrollgauge.operators.selection import get_values_at_ranks
from scrollgauge.operators.tiers import (
    Cutoffs,
    TierLimits,
    assign_tiers,
    get_cutoffs,
    estimate_tiers,
    segment_users,
)
from scrollgauge.schema import SCORE, TIER
from scrollgauge.sources.literals import create_df
from tests.support import assert_same_rows, is_same

_rng = random.Random(1)

SCORE_CASES = {
    "nobody": [],
    "one row": [None],
    "all equal": [3.0] * 9,
    "mostly null": [2.0, *[None] * 19],
    "mostly NaN": [*[nan] * 9, inf, inf, 1.0, None],
    "specials": [
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        None,
        1.0,
    ],
    "a third tied": [
        0.0 if _rng.random() < 1 / 3 else _rng.gauss(0, 1) for _ in range(3000)
    ],
    "one bit apart": [1 + step * 2.0**-52 for step in range(5000)] + [1.01],
}


def create_scores_df(spark, scores):
    return create_df(
        spark, enumerate(scores), f"user_id bigint, {SCORE} double"
    ).repartition(4)


def height(score):
    return (-1, 0) if score is None else (1, 0) if math.isnan(score) else (0, score)


def compute_expected_ranking(scores):
    min_ranks = {}
    for rank, key in enumerate(sorted(map(height, scores), reverse=True)):
        min_ranks.setdefault(key, rank)
    percentiles = [
        min_ranks[height(score)] / max(len(scores) - 1, 1) for score in scores
    ]
    return [
        (user_id, p, get_tier_for_percentile(p))
        for user_id, p in enumerate(percentiles)
    ]


def get_tier_for_percentile(percentile):
    return "High" if percentile <= 0.2 else "Medium" if percentile <= 0.5 else "Low"


def test_tier_limits_are_inclusive_and_ties_get_same_tier(spark):
    ranked_df = segment_users(
        create_scores_df(spark, [10, 9, 8, 8, 7, 6, 5, 4, 2, 1, None])
    ).orderBy("user_id")
    percentiles, tiers = zip(
        *ranked_df.select("risk_percentile", TIER).collect(), strict=True
    )
    assert percentiles == (0, 0.1, 0.2, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1)
    assert tiers == (*["High"] * 4, *["Medium"] * 2, *["Low"] * 5)


@pytest.mark.parametrize("scores", SCORE_CASES.values(), ids=SCORE_CASES)
def test_exact_tiers_match_reference_ranking(spark, as_if_large, scores):
    expected = compute_expected_ranking(scores)
    scores_df = create_scores_df(spark, scores)
    assert_same_rows(segment_users(scores_df).drop(SCORE), expected)
    tiered_df = assign_tiers(scores_df).drop(SCORE)
    assert_same_rows(tiered_df, [(user_id, tier) for user_id, _, tier in expected])
    assert tiered_df.filter(is_high()).count() == sum(
        tier == "High" for _, _, tier in expected
    )


@pytest.mark.parametrize("scores", SCORE_CASES.values(), ids=SCORE_CASES)
def test_estimated_tiers_differ_only_near_tier_limits(spark, reported, scores):
    estimated_tiers = dict(
        estimate_tiers(create_scores_df(spark, scores)).drop(SCORE).collect()
    )
    tolerance = 0.002 + 2 / max(len(scores), 1)
    for user_id, percentile, _ in compute_expected_ranking(scores):
        assert estimated_tiers[user_id] in {
            get_tier_for_percentile(percentile + error)
            for error in (-tolerance, 0, tolerance)
        }
    assert len(
        {(height(scores[user_id]), tier) for user_id, tier in estimated_tiers.items()}
    ) == len(set(map(height, scores)))
    assert set(reported()["estimated tiers"][0]) == {"high_cutoff", "medium_cutoff"}


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.floats() | st.floats(1, 1.001), min_size=1), st.randoms()
)
@example([1.0, 1.0 + 2**-52, 1.0 + 2**-30, 1.0 + 2**-15], random.Random(0))
def test_get_values_at_ranks_matches_sorted_values(spark, values, rng):
    ranks = [rng.randrange(len(values)) for _ in range(3)]
    actual = get_values_at_ranks(
        create_scores_df(spark, values),
        SCORE,
        lambda row_count: [*ranks, row_count - 1],
    )
    sorted_keys = sorted(map(height, values), reverse=True)
    assert list(map(height, actual)) == [sorted_keys[rank] for rank in (*ranks, -1)]


def test_grouped_percent_rank_matches_window_function(spark, as_if_large):
    rng = random.Random(2)
    groups = ["big"] * 30 + [None] * 10 + [f"small {n}" for n in range(20)]
    rows = [
        (rng.choice(groups), rng.choice([None, nan, *range(60)])) for _ in range(2000)
    ]
    df = create_df(spark, [*rows, ("alone", 1.0)], "g string, v double")
    expected_rank = percent_rank().over(Window.partitionBy("g").orderBy(desc("v")))
    assert_same_rows(
        with_percent_rank(df, "v", "p", by=["g"]), df.withColumn("p", expected_rank)
    )


def test_running_totals_distribute_single_group_across_partitions(spark, as_if_large):
    df = spark.range(4000).withColumn("w", col("id") % 7)
    totals_df = running_totals(df, [desc("id")], ["w"])
    weights = [n % 7 for n in range(4000)]
    expected = [(n, n % 7, sum(weights[n + 1 :]), sum(weights)) for n in range(4000)]
    assert_same_rows(totals_df, expected)
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count("w_before").alias("rows")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 4000 / 2


@pytest.mark.parametrize("rows", [100, SINGLE_TASK_MAX_ROWS + 1])
def test_positions_are_one_based(spark, as_if_large, rows):
    ranked_df = with_position(spark.range(rows), [desc("id")])
    assert_same_rows(ranked_df, [(rows - n, n) for n in range(rows)])


def test_tier_limits_are_configurable_and_must_be_ordered(spark):
    tiered_df = assign_tiers(
        create_scores_df(spark, range(11)), TierLimits(high=0, medium=0.9)
    )
    assert dict(tiered_df.groupBy(TIER).count().collect()) == {
        "High": 1,
        "Medium": 9,
        "Low": 1,
    }
    with pytest.raises(ValueError, match="high <= medium"):
        TierLimits(high=0.6)


@pytest.mark.parametrize(
    ("scores", "cutoffs", "tiers"),
    [
        (range(11), (8.0, 5.0), ["High", "High", "Medium", "Low", "Low"]),
        (
            [nan, nan, 5, 1, None],
            (nan, 5.0),
            ["High", "Medium", "Medium", "Low", "Low"],
        ),
        ([None, None], (None, None), ["Low"] * 5),
    ],
)
def test_derived_cutoffs_assign_tiers_to_new_scores(spark, scores, cutoffs, tiers):
    assert is_same(get_cutoffs(assign_tiers(create_scores_df(spark, scores))), cutoffs)
    new_df = create_scores_df(spark, [nan, 8, 5, 4.9, None])
    assert_same_rows(
        new_df.select("user_id", Cutoffs(*cutoffs).tier(new_df[SCORE])),
        enumerate(tiers),
    )
