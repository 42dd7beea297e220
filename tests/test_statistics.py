"""Compare rank statistics and sketch estimates with brute-force results."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scrollgauge.operators.statistics import (
    area_under_roc,
    distribution_shift,
    mean_and_median,
)
from scrollgauge.queries import estimates
from scrollgauge.queries import inputs_sql as sql
from scrollgauge.reports.estimates import approx_country_users
from scrollgauge.sources.literals import create_df
from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

_rng = random.Random(3)
SAMPLES = {
    "ties": (
        [_rng.randrange(9) for _ in range(400)],
        [_rng.randrange(3, 12) for _ in range(301)],
    ),
    "smooth": (
        [_rng.gauss(0, 1) for _ in range(500)],
        [_rng.gauss(1, 2) for _ in range(200)],
    ),
    None: ([1, 2], [3, 4]),
}


@pytest.fixture
def samples(spark, as_if_large):
    rows = [
        (group, bool(sample_index), value)
        for group, sample_pair in SAMPLES.items()
        for sample_index, values in enumerate(sample_pair)
        for value in values
    ]
    return create_df(
        spark, [*rows, ("one-sided", False, 5)], "g string, second boolean, v double"
    )


def test_auc_matches_pairwise_reference(samples):
    expected = [
        (group, compute_pairwise_auc([0] * len(a) + [1] * len(b), a + b))
        for group, (a, b) in SAMPLES.items()
    ]
    auc_df = area_under_roc(samples, "v", col("second"), ["g"])
    assert_same_rows(auc_df, [*expected, ("one-sided", None)])


def test_distribution_shift_matches_ks_statistic(samples):
    expected = [("one-sided", 1, 0, 5.0, None, None)]
    for group, sample_pair in SAMPLES.items():
        a, b = map(np.array, sample_pair)
        ks_statistic = max(abs((a <= x).mean() - (b <= x).mean()) for x in (*a, *b))
        expected.append((group, len(a), len(b), a.mean(), b.mean(), ks_statistic))
    assert_same_rows(distribution_shift(samples, "v", col("second"), ["g"]), expected)


def test_medians_are_exact_and_ignore_nulls(spark, samples):
    nulls_df = create_df(
        spark, [("ties", None), ("no values", None)], "g string, v double"
    )
    expected = [("one-sided", 1, 5.0, 5.0), ("no values", 0, None, None)]
    for group, (a, b) in SAMPLES.items():
        expected.append(
            (group, len(a + b), statistics.fmean(a + b), statistics.median(a + b))
        )
    assert_same_rows(
        mean_and_median(samples.select("g", "v").union(nulls_df), "v", ["g"]), expected
    )


def test_approx_user_counts_are_within_tolerance_per_period(spark, data_dir):
    union_sql = "(FROM usage_records UNION ALL BY NAME FROM usage_arrivals)"
    period_sources = {
        "history": "usage_records",
        "arrivals": "usage_arrivals",
        "both": union_sql,
    }
    exact_sql = sql.union_all(
        f"SELECT '{period}', country, count(*), count(DISTINCT user_id) FROM {source} GROUP BY country"
        for period, source in period_sources.items()
    )
    approx_rows = collect_sorted_rows(estimates.approx_country_users(spark, data_dir))
    for actual, expected in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=2 if expected[3] else 0
        )


def test_approx_user_counts_are_within_tolerance_for_large_overlapping_periods(spark):
    def create_users_df(start, end):
        return spark.range(start, end).toDF("user_id").withColumn("country", lit("Arn"))

    result_df = approx_country_users(
        {"a": create_users_df(0, 600_000), "b": create_users_df(400_000, 1_000_000)}
    )
    user_counts = dict(result_df.select("period", "approx_users").collect())
    assert user_counts == pytest.approx(
        {"a": 600_000, "b": 600_000, "both": 1_000_000}, rel=0.03
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = sql.union_all(
        f"""SELECT country, '{measure}', list({measure}) FILTER (NOT isnan({measure}))
        FROM {sql.cleaned("usage_records")} GROUP BY country"""
        for measure in (
            "daily_active_minutes_instagram",
            "time_on_reels_per_day",
            "time_on_feed_per_day",
        )
    )
    approx_rows = collect_sorted_rows(estimates.approx_usage_quantiles(spark, data_dir))
    for actual, (*group_keys, values) in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        values = np.array(values or [])
        assert actual[:3] == (*group_keys, len(values))
        for estimate, probability in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            if not len(values):
                assert estimate is None
                continue
            tolerance = 0.002 + 1 / len(values)
            assert estimate in values
            lower_rank = (values < estimate).mean()
            upper_rank = (values <= estimate).mean()
            assert lower_rank - tolerance <= probability <= upper_rank + tolerance


def test_approx_risk_tiers_differ_only_near_tier_limits(spark, data_dir):
    exact_sql = (
        f"SELECT {sql.KEYS}, risk_percentile, addiction_risk_level FROM {sql.TIERED}"
    )
    approx_rows = collect_sorted_rows(estimates.approx_risk_tiers(spark, data_dir))
    for actual, expected in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        *keys, percentile, tier = expected
        is_near_limit = min(
            abs(percentile - 0.2), abs(percentile - 0.5)
        ) <= 0.002 + 2 / len(approx_rows)
        assert list(actual[:4]) == keys and (actual[-1] == tier or is_near_limit)
