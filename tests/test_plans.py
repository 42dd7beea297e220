"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from scrollgauge.models.forecast import with_next_period_label
from scrollgauge.operators.cleaning import clean_usage
from scrollgauge.operators.enrichment import attach_tiers
from scrollgauge.operators.tiers import segment_users
from scrollgauge.queries import (
    audits,
    behaviour,
    countries,
    dashboard,
    estimates,
    trends,
)
from scrollgauge.queries.inputs import (
    ARRIVALS,
    read_input,
    load_summaries,
    load_tiered_users,
)
from scrollgauge.reports.audits import user_grain_conflicts
from scrollgauge.reports.dashboard import dashboard_cube
from scrollgauge.schema import HIGH, SCORE, SUMMARY_COLUMNS, SUMMARY_KEYS, TIER
from scrollgauge.streaming.silver import get_latest_arrivals
from tests.support import get_max_partition_share, get_physical_plan


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {field.partition("#")[0] for scan in scans for field in scan.split(",")}


def test_cleaning_uses_single_scan_without_shuffle(spark, supplied_dir):
    plan = get_physical_plan(clean_usage(read_input(spark, supplied_dir)))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_summaries_use_partial_aggregation_before_single_shuffle(spark, supplied_dir):
    _, pre_shuffle_plan = get_physical_plan(load_summaries(spark, supplied_dir)).split(
        "Exchange"
    )
    assert "partial_avg" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (audits.range_profile, {"age", "sleep_hours_per_night", "body_mass_index"}),
        (audits.score_stats, {*SUMMARY_KEYS, "user_engagement_score"}),
        (estimates.approx_country_users, {"user_id", "country"}),
        (
            trends.reels_escalation,
            {"user_id", "activity_date", "time_on_reels_per_day", SCORE},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, supplied_dir, query, columns):
    assert get_scanned_columns(query(spark, supplied_dir)) == columns


def test_tier_assignment_avoids_shuffle_sort_and_join(spark, supplied_dir):
    assert not re.search(
        "Exchange|Sort|Join", get_physical_plan(load_tiered_users(spark, supplied_dir))
    )


def test_ranking_is_spread_across_partitions(spark, supplied_dir, as_if_large):
    ranked = segment_users(load_tiered_users(spark, supplied_dir))
    assert get_max_partition_share(ranked.filter("risk_percentile >= 0")) < 1 / 3


def test_top_n_limit_is_applied_per_partition_before_shuffle(spark, supplied_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.top_engaged_users(spark, supplied_dir)
    )
    latest = get_latest_arrivals(read_input(spark, supplied_dir, ARRIVALS))
    for top_n_per_group in (latest, countries.minor_watchlist(spark, supplied_dir)):
        assert re.search(
            "WindowGroupLimit .* Partial", get_physical_plan(top_n_per_group)
        )


@pytest.mark.parametrize("report", [user_grain_conflicts, dashboard_cube])
def test_summary_shuffle_joins_use_salted_keys(
    spark, supplied_dir, as_if_large, report
):
    plan = get_physical_plan(
        report(
            load_tiered_users(spark, supplied_dir, [*SUMMARY_COLUMNS, "record_count"])
        )
    )
    joins = re.findall("(?:SortMerge|ShuffledHash)Join.*", plan)
    assert joins and all("_salt" in join for join in joins)


def test_next_period_label_join_spreads_skewed_user_across_partitions(
    spark, as_if_large
):
    summaries = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, -1) AS user_id"
    )
    labelled = with_next_period_label(
        summaries, summaries.selectExpr("user_id", f"'{HIGH}' AS {TIER}")
    )
    assert labelled.filter("label = 1").count() == 4000
    assert get_max_partition_share(labelled) < 0.6


def test_plans_use_equi_joins_and_no_python_udfs(spark, supplied_dir):
    tiered = load_tiered_users(spark, supplied_dir)
    for df in (
        attach_tiers(tiered, tiered),
        countries.region_risk_report(spark, supplied_dir),
        behaviour.lifestyle_risk_profile(spark, supplied_dir),
    ):
        assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(df))
