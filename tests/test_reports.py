"""Test reports on synthetic edge cases that the shared test tables don't cover."""

from math import nan

import pytest

from scrollgauge.operators.cleaning import clean_usage
from scrollgauge.queries import behaviour_sql
from scrollgauge.queries.inputs import read_input, load_tiered_users
from scrollgauge.reports.lifestyle import MAX_COMMON_VALUES, lifestyle_risk_profile
from scrollgauge.reports.trends import reels_escalation, reels_trends
from scrollgauge.sources.literals import create_df
from tests import made_up
from tests.made_up import date_for_day, make_record
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("prepare", [lambda df: df, clean_usage], ids=["raw", "clean"])
def test_counts_are_exact_when_cardinality_exceeds_bitmask_width(
    spark, tmp_path, prepare
):
    records = [
        make_record(
            user_id=made_up.SHARED_ACCOUNT if n % 3 == 0 else n % 40,
            user_engagement_score=float(n % 40),
            income_level=f"level {n % (3 * MAX_COMMON_VALUES)}" if n % 11 else None,
            education_level=f" GRADE {n % MAX_COMMON_VALUES}",
            employment_status=f"job {n % (MAX_COMMON_VALUES - 1)}" if n % 5 else None,
            urban_rural=None,
        )
        for n in range(600)
    ]
    data_dir = made_up.write_data_folder(tmp_path, records)
    usage_df = prepare(read_input(spark, data_dir))
    tiered_df = load_tiered_users(spark, data_dir)
    profile_df = lifestyle_risk_profile(usage_df, tiered_df)
    assert_matches_sql(profile_df, behaviour_sql.LIFESTYLE_RISK_PROFILE, data_dir)


def test_reels_trends_count_each_day_once_and_handle_date_gaps(spark):
    def make_reels_record(user_id, day, minutes):
        return make_record(
            user_id=user_id,
            activity_date=date_for_day(day),
            time_on_reels_per_day=minutes,
        )

    days = (0, 1, 2, 3, 4, 5, 20)
    records = [
        *(make_reels_record(1, day, 10.0 + 2 * day) for day in days),
        *(make_reels_record(1, 0, minutes) for minutes in (5.0, 15.0, nan, None)),
        *(make_reels_record(2, day, 30.0) for day in days),
        *(make_reels_record(3, day, 30.0) for day in days[1:] * 2),
    ]
    trends_df = reels_trends(made_up.frame(spark, records))
    assert_same_rows(
        trends_df,
        [
            (1, 7, date_for_day(20), 20.0, 14.0, 50.0),
            (2, 7, date_for_day(20), 30.0, 0.0, 30.0),
        ],
    )


def test_early_warning_flags_only_escalating_users_below_high_tier(spark):
    daily_slopes = {1: 1.0, 2: 1.0, 3: 0.25, 4: -1.0}
    records = [
        make_record(
            user_id=user_id,
            activity_date=date_for_day(day),
            time_on_reels_per_day=30 + slope * day,
        )
        for user_id, slope in daily_slopes.items()
        for day in range(7)
    ]
    tiers = [
        (1, "Low"),
        (1, "Medium"),
        (2, "Low"),
        (2, "High"),
        (3, "Medium"),
        (4, "Low"),
    ]
    tiered_df = create_df(spark, tiers, "user_id bigint, addiction_risk_level string")
    escalation_df = reels_escalation(made_up.frame(spark, records), tiered_df)
    assert_same_rows(
        escalation_df.select("user_id", "addiction_risk_level", "early_warning"),
        [
            (1, "Medium", True),
            (2, "High", False),
            (3, "Medium", False),
            (4, "Low", False),
        ],
    )
