"""Compare every exact query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from scrollgauge.queries import (
    audits,
    audits_sql,
    behaviour,
    behaviour_sql,
    countries,
    countries_sql,
    dashboard,
    dashboard_sql,
    frames,
    frames_sql,
    layers,
    layers_sql,
    storage,
    storage_sql,
    trends,
    trends_sql,
)
from tests.support import assert_matches_sql

EXACT_QUERIES = {
    audits.class_counts: audits_sql.CLASS_COUNTS,
    audits.cleaning_audit: audits_sql.CLEANING_AUDIT,
    audits.encoding_audit: audits_sql.ENCODING_AUDIT,
    audits.layer_row_counts: audits_sql.LAYER_ROW_COUNTS,
    audits.range_profile: audits_sql.RANGE_PROFILE,
    audits.raw_spelling_audit: audits_sql.RAW_SPELLINGS,
    audits.score_stats: audits_sql.SCORE_STATS,
    audits.user_grain_conflicts: audits_sql.SPLIT_USERS,
    behaviour.behaviour_profile: behaviour_sql.BEHAVIOUR_PROFILE,
    behaviour.heavy_reels_lift: behaviour_sql.HEAVY_REELS_LIFT,
    behaviour.lifestyle_risk_profile: behaviour_sql.LIFESTYLE_RISK_PROFILE,
    behaviour.reels_rule_accuracy: behaviour_sql.REELS_RULE_ACCURACY,
    behaviour.reels_threshold_curve: behaviour_sql.REELS_THRESHOLD_CURVE,
    behaviour.risk_drivers: behaviour_sql.FEATURE_ASSOCIATION,
    behaviour.wellbeing_by_tier: behaviour_sql.WELLBEING_BY_TIER,
    countries.country_concentration: countries_sql.COUNTRY_CONCENTRATION,
    countries.country_relative_tiers: countries_sql.COUNTRY_RELATIVE_TIERS,
    countries.country_risk_ranking: countries_sql.COUNTRY_RISK_RANKING,
    countries.minor_watchlist: countries_sql.MINOR_WATCHLIST,
    countries.region_risk_report: countries_sql.REGION_RISK,
    dashboard.dashboard_cube: dashboard_sql.DASHBOARD_CUBE,
    dashboard.headline_kpis: dashboard_sql.HEADLINE_KPIS,
    dashboard.high_risk_watch_time: dashboard_sql.HIGH_RISK_WATCH_TIME,
    dashboard.risk_by_age: dashboard_sql.RISK_BY_AGE,
    dashboard.risk_distribution: dashboard_sql.RISK_DISTRIBUTION,
    dashboard.top_engaged_users: dashboard_sql.TOP_ENGAGED_USERS,
    frames.binary_frame: frames_sql.BINARY_FRAME,
    frames.exploration_frame: frames_sql.EXPLORATION_FRAME,
    frames.feature_vectors: frames_sql.FEATURE_VECTORS,
    frames.multiclass_frame: frames_sql.MULTICLASS_FRAME,
    frames.user_keyed_split: frames_sql.USER_KEYED_SPLIT,
    layers.csv_quarantine: layers_sql.MALFORMED_LINES,
    layers.gold_country_engagement: layers_sql.COUNTRY_ENGAGEMENT,
    layers.gold_full_refresh: layers_sql.ARRIVAL_SEGMENTATION,
    layers.gold_risk_segmentation: layers_sql.RISK_SEGMENTATION,
    layers.gold_tier_enrichment: layers_sql.ENRICHED_USERS,
    layers.gold_user_summary: layers_sql.USER_SUMMARIES,
    layers.silver_cleaning: layers_sql.CLEAN_RECORDS,
    storage.schema_guarded_overwrite: storage_sql.STATES_AFTER_OVERWRITES,
    storage.table_create_if_absent: storage_sql.STATES_AFTER_CREATE_AND_DROP,
    trends.feature_drift: trends_sql.FEATURE_DRIFT,
    trends.reels_escalation: trends_sql.REELS_TREND_LINES,
    trends.risk_tier_history: trends_sql.TIER_HISTORY,
    trends.tier_migration: trends_sql.TIER_MIGRATION,
    trends.weekly_risk_trend: trends_sql.WEEKLY_RISK_TREND,
}


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXACT_QUERIES[query], data_dir)
