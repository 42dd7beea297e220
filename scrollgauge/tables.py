"""Warehouse table names. Each name is prefixed with its medallion layer."""

# Main batch pipeline.
BRONZE = "bronze_usage"
SILVER = "silver_usage"
USER_ENGAGEMENT = "gold_user_engagement"
SEGMENTATION = "gold_user_risk_segmentation"
COUNTRY_ENGAGEMENT = "gold_country_engagement"
FEATURE_IMPORTANCE = "gold_feature_importance"
PREDICTIONS = "gold_user_addiction_predictions"

# Other batch jobs.
LINE_QUARANTINE = "bronze_line_quarantine"
TRAINING_RUNS = "gold_training_runs"
DASHBOARD_CUBE = "gold_dashboard_cube"
PREDICTION_CUBE = "gold_prediction_cube"
TIER_HISTORY = "gold_risk_tier_history"
RUNNING_SUMMARY = "gold_running_user_summary"

# Streaming jobs.
LATEST_USAGE = "silver_latest_usage"
ARRIVAL_QUARANTINE = "silver_arrival_quarantine"
DAILY_USERS = "silver_daily_users"
LIVE_SUMMARY = "gold_live_user_summary"
DAILY_COUNTRY_USAGE = "gold_daily_country_usage"
HEAVY_STREAKS = "gold_heavy_reels_streaks"
ARRIVAL_TIERS = "gold_arrival_tiers"
ARRIVAL_SCORES = "gold_arrival_scores"
