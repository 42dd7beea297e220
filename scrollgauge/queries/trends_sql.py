"""DuckDB SQL implementations of the trend reports."""

from scrollgauge.queries import inputs_sql as sql

_TIERED_ARRIVALS = sql.segmented(sql.summarized("usage_arrivals"))


def _highest_tiers(tiered: str) -> str:
    return f"""(
    SELECT user_id, arg_max(addiction_risk_level, {sql.TIER_CODE}) AS tier
    FROM {tiered} WHERE user_id IS NOT NULL GROUP BY user_id)"""


TIER_MIGRATION = f"""
SELECT *, total_users / sum(total_users) OVER (PARTITION BY tier_before) AS share
FROM (
    SELECT coalesce(earlier.tier, 'Absent') AS tier_before,
        coalesce(later.tier, 'Absent') AS tier_after, count(*) AS total_users
    FROM {_highest_tiers(sql.TIERED)} earlier FULL JOIN {_highest_tiers(_TIERED_ARRIVALS)} later
        USING (user_id)
    GROUP BY ALL)
"""

_WEEKLY_SUMMARIES = sql.summarized(
    "(SELECT * FROM usage_records WHERE activity_date IS NOT NULL)",
    ", date_trunc('week', activity_date)::DATE AS week_start",
)

WEEKLY_RISK_TREND = f"""
WITH rates AS (
    SELECT week_start, {sql.AGE_BAND} AS age_band, count(*) AS summaries,
        {sql.HIGH_ROWS} AS high_summaries, high_summaries / summaries AS high_rate
    FROM {sql.segmented(_WEEKLY_SUMMARIES, "PARTITION BY week_start")}
    GROUP BY week_start, age_band)
SELECT rates.*, previous.high_rate AS previous_high_rate
FROM rates LEFT JOIN rates previous
    ON previous.age_band = rates.age_band AND previous.week_start = rates.week_start - 7
"""

FEATURE_DRIFT = f"""
WITH both_periods AS (
    SELECT feature, value, false AS later FROM {sql.feature_values(sql.TIERED)}
    UNION ALL SELECT feature, value, true FROM {sql.feature_values(_TIERED_ARRIVALS)}),
shares AS (
    SELECT *,
        count_if(NOT later) OVER up_to / nullif(count_if(NOT later) OVER everyone, 0)
            AS share_before,
        count_if(later) OVER up_to / nullif(count_if(later) OVER everyone, 0) AS share_after
    FROM both_periods WHERE value IS NOT NULL
    WINDOW everyone AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(value) FILTER (NOT later) AS n_before, count(value) FILTER (later) AS n_after,
    avg(value) FILTER (NOT later) AS mean_before, avg(value) FILTER (later) AS mean_after,
    max(abs(share_before - share_after)) AS ks_distance
FROM {sql.FEATURE_NAMES} LEFT JOIN shares USING (feature) GROUP BY feature
"""

REELS_TREND_LINES = f"""
WITH days AS (
    SELECT user_id, activity_date, avg(time_on_reels_per_day) AS y,
        activity_date - max(activity_date) OVER (PARTITION BY user_id) AS x
    FROM usage_records
    WHERE user_id IS NOT NULL AND activity_date IS NOT NULL AND isfinite(time_on_reels_per_day)
    GROUP BY user_id, activity_date)
SELECT user_id, count(*) AS active_days, max(activity_date) AS last_date, avg(y) AS avg_reels_time,
    7 * regr_slope(y, x) AS weekly_change, regr_intercept(y, x) AS latest_level,
    tier AS addiction_risk_level, round(weekly_change, 6) > 2 AND tier <> 'High' AS early_warning
FROM days JOIN {_highest_tiers(sql.TIERED)} USING (user_id)
GROUP BY user_id, tier HAVING count(*) >= 7
"""

_MONTH_END_SUMMARIES = sql.summarized(
    "(FROM records JOIN months ON activity_date <= valid_from)", ", valid_from"
)

TIER_HISTORY = f"""
WITH records AS (FROM usage_records UNION ALL BY NAME FROM usage_arrivals),
months AS (SELECT DISTINCT last_day(activity_date) AS valid_from FROM records),
snapshots AS (
    SELECT user_id, valid_from, arg_max(addiction_risk_level, {sql.TIER_CODE}) AS tier
    FROM {sql.segmented(_MONTH_END_SUMMARIES, "PARTITION BY valid_from")}
    WHERE user_id IS NOT NULL GROUP BY user_id, valid_from),
changes AS (
    SELECT *, lag(tier) OVER (PARTITION BY user_id ORDER BY valid_from) AS previous_level
    FROM snapshots QUALIFY tier IS DISTINCT FROM previous_level)
SELECT user_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    tier AS addiction_risk_level, previous_level
FROM changes
"""
