"""DuckDB SQL for the behaviour reports."""

from scrollgauge.queries import inputs_sql as sql

_WITH_RULE_FLAGS = f"""(
    SELECT *, {sql.IS_HIGH} AS high, coalesce(avg_reels_time > 60, false) AS heavy
    FROM {sql.TIERED})"""

HEAVY_REELS_LIFT = f"""
SELECT count(*) FILTER (heavy) AS heavy_summaries, count(*) FILTER (NOT heavy) AS rest_summaries,
    avg(high::INTEGER) FILTER (heavy) AS heavy_high_rate,
    avg(high::INTEGER) FILTER (NOT heavy) AS rest_high_rate,
    heavy_high_rate / nullif(rest_high_rate, 0) AS lift
FROM {_WITH_RULE_FLAGS}
"""

REELS_RULE_ACCURACY = f"""
SELECT {sql.SPLIT} AS split, count(*) AS summaries,
    count(*) FILTER (high AND heavy) AS true_positives,
    count(*) FILTER (NOT high AND heavy) AS false_positives,
    count(*) FILTER (high AND NOT heavy) AS false_negatives,
    count(*) FILTER (NOT high AND NOT heavy) AS true_negatives,
    count(*) FILTER (high = heavy) / count(*) AS accuracy,
    greatest(count(*) FILTER (high), count(*) FILTER (NOT high)) / count(*) AS majority_accuracy
FROM {_WITH_RULE_FLAGS} GROUP BY split
"""

REELS_THRESHOLD_CURVE = f"""
WITH users AS (SELECT avg_reels_time, high FROM {_WITH_RULE_FLAGS} WHERE isfinite(avg_reels_time))
SELECT threshold_minutes, count(high) AS flagged, count(*) FILTER (high) AS flagged_high,
    flagged_high / nullif(flagged, 0) AS high_precision,
    flagged_high / (SELECT nullif(count(*), 0) FROM users WHERE high) AS high_recall
FROM (SELECT DISTINCT ceil(avg_reels_time)::BIGINT AS threshold_minutes FROM users)
LEFT JOIN users ON avg_reels_time > threshold_minutes
GROUP BY threshold_minutes
"""

BEHAVIOUR_PROFILE = f"""
SELECT addiction_risk_level, feature, count(value) AS value_count, avg(value) AS mean_value
FROM {sql.feature_values(sql.TIERED)} GROUP BY ALL
"""

# Compute AUC with the rank-sum formula, assigning tied values their average rank.
FEATURE_ASSOCIATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS middle_rank
    FROM {sql.feature_values(sql.TIERED)} WHERE value IS NOT NULL)
SELECT feature, count(value) AS value_count,
    CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END
        AS correlation,
    (sum(middle_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM {sql.FEATURE_NAMES} LEFT JOIN ranked USING (feature) GROUP BY feature
"""

_ATTRIBUTES = [*sql.FLAGS, *sql.CATEGORIES]

LIFESTYLE_RISK_PROFILE = f"""
WITH held AS (
    SELECT user_id, unnest({_ATTRIBUTES}) AS column_name,
        unnest([{", ".join(f"{column}::VARCHAR" for column in _ATTRIBUTES)}]) AS cleaned_value,
        user_id IN (SELECT user_id FROM {sql.TIERED} WHERE {sql.IS_HIGH}) AS high
    FROM {sql.cleaned("usage_records")} WHERE user_id IS NOT NULL)
SELECT column_name, cleaned_value, count(DISTINCT user_id) AS total_users,
    count(DISTINCT user_id) FILTER (high) AS high_risk_users,
    high_risk_users / total_users AS high_rate
FROM held GROUP BY column_name, cleaned_value
"""

_MEASURES = ["sleep_hours_per_night", "exercise_hours_per_week", "body_mass_index"]
_MEASURE_MEANS = f", [{', '.join(f'avg({measure})' for measure in _MEASURES)}] AS means"

WELLBEING_BY_TIER = f"""
SELECT addiction_risk_level, measure, count(value) AS value_count, avg(value) AS mean_value,
    median(value) AS median_value
FROM (
    SELECT addiction_risk_level, unnest({_MEASURES}) AS measure, unnest(means) AS value
    FROM {sql.segmented(sql.summarized("usage_records", _MEASURE_MEANS))})
GROUP BY ALL
"""
