"""DuckDB reference SQL for the data-quality checks."""

from scrollgauge.queries import inputs_sql as sql

_COMPLETE = sql.all_finite(sql.TEN_FEATURES)
_STAGES = {
    "bronze": "usage_records",
    "silver": sql.cleaned("usage_records"),
    "summary": "frame",
    "enriched": sql.enriched(sql.SUMMARIES),
    "skipped": f"frame WHERE NOT {_COMPLETE}",
    "train": f"frame WHERE {_COMPLETE} AND {sql.SPLIT} = 'train'",
    "test": f"frame WHERE {_COMPLETE} AND {sql.SPLIT} = 'test'",
}

LAYER_ROW_COUNTS = f"WITH frame AS {sql.with_ten_features(sql.TIERED)}" + sql.union_all(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT user_id) AS distinct_users,
        count(*) - count(user_id) AS null_user_rows
    FROM {relation}""" for stage, relation in _STAGES.items()
)

RANGE_PROFILE = f"""
SELECT min(age) AS min_age, max(age) AS max_age,
    min(sleep_hours_per_night) AS min_sleep, max(sleep_hours_per_night) AS max_sleep,
    min(body_mass_index) AS min_bmi, max(body_mass_index) AS max_bmi
FROM {sql.cleaned("usage_records")}
"""

SCORE_STATS = f"""
SELECT min(engagement_score) AS min_score, max(engagement_score) AS max_score,
    avg(engagement_score) AS avg_score
FROM {sql.SUMMARIES}
"""

CLASS_COUNTS = f"""
SELECT dataset, class_value, count(*) AS row_count
FROM (
    SELECT 'segmentation' AS dataset, addiction_risk_level AS class_value FROM {sql.TIERED}
    UNION ALL SELECT 'enriched', addiction_risk_level FROM {sql.enriched(sql.SUMMARIES)}
    UNION ALL SELECT 'target', if({sql.IS_HIGH}, '1', '0') FROM {sql.TIERED})
GROUP BY ALL
"""

ENCODING_AUDIT = f"""
WITH enriched AS {sql.enriched(sql.SUMMARIES)}
SELECT column_name, source_value, code, count(*) AS row_count
FROM (
    SELECT 'gender' AS column_name, gender AS source_value, {sql.GENDER_CODE} AS code FROM enriched
    UNION ALL SELECT 'addiction_risk_level', addiction_risk_level, {sql.TIER_CODE} FROM enriched)
GROUP BY ALL
"""

CLEANING_AUDIT = sql.union_all(
    f"""
    SELECT '{column}' AS column_name,
        count(*) FILTER (raw IS NULL) AS missing_rows,
        count(*) FILTER (raw IS NOT NULL AND clean IS NULL) AS rejected_rows,
        count(clean) AS kept_rows,
        count(*) FILTER ({"raw <> clean" if column in sql.CATEGORIES else "false"})
            AS respelled_rows
    FROM (SELECT {column} AS raw, {sql.clean_value(column)} AS clean FROM usage_records)"""
    for column in (*sql.FLAGS, *sql.CATEGORIES, *sql.VALID_RANGES)
)

RAW_SPELLINGS = sql.union_all(f"""
    SELECT '{column}' AS column_name, raw_value, cleaned_value, count(*) AS row_count
    FROM (
        SELECT {column} AS raw_value, ({sql.clean_value(column)})::VARCHAR AS cleaned_value
        FROM usage_records)
    GROUP BY raw_value, cleaned_value""" for column in (*sql.FLAGS, *sql.CATEGORIES))

SPLIT_USERS = f"""
SELECT user_id, count(*) AS summaries, sum(records)::BIGINT AS record_count,
    count(DISTINCT [country]) AS countries, count(DISTINCT [age]) AS ages,
    count(DISTINCT [gender]) AS genders, count(DISTINCT addiction_risk_level) AS tiers,
    arg_max(addiction_risk_level, {sql.TIER_CODE}) AS highest_tier
FROM {sql.segmented(sql.summarized("usage_records", ", count(*) AS records"))}
WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1
"""
