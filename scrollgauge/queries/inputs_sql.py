"""Shared DuckDB SQL builders that wrap a table, subquery or expression.

The SQL is deliberately naive (e.g. a single unpartitioned window) and imports none of the
library's rules, so it serves as an independent reference for the distributed implementation.
"""

FLAGS = (
    "has_children",
    "smoking",
    "uses_premium_features",
    "two_factor_auth_enabled",
    "biometric_login_used",
)
CATEGORIES = (
    "gender",
    "income_level",
    "education_level",
    "employment_status",
    "relationship_status",
    "urban_rural",
)
VALID_RANGES = {
    "age": "BETWEEN 13 AND 90",
    "body_mass_index": "BETWEEN 10 AND 60",
    "sleep_hours_per_night": "BETWEEN 0 AND 16",
    "exercise_hours_per_week": "BETWEEN 0 AND 40",
    "daily_active_minutes_instagram": "<= 1440",
}
CSV_COLUMNS = {
    "user_id": "BIGINT",
    "country": "VARCHAR",
    "age": "INTEGER",
    **dict.fromkeys(CATEGORIES + FLAGS, "VARCHAR"),
    "body_mass_index": "DOUBLE",
    "sleep_hours_per_night": "DOUBLE",
    "exercise_hours_per_week": "DOUBLE",
    "daily_active_minutes_instagram": "DOUBLE",
    "sessions_per_day": "INTEGER",
    "time_on_reels_per_day": "DOUBLE",
    "time_on_feed_per_day": "DOUBLE",
    "average_session_length_minutes": "DOUBLE",
    "user_engagement_score": "DOUBLE",
    "activity_date": "DATE",
    "profile_note": "VARCHAR",
}

KEYS = "user_id, country, age, gender"
IS_HIGH = "(addiction_risk_level = 'High')"
HIGH_ROWS = f"count(*) FILTER {IS_HIGH}"
HIGH_USERS = f"count(DISTINCT user_id) FILTER {IS_HIGH}"
BEHAVIOURS = (
    "avg_daily_minutes",
    "avg_sessions_per_day",
    "avg_feed_time",
    "avg_reels_time",
    "avg_session_length",
)
SEVEN_FEATURES = (*BEHAVIOURS, "age", "gender_encoded")
TEN_FEATURES = (
    *BEHAVIOURS,
    "reels_ratio",
    "feed_ratio",
    "session_ratio",
    "age_scaled",
    "gender_encoded",
)
AGE_BAND = """CASE WHEN age < 18 THEN '13-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
    WHEN age < 50 THEN '35-49' WHEN age >= 50 THEN '50+' ELSE 'unknown' END"""
TIER_CODE = (
    "CASE addiction_risk_level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END"
)
GENDER_CODE = "CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 ELSE -1 END"
BUCKET = "coalesce(('0x' || left(md5('42:' || user_id), 8))::BIGINT % 100, 0)::INTEGER"
SPLIT = f"CASE WHEN {BUCKET} >= 80 THEN 'test' ELSE 'train' END"


def union_all(queries) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def clean_value(column: str) -> str:
    """Build the cleaning expression for a flag, categorical or range-checked column."""
    normalized = f"lower(trim({column}, ' '))"
    if column in FLAGS:
        return f"""CASE WHEN {normalized} IN ('yes', 'y', 'true', '1') THEN true
            WHEN {normalized} IN ('no', 'n', 'false', '0') THEN false END"""
    if column in CATEGORIES:
        return f"array_to_string([upper(w[1]) || w[2:] FOR w IN string_split({normalized}, ' ')], ' ')"
    return f"CASE WHEN {column} {VALID_RANGES[column]} AND NOT isnan({column}) THEN {column} END"


def cleaned(records: str) -> str:
    """Apply all cleaning rules to raw records."""
    replacements = ", ".join(
        f"{clean_value(c)} AS {c}" for c in (*FLAGS, *CATEGORIES, *VALID_RANGES)
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {records})"


def summarized(records: str, extra_columns: str = "") -> str:
    """Clean raw records and aggregate them into user summaries.

    ``extra_columns`` adds aggregates or grouping keys and must start with a comma.
    """
    return f"""(
    SELECT {KEYS},
        avg(daily_active_minutes_instagram) AS avg_daily_minutes,
        avg(sessions_per_day) AS avg_sessions_per_day,
        avg(time_on_reels_per_day) AS avg_reels_time,
        avg(time_on_feed_per_day) AS avg_feed_time,
        avg(average_session_length_minutes) AS avg_session_length,
        avg(user_engagement_score) AS engagement_score
        {extra_columns}
    FROM {cleaned(records)} GROUP BY ALL)"""


def tier_from_percentile(percentile: str) -> str:
    """Build a CASE expression that maps a percentile to a risk tier."""
    return f"""CASE WHEN {percentile} <= 0.2 THEN 'High' WHEN {percentile} <= 0.5 THEN 'Medium'
        ELSE 'Low' END"""


def segmented(summaries: str, partition_clause: str = "") -> str:
    """Add the risk percentile and tier to each summary."""
    return f"""(
    SELECT *, {tier_from_percentile("risk_percentile")} AS addiction_risk_level
    FROM (
        SELECT *, percent_rank() OVER ({partition_clause} ORDER BY engagement_score DESC NULLS LAST)
            AS risk_percentile
        FROM {summaries}))"""


def enriched(summaries: str) -> str:
    """Left join summaries to tiers on user ID; users with multiple summaries fan out."""
    return f"""(
    SELECT users.*, tiers.addiction_risk_level
    FROM {summaries} users LEFT JOIN {segmented(summaries)} tiers USING (user_id))"""


def country_report(source: str, high_count_expr: str) -> str:
    """Aggregate metrics by country.

    The percentage is cast through VARCHAR so that its decimal representation rounds half up.
    """
    return f"""(
    SELECT *, round(
        (high_risk_users / nullif(total_users, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    )::DOUBLE AS high_risk_percentage
    FROM (
        SELECT country, count(DISTINCT user_id) AS total_users,
            avg(avg_daily_minutes) AS avg_daily_minutes,
            avg(avg_sessions_per_day) AS avg_sessions_per_day,
            avg(engagement_score) AS avg_engagement_score,
            {high_count_expr} AS high_risk_users
        FROM {source} GROUP BY country))"""


def with_seven_features(tiered: str) -> str:
    """Add the three-class model's features and label to tiered summaries."""
    return f"(SELECT *, {GENDER_CODE} AS gender_encoded, {TIER_CODE} AS label FROM {tiered})"


def with_ten_features(tiered: str) -> str:
    """Add the binary models' features and label to tiered summaries."""
    return f"""(
    SELECT *,
        avg_reels_time / nullif(avg_daily_minutes + 1e-6, 0) AS reels_ratio,
        avg_feed_time / nullif(avg_daily_minutes + 1e-6, 0) AS feed_ratio,
        avg_session_length / nullif(avg_daily_minutes + 1e-6, 0) AS session_ratio,
        age / 100 AS age_scaled,
        (gender IS NOT DISTINCT FROM 'Male')::INTEGER AS gender_encoded,
        {IS_HIGH}::INTEGER AS label
    FROM {tiered})"""


def all_finite(features) -> str:
    """Build a predicate that is true when no feature is null, NaN or infinite."""
    return (
        f"coalesce({' AND '.join(f'isfinite({f}::DOUBLE)' for f in features)}, false)"
    )


def feature_values(tiered: str) -> str:
    """Unpivot each summary's ten features into rows, replacing non-finite values with null."""
    values = ", ".join(
        f"if(isfinite({f}::DOUBLE), {f}::DOUBLE, NULL)" for f in TEN_FEATURES
    )
    return f"""(
    SELECT addiction_risk_level, label,
        unnest({list(TEN_FEATURES)}) AS feature, unnest([{values}]) AS value
    FROM {with_ten_features(tiered)})"""


def split_lines(lines: str) -> str:
    """Split non-blank CSV lines into ``raw`` fields and unquoted ``fields``."""
    return rf"""(
    SELECT *,
        regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"[^,]*|[^,]*)', 1) AS raw,
        [nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '') FOR f IN raw] AS fields
    FROM {lines} WHERE regexp_matches(line_text, '[^\x00-\x20]'))"""


def cast_field(field: str, data_type: str) -> str:
    """Cast a CSV field to ``data_type``, yielding null for invalid values."""
    pattern = {
        "INTEGER": r"[+-]?\d+",
        "BIGINT": r"[+-]?\d+",
        "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?",
        "DATE": r"\d{4}-\d{2}-\d{2}",
        "VARCHAR": "(?s).*",
    }[data_type]
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {data_type}), NULL)"


SUMMARIES = summarized("usage_records")
TIERED = segmented(SUMMARIES)
FEATURE_NAMES = f"(SELECT unnest({list(TEN_FEATURES)}) AS feature)"
