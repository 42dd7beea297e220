"""DuckDB SQL for the model inputs."""

from scrollgauge.queries import inputs_sql as sql

_SEVEN_FEATURE_FRAME = sql.with_seven_features(sql.TIERED)
_TEN_FEATURE_FRAME = sql.with_ten_features(sql.TIERED)

EXPLORATION_FRAME = f"""
SELECT {sql.IS_HIGH}::INTEGER AS is_high_risk, avg_daily_minutes, avg_sessions_per_day,
    avg_reels_time, avg_feed_time, avg_session_length, age
FROM {sql.TIERED}
"""

MULTICLASS_FRAME = f"SELECT user_id, {', '.join(sql.SEVEN_FEATURES)}, label FROM {_SEVEN_FEATURE_FRAME}"

BINARY_FRAME = f"SELECT user_id, country, age, {', '.join(sql.TEN_FEATURES)}, label FROM {_TEN_FEATURE_FRAME}"

FEATURE_VECTORS = sql.union_all(
    f"""
    SELECT {sql.KEYS}, '{name}' AS feature_set, [{", ".join(features)}]::DOUBLE[] AS features, label
    FROM {subquery} WHERE {sql.all_finite(features)}"""
    for name, features, subquery in (
        ("multiclass", sql.SEVEN_FEATURES, _SEVEN_FEATURE_FRAME),
        ("binary", sql.TEN_FEATURES, _TEN_FEATURE_FRAME),
    )
)

USER_KEYED_SPLIT = f"""
SELECT {sql.KEYS}, {sql.BUCKET} AS bucket, {sql.SPLIT} AS split FROM {sql.SUMMARIES}
"""
