"""Usage record schemas and the column names and constants shared across pipeline layers."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Free-text categorical columns, normalized during cleaning.
CATEGORY_COLUMNS = (
    "gender",
    "income_level",
    "education_level",
    "employment_status",
    "relationship_status",
    "urban_rural",
)

# Boolean columns that arrive as strings.
FLAG_COLUMNS = (
    "has_children",
    "smoking",
    "uses_premium_features",
    "two_factor_auth_enabled",
    "biometric_login_used",
)

DAILY_MINUTES = "daily_active_minutes_instagram"
REELS_MINUTES = "time_on_reels_per_day"
FEED_MINUTES = "time_on_feed_per_day"
RECORD_SCORE = "user_engagement_score"

# Each record is one day of reported usage for one account. Column order matches the CSV export.
USAGE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("country", StringType()),
        StructField("age", IntegerType()),
        *(StructField(name, StringType()) for name in CATEGORY_COLUMNS + FLAG_COLUMNS),
        StructField("body_mass_index", DoubleType()),
        StructField("sleep_hours_per_night", DoubleType()),
        StructField("exercise_hours_per_week", DoubleType()),
        StructField(DAILY_MINUTES, DoubleType()),
        StructField("sessions_per_day", IntegerType()),
        StructField(REELS_MINUTES, DoubleType()),
        StructField(FEED_MINUTES, DoubleType()),
        StructField("average_session_length_minutes", DoubleType()),
        StructField(RECORD_SCORE, DoubleType()),
        StructField("activity_date", DateType()),
        StructField("profile_note", StringType()),
    ]
)

# Arrival log record: the log offset and arrival timestamp, followed by the usage columns.
ARRIVAL_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("received_ts", TimestampType()),
        *USAGE_SCHEMA.fields,
    ]
)

# Summaries are grouped by account and reported profile, so an account can have several.
SUMMARY_KEYS = ("user_id", "country", "age", "gender")

SCORE = "engagement_score"

# Maps each summary mean to the source column it averages.
USAGE_MEANS = {
    "avg_daily_minutes": DAILY_MINUTES,
    "avg_sessions_per_day": "sessions_per_day",
    "avg_reels_time": REELS_MINUTES,
    "avg_feed_time": FEED_MINUTES,
    "avg_session_length": "average_session_length_minutes",
}
SUMMARY_MEANS = {**USAGE_MEANS, SCORE: RECORD_SCORE}
SUMMARY_COLUMNS = (*SUMMARY_KEYS, *SUMMARY_MEANS)

# Columns for the rank-based tier and the model-predicted label.
TIER = "addiction_risk_level"
RISK_LABEL = "addiction_risk_label"

HIGH, MEDIUM, LOW = "High", "Medium", "Low"

# Ordered by ascending risk; a tier's index is its class label in the three-class model.
TIERS = (LOW, MEDIUM, HIGH)

# Reels usage above this many minutes per day counts as heavy.
HEAVY_REELS_MINUTES = 60
