"""Value-level tests for cleaning rules and fixed encodings."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from scrollgauge.functions import codes
from scrollgauge.functions.dates import utc_date, week_start
from scrollgauge.functions.numbers import exceeds, is_finite, percentage
from scrollgauge.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_usage,
    with_ingestion_timestamp,
)
from scrollgauge.queries.inputs import read_input
from scrollgauge.sources.literals import create_df
from tests import made_up
from tests.support import assert_same_rows, is_same


def apply(spark, expression, data_type, values):
    df = create_df(spark, zip(values), f"x {data_type}")
    return [value for (value,) in df.select(expression(col("x"))).collect()]


@pytest.mark.parametrize(
    ("column", "data_type", "raw", "clean"),
    [
        ("smoking", "string", ["Yes", " y ", "TRUE", "1"], [True] * 4),
        ("smoking", "string", ["No", "N ", "false", "0"], [False] * 4),
        (
            "smoking",
            "string",
            ["former", "", None, "1.0", "\ty", "yes\xa0"],
            [None] * 6,
        ),
        ("smoking", "boolean", [True, False, None], [True, False, None]),
        ("smoking", "int", [1, 0, 2], [True, False, None]),
        (
            "gender",
            "string",
            [" mALE ", "non-binary", "PhD"],
            ["Male", "Non-binary", "Phd"],
        ),
        (
            "gender",
            "string",
            ["éCOLE  b", "\tMALE", " ", None],
            ["École  B", "\tmale", "", None],
        ),
        ("country", "string", [" aRN "], [" aRN "]),
        ("age", "int", [12, 13, 90, 91, None], [None, 13, 90, None, None]),
        (
            "body_mass_index",
            "double",
            [9.9, 10, 60, 60.1, nan],
            [None, 10, 60, None, None],
        ),
        ("sleep_hours_per_night", "double", [-0.5, 0, 16, 16.5], [None, 0, 16, None]),
        ("exercise_hours_per_week", "double", [-0.5, 0, 40, 40.5], [None, 0, 40, None]),
        (
            "daily_active_minutes_instagram",
            "double",
            [-5, 1440, 1441, nan],
            [-5, 1440, None, None],
        ),
    ],
)
def test_default_cleaning_rules(spark, column, data_type, raw, clean):
    assert (
        apply(spark, lambda x: DEFAULT_RULES.cleaned(column, x), data_type, raw)
        == clean
    )


@pytest.mark.parametrize(
    ("expression", "data_type", "given", "expected"),
    [
        (codes.binary_label, "string", ["High", "Medium", "Low", None], [1, 0, 0, 0]),
        (codes.ordinal_label, "string", ["Low", "Medium", "High", None], [0, 1, 2, 2]),
        (codes.tier_of_label, "int", [0, 1, 2, None], ["Low", "Medium", "High", None]),
        (
            codes.gender_ternary,
            "string",
            ["Male", "Female", "male", None],
            [1, 0, -1, -1],
        ),
        (codes.gender_binary, "string", ["Male", "Female", "male", None], [1, 0, 0, 0]),
        (
            codes.decode_prediction,
            "double",
            [1, 0, 2, None],
            ["High", "Low", "Low", "Low"],
        ),
        (codes.age_band, "int", [13, 17, 18, 34], ["13-17", "13-17", "18-24", "25-34"]),
        (
            codes.age_band,
            "int",
            [49, 50, 12, None],
            ["35-49", "50+", "unknown", "unknown"],
        ),
        (
            is_finite,
            "double",
            [0, -1e308, nan, -inf, None],
            [True, True, False, False, False],
        ),
        (
            lambda x: exceeds(x, 60),
            "double",
            [60, 60.5, nan, None],
            [False, True, True, False],
        ),
        (lambda x: percentage(lit(1), x), "int", [3, 32, 0], [33.33, 3.13, None]),
        (
            week_start,
            "date",
            [date(2025, 1, 5), date(2024, 12, 30)],
            [date(2024, 12, 30)] * 2,
        ),
    ],
)
def test_column_expressions(spark, expression, data_type, given, expected):
    assert apply(spark, expression, data_type, given) == expected


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime(2025, 4, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert apply(spark, utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_exceeds_matches_nan_omitted_from_parquet_statistics(spark, tmp_path):
    rows = [
        made_up.make_record(time_on_reels_per_day=minutes) for minutes in (5.0, nan)
    ]
    made_up.write_parquet(tmp_path / "rows.parquet", rows, made_up.RECORDS_ARROW_SCHEMA)
    reels_df = spark.read.parquet(str(tmp_path)).select(
        col("time_on_reels_per_day").alias("x")
    )
    assert is_same(reels_df.filter(exceeds(col("x"), 60)).collect(), [(nan,)])


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_usage(read_input(spark, awkward_dir))
    assert_same_rows(clean_usage(cleaned_df), cleaned_df)


def test_custom_rules_apply_only_to_configured_columns(spark):
    rules = CleaningRules(
        ("vegan",), ("country",), {"steps": (0, None)}, ("sí",), ("no",)
    )
    raw_df = create_df(
        spark,
        [("Sí", " aRN", -1, " as Is"), ("yes", None, 10**6, None)],
        "vegan string, country string, steps int, other string",
    )
    expected = [(True, "Arn", None, " as Is"), (None, None, 10**6, None)]
    assert_same_rows(clean_usage(raw_df, rules), expected)


def test_missing_column_raises(spark):
    with pytest.raises(AnalysisException, match="smoking"):
        clean_usage(made_up.frame(spark, []).drop("smoking"))


def test_ingestion_timestamp_can_be_overridden(spark):
    ingestion_ts = datetime(2025, 5, 1, 12, tzinfo=UTC)
    assert_same_rows(
        with_ingestion_timestamp(spark.range(2), ingestion_ts),
        [(0, ingestion_ts), (1, ingestion_ts)],
    )
