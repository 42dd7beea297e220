"""Data-quality checks from bronze through to the training datasets."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.operators.cleaning import clean_columns, clean_usage
from scrollgauge.operators.features import multiclass_frame
from scrollgauge.operators.reshape import union_with_source
from scrollgauge.operators.summaries import (
    record_count,
    summarize_users,
    select_summary_inputs,
)
from scrollgauge.queries.inputs import read_input, load_summaries, load_tiered_users
from scrollgauge.reports import audits
from scrollgauge.schema import SUMMARY_KEYS


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns, types and nulls for bronze, silver and the three-class training dataset."""
    bronze = read_input(spark, data_dir)
    datasets = {
        "bronze": bronze,
        "silver": clean_usage(bronze),
        "multiclass": multiclass_frame(load_tiered_users(spark, data_dir)),
    }
    return union_with_source(
        {name: audits.schema_report(df) for name, df in datasets.items()}, "dataset"
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and users per stage to show where rows are aggregated, fanned out or dropped."""
    bronze = read_input(spark, data_dir)
    return audits.layer_row_counts(
        bronze, summarize_users(select_summary_inputs(bronze), record_count())
    )


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of age, sleep and body mass index after cleaning."""
    silver = clean_columns(
        read_input(spark, data_dir), audits.PROFILED_COLUMNS.values()
    )
    return audits.range_profile(silver)


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean engagement score across summaries."""
    return audits.score_stats(load_summaries(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance for tiers before and after enrichment, and for the binary target."""
    return audits.class_counts(load_tiered_users(spark, data_dir, ["user_id"]))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the numeric code and row count for each tier and gender."""
    return audits.encoding_audit(
        load_tiered_users(spark, data_dir, ["user_id", "gender"])
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each cleaning rule rejected and kept, to expose silent data loss."""
    return audits.cleaning_audit(read_input(spark, data_dir))


def raw_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw flag and category value with its cleaned value."""
    return audits.raw_spelling_audit(read_input(spark, data_dir))


def user_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with multiple summaries, which may have conflicting tiers."""
    tiered = load_tiered_users(spark, data_dir, [*SUMMARY_KEYS, "record_count"])
    return audits.user_grain_conflicts(tiered)
