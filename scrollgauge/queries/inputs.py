"""Loaders for a data directory's input tables and the user summaries most queries use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.models.examples import Examples, prepare_examples
from scrollgauge.operators.features import BINARY, FeatureSet
from scrollgauge.operators.summaries import (
    record_count,
    summarize_users,
    select_summary_inputs,
)
from scrollgauge.operators.tiers import assign_tiers
from scrollgauge.schema import SCORE, SUMMARY_COLUMNS

# Bronze records for the main period.
RECORDS = "usage_records"

# Log of records that arrived after the main period.
ARRIVALS = "usage_arrivals"

# CSV export stored as a table of numbered lines.
CSV_LINES = "usage_csv_lines"

# Country-to-region lookup table.
REGIONS = "country_regions"


def read_input(spark: SparkSession, data_dir: str, name: str = RECORDS) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_summaries(
    spark: SparkSession, data_dir: str, name: str = RECORDS
) -> DataFrame:
    """Clean an input table's records and aggregate them into user summaries."""
    return summarize_users(select_summary_inputs(read_input(spark, data_dir, name)))


def load_tiered_users(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SUMMARY_COLUMNS,
    name: str = RECORDS,
) -> DataFrame:
    """Load the requested summary ``columns`` with the engagement score and risk tier.

    ``columns`` may include ``record_count``. Unneeded columns are pruned from the input scan
    and the result.
    """
    summaries = summarize_users(
        select_summary_inputs(read_input(spark, data_dir, name)), record_count()
    )
    return assign_tiers(summaries.select(*dict.fromkeys([*columns, SCORE])))


def load_examples(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = BINARY
) -> Examples:
    """Load the main period's complete summaries, labelled by tier and split by user."""
    return prepare_examples(load_tiered_users(spark, data_dir), feature_set)
