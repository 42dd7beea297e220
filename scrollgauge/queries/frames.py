"""Model inputs: features, labels, vectors and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scrollgauge.figures import log_metrics, count_rows_by_class
from scrollgauge.operators import features
from scrollgauge.operators.reshape import union_all
from scrollgauge.operators.splits import split_at_random, split_by_user
from scrollgauge.queries.inputs import load_summaries, load_tiered_users
from scrollgauge.schema import SUMMARY_KEYS, TIER


def exploration_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's usage metrics, age and high-risk flag."""
    return features.exploration_frame(
        load_tiered_users(spark, data_dir, [*features.BEHAVIOURS, "age"])
    )


def multiclass_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's seven features and ordinal label for the three-class model."""
    return features.multiclass_frame(load_tiered_users(spark, data_dir))


def binary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's ten features and high-risk label for the binary models."""
    return features.binary_frame(load_tiered_users(spark, data_dir))


def feature_vectors(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Assemble ordered feature vectors for both feature sets.

    Incomplete rows are dropped, or raise an error if ``strict`` is set.
    """
    tiered = load_tiered_users(spark, data_dir)
    return union_all(
        features.assemble_features(
            feature_set.labelled(tiered), feature_set, strict=strict
        ).select(
            *SUMMARY_KEYS,
            lit(feature_set.name).alias("feature_set"),
            "features",
            "label"
        )
        for feature_set in (features.MULTICLASS, features.BINARY)
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's tier and its assignment in a seeded random 80/20 train/test split."""
    split_df = split_at_random(
        load_tiered_users(spark, data_dir, SUMMARY_KEYS).select(*SUMMARY_KEYS, TIER)
    )
    log_metrics("random split", rows_per_split=count_rows_by_class(split_df, "split"))
    return split_df


def user_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each summary to train or test using the models' 80/20 split by user ID."""
    return split_by_user(load_summaries(spark, data_dir).select(*SUMMARY_KEYS))
