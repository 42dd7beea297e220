"""Model evaluation, explainability and model-based behaviour analysis."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.models import clusters, evaluation, interventions
from scrollgauge.models.explanations import explain_high_risk
from scrollgauge.models.forecast import forecast_next_period
from scrollgauge.models.importance import permutation_importance
from scrollgauge.models.odds import odds_ratios
from scrollgauge.models.scoring import score
from scrollgauge.models.training import RISK_FOREST, TIER_FOREST, ModelSpec, fit
from scrollgauge.models.validation import compare_feature_sets, cross_validate
from scrollgauge.queries.inputs import (
    ARRIVALS,
    load_examples,
    load_summaries,
    load_tiered_users,
)


def _score_test_set(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    examples = load_examples(spark, data_dir, spec.features)
    return score(fit(spec, examples.train), examples.test)


def tier_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-class forest's confusion matrix with per-tier recall and precision."""
    return evaluation.tier_confusion(_score_test_set(spark, data_dir, TIER_FOREST))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk forest's accuracy across countries, genders and age bands."""
    return evaluation.segment_stability(_score_test_set(spark, data_dir, RISK_FOREST))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed high-risk rates and report gains by decile."""
    return evaluation.calibration(_score_test_set(spark, data_dir, RISK_FOREST))


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the risk forest's accuracy at depths 5 and 10 on four user-grouped folds."""
    return cross_validate(RISK_FOREST, load_examples(spark, data_dir))


def content_vs_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk models trained separately on content features and screen time features."""
    return compare_feature_sets(RISK_FOREST, load_examples(spark, data_dir))


def risk_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk forest's permutation feature importance using test set accuracy."""
    examples = load_examples(spark, data_dir)
    return permutation_importance(fit(RISK_FOREST, examples.train), examples.test)


def user_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour feature contributions for each of the risk forest's High predictions."""
    examples = load_examples(spark, data_dir)
    return explain_high_risk(fit(RISK_FOREST, examples.train), examples.rows)


def reels_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summaries affected by each daily reels cap and those no longer predicted High."""
    examples = load_examples(spark, data_dir)
    return interventions.reels_cap_impact(
        fit(RISK_FOREST, examples.train), examples.rows
    )


def logistic_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's odds ratio for high risk, controlling for the other features."""
    return odds_ratios(load_tiered_users(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each summary to one of five usage clusters and report that cluster's risk."""
    return clusters.behaviour_clusters(load_tiered_users(spark, data_dir))


def next_period_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which held-out users will be high risk in the arrivals using only prior usage."""
    next_period_tiers = load_tiered_users(spark, data_dir, ["user_id"], ARRIVALS)
    return forecast_next_period(load_summaries(spark, data_dir), next_period_tiers)
