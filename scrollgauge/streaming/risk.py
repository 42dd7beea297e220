"""Streaming risk assessment using the latest ranking's cutoffs or the published model.

Both are stateless projections with no shuffle, so a record's result doesn't depend on its batch.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from scrollgauge import tables
from scrollgauge.models.scoring import predict_risk_where_complete
from scrollgauge.models.store import PROD, ModelStore
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.features import BINARY
from scrollgauge.operators.summaries import select_summary_inputs
from scrollgauge.operators.tiers import Cutoffs
from scrollgauge.plans.modelling import RISK_MODEL
from scrollgauge.schema import RECORD_SCORE, TIER, USAGE_MEANS
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import start_append_stream


def assign_arrival_tiers(arrivals: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return each arrival's score, the cutoffs applied and the resulting risk tier."""
    return arrivals.select(
        "arrival_id",
        "user_id",
        RECORD_SCORE,
        lit(cutoffs.high).cast("double").alias("high_cutoff"),
        lit(cutoffs.medium).cast("double").alias("medium_cutoff"),
        cutoffs.tier(col(RECORD_SCORE)).alias(TIER),
    )


def score_records(
    arrivals: DataFrame, model: PipelineModel, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Score each arrival as a single-record summary. Incomplete rows are kept but not scored."""
    cleaned_df = select_summary_inputs(arrivals, "arrival_id", rules=rules)
    mean_exprs = {
        mean: col(source).cast("double") for mean, source in USAGE_MEANS.items()
    }
    features_df = BINARY.derive(cleaned_df.withColumns(mean_exprs))
    return predict_risk_where_complete(model, features_df, "arrival_id", "user_id")


def start_tier_assignment(
    warehouse: Warehouse,
    arrivals: DataFrame,
    cutoffs: Cutoffs,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the output of :func:`assign_arrival_tiers` into the arrival tier table."""
    return start_append_stream(
        assign_arrival_tiers(arrivals, cutoffs), warehouse, tables.ARRIVAL_TIERS, every
    )


def start_risk_scoring(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    version: int | str = PROD,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the output of :func:`score_records` into the arrival score table.

    The model is loaded once at startup; restart the stream to pick up a new version.
    """
    scores_df = score_records(
        arrivals, ModelStore.of(warehouse).load(RISK_MODEL, version), rules
    )
    return start_append_stream(scores_df, warehouse, tables.ARRIVAL_SCORES, every)
