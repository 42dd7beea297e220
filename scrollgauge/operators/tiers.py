"""Assign High, Medium or Low risk tiers by ranking summaries on engagement score.

Tiers are relative: about a fifth of the population is High regardless of usage, so High means
"among the most engaged" and is not a clinical finding. Equal scores always share a tier. NaN ranks
above all numbers and null below them; both count towards the population.
"""

from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnan, lit, percentile_approx, when

from scrollgauge.figures import log_metrics
from scrollgauge.functions.codes import is_high, tier_from_conditions
from scrollgauge.operators.ordering import with_percent_rank
from scrollgauge.operators.selection import get_values_at_ranks
from scrollgauge.schema import HIGH, MEDIUM, SCORE, TIER
from scrollgauge.sources.scratch import materialize

# The rank error of an estimated cutoff is at most 1.5 / ESTIMATE_STEPS of the population.
ESTIMATE_STEPS = 1000


@dataclass(frozen=True)
class TierLimits:
    """Inclusive upper bounds on the risk percentile for the High and Medium tiers."""

    high: float = 0.20
    medium: float = 0.50

    def __post_init__(self) -> None:
        if not 0 <= self.high <= self.medium <= 1:
            raise ValueError(
                f"Tier limits must satisfy 0 <= high <= medium <= 1: {self}"
            )

    def tier(self, percentile: Column) -> Column:
        """Map a risk percentile to its tier."""
        return tier_from_conditions(percentile <= self.high, percentile <= self.medium)

    def last_ranks(self, population: int) -> list[int]:
        """Return the last zero-based rank within each limit."""
        max_rank = max(population - 1, 1)
        return [
            bisect_right(range(population), limit, key=lambda rank: rank / max_rank) - 1
            for limit in (self.high, self.medium)
        ]


DEFAULT_LIMITS = TierLimits()


class Cutoffs(NamedTuple):
    """Minimum scores for High and for Medium or above; None if no score qualifies."""

    high: float | None
    medium: float | None

    def tier(self, score: Column) -> Column:
        """Map a score that was not part of the ranking to its tier. A null score is Low."""
        return tier_from_conditions(
            *(score >= lit(cutoff).cast("double") for cutoff in self)
        )


def segment_users(
    summaries: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add each summary's exact global ``risk_percentile`` and its tier.

    The percentile is the fraction of other summaries with a strictly higher score. ``summaries``
    is read twice, so its scores must be deterministic, as they are in a stored table.
    """
    ranked = with_percent_rank(
        summaries.drop("risk_percentile", TIER), SCORE, "risk_percentile"
    )
    return ranked.withColumn(TIER, limits.tier(col("risk_percentile")))


def assign_tiers(
    summaries: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add the same tiers as :func:`segment_users` without computing percentiles.

    Two cutoff scores determine all tiers, which avoids a sort or join. The summaries are
    materialized, so select only the required columns before calling this.
    """
    summaries = materialize(summaries)
    cutoffs = get_values_at_ranks(summaries, SCORE, limits.last_ranks) or [None, None]
    return summaries.withColumn(TIER, _tier_from_cutoffs(*cutoffs))


def estimate_tiers(
    summaries: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Like :func:`assign_tiers`, but estimate the two cutoffs in a single pass and log them."""
    summaries = materialize(summaries)
    score = col(SCORE)
    numeric_score = when(~isnan(score), score)
    probabilities = ", ".join(
        f"{step / ESTIMATE_STEPS}D" for step in range(ESTIMATE_STEPS, -1, -1)
    )
    population, non_null_count, numeric_count, quantiles_desc = summaries.agg(
        count("*"),
        count(score),
        count(numeric_score),
        percentile_approx(
            numeric_score, expr(f"array({probabilities})"), ESTIMATE_STEPS
        ),
    ).first()

    def estimate_score_at_rank(rank: int) -> float | None:
        if not 0 <= rank < non_null_count:
            return None
        numeric_rank = rank - (non_null_count - numeric_count)
        if numeric_rank < 0:
            return float("nan")
        return quantiles_desc[
            round((numeric_rank + 0.5) / numeric_count * ESTIMATE_STEPS)
        ]

    high, medium = map(estimate_score_at_rank, limits.last_ranks(population))
    log_metrics("estimated tiers", high_cutoff=high, medium_cutoff=medium)
    return summaries.withColumn(TIER, _tier_from_cutoffs(high, medium))


def _tier_from_cutoffs(high: float | None, medium: float | None) -> Column:
    """Map scores to tiers. A None cutoff falls among the null scores, so it matches every row."""
    return tier_from_conditions(
        *(lit(True) if s is None else col(SCORE) >= s for s in (high, medium))
    )


def get_cutoffs(tiered: DataFrame) -> Cutoffs:
    """Return the score cutoffs of summaries that already have tiers."""
    score = col(SCORE)
    min_scores = tiered.agg(
        F.min(when(is_high(), score)), F.min(when(col(TIER).isin(HIGH, MEDIUM), score))
    )
    return Cutoffs(*min_scores.first())


def rank_within_countries(
    summaries: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``country_percentile`` and ``country_tier``, like :func:`segment_users` per country."""
    ranked = with_percent_rank(summaries, SCORE, "country_percentile", by=["country"])
    return ranked.withColumn("country_tier", limits.tier(col("country_percentile")))
