"""Per-user means of usage records, and partial aggregates for updating them incrementally."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_columns
from scrollgauge.schema import SUMMARY_KEYS, SUMMARY_MEANS


def record_count() -> Column:
    """Return an aggregate expression that counts the records in each group."""
    return count("*").alias("record_count")


def select_summary_inputs(
    records: DataFrame, *extra_cols: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Select and clean the raw columns needed for a summary, plus any ``extra_cols``."""
    return clean_columns(
        records, [*SUMMARY_KEYS, *SUMMARY_MEANS.values(), *extra_cols], rules
    )


def summarize_users(
    silver: DataFrame, *extra_aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute usage means and the engagement score per user id, country, age and gender.

    Null keys are grouped like any other value, and each mean ignores nulls in its own column.
    ``extra_aggs`` adds aggregates and ``per`` adds grouping keys, such as a week. Partial
    aggregation runs before the shuffle, so a hot key such as a shared account causes no skew.
    """
    means = (avg(source).alias(name) for name, source in SUMMARY_MEANS.items())
    return silver.groupBy(*per, *SUMMARY_KEYS).agg(*means, *extra_aggs)


def partial_mean_aggs(means: Mapping[str, Column | str]) -> list[Column]:
    """Return the additive partial aggregates ``<mean>_sum`` and ``<mean>_count`` for each mean."""
    aggs = []
    for name, source in means.items():
        aggs += [
            F.sum(source).alias(f"{name}_sum"),
            count(source).alias(f"{name}_count"),
        ]
    return aggs


def final_mean_aggs(means: Iterable[str]) -> list[Column]:
    """Return aggregates that combine rows of :func:`partial_mean_aggs` into final means."""
    return [try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(m) for m in means]


def final_mean_exprs(means: Iterable[str]) -> list[str]:
    """Return SQL expressions that compute means from a row of summed :func:`partial_mean_aggs`."""
    return [f"try_divide({name}_sum, {name}_count) AS {name}" for name in means]
