"""Single-pass approximate metrics from sketches. Shuffle size does not grow with the user count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    percentile_approx,
    struct,
    when,
)

from scrollgauge.operators.reshape import aggregate_each, union_with_source
from scrollgauge.operators.summaries import record_count
from scrollgauge.schema import DAILY_MINUTES, FEED_MINUTES, REELS_MINUTES

# 2 ** 14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = (DAILY_MINUTES, REELS_MINUTES, FEED_MINUTES)


def approx_country_users(
    periods: Mapping[str, DataFrame], combined_label: str = "both"
) -> DataFrame:
    """Count records and approximate distinct users per country, for each period and combined.

    The combined rows, labelled ``combined_label``, merge the per-period HLL sketches instead of
    rescanning the records.
    """
    projected = {
        name: records.select("country", "user_id") for name, records in periods.items()
    }
    sketches = (
        union_with_source(projected, "period")
        .groupBy("period", "country")
        .agg(record_count(), hll_sketch_agg("user_id", HLL_PRECISION).alias("users"))
    )
    return (
        sketches.withColumn("period", explode(array("period", lit(combined_label))))
        .groupBy("period", "country")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_usage_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of daily, reels and feed minutes per country, ignoring NaN."""

    def estimate_quantiles(measure: str) -> Column:
        value = when(~isnan(measure), col(measure))
        quantiles = percentile_approx(
            value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantile_columns = (
            quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
        )
        return struct(count(value).alias("value_count"), *quantile_columns)

    return aggregate_each(
        silver, QUANTILE_MEASURES, estimate_quantiles, "measure", ["country"]
    )
