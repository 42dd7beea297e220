"""Metrics for the risk dashboard.

Reports with a ``label`` parameter use the segmentation table's tiers by default. Pass
:data:`scrollgauge.schema.RISK_LABEL` to use the model's labels in the prediction table.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    grouping_id,
    least,
    lit,
    map_from_entries,
    nullif,
    row_number,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
)

from scrollgauge.functions.codes import age_band, is_high
from scrollgauge.operators.joins import look_up
from scrollgauge.operators.reshape import union_with_source
from scrollgauge.operators.summaries import partial_mean_aggs, final_mean_aggs
from scrollgauge.reports.headcounts import count_summaries, count_users, overall_metric
from scrollgauge.schema import HIGH, LOW, RISK_LABEL, SCORE, SUMMARY_KEYS, TIER

_MINUTES = {"avg_daily_minutes": "avg_daily_minutes"}
WATCH_TIMES = ("avg_daily_minutes", "avg_reels_time", "avg_feed_time")


def headline_kpis(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return one row with total users, high-risk users and mean daily minutes across summaries."""
    counts = count_users(df, label=label, means=_MINUTES)
    return counts.select("total_users", "high_risk_users", *_MINUTES)


def risk_distribution(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return each tier's summary count, share of all summaries and distinct user count."""
    share = col("summaries") / overall_metric(df, "summaries", label)
    counts = count_users(df, [label], label)
    return counts.select(label, "summaries", share.alias("share"), "total_users")


def high_risk_watch_time(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return one row with the count of High summaries and their mean app, reels and feed minutes."""
    means = (avg(column).alias(column) for column in WATCH_TIMES)
    return df.filter(is_high(label)).agg(count("*").alias("summaries"), *means)


def risk_by_age(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return the high-risk rate per age band."""
    return count_summaries(df, [age_band(col("age")).alias("age_band")], label)


def top_engaged_users(summaries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-scoring summaries, ranked from 1, with ties broken by the summary keys."""
    sort_order = [desc_nulls_last(SCORE), *map(asc_nulls_last, SUMMARY_KEYS)]
    top = summaries.orderBy(*sort_order).limit(limit)
    return top.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def _prediction_means() -> dict[str, Column | str]:
    high_risk = is_high(RISK_LABEL)
    return {
        **_MINUTES,
        "high_daily_minutes": when(high_risk, col("avg_daily_minutes")),
        "high_reels_time": when(high_risk, col("avg_reels_time")),
    }


def _prediction_metrics() -> list[Column | str]:
    return [
        "summaries",
        "total_users",
        *_MINUTES,
        "high_risk_users",
        try_divide("high_risk_users", "total_users").alias("high_rate"),
        "high_daily_minutes",
        "high_reels_time",
    ]


def prediction_dashboard(predictions: DataFrame) -> DataFrame:
    """Report total users, predicted high-risk users and watch time, per country and overall."""
    overall = count_users(predictions, [], RISK_LABEL, _prediction_means())
    scopes = {
        "country": count_users(
            predictions, ["country"], RISK_LABEL, _prediction_means()
        ),
        "all": overall.withColumn("country", lit(None).cast("string")),
    }
    return union_with_source(scopes, "scope").select(
        "scope", "country", *_prediction_metrics()
    )


def prediction_cube(predictions: DataFrame) -> DataFrame:
    """Compute the :func:`prediction_dashboard` metrics for each cell of a :func:`dashboard_cube`.

    Every cell has both a High and a Low slice, even if one is empty, so charts never lose a series.
    ``label_share`` is a slice's share of its cell's summaries.
    """
    cube = dashboard_cube(predictions, RISK_LABEL, _prediction_means())
    dimensions = ("country", "age_band", "gender")
    total_key = "all"
    metrics = struct(*cube.drop("rolled_up", *dimensions, RISK_LABEL).columns)
    label_entries = collect_list(struct(coalesce(RISK_LABEL, lit(total_key)), metrics))
    cells = cube.groupBy(col("rolled_up").bitwiseOR(1).alias("cell"), *dimensions).agg(
        map_from_entries(label_entries).alias("by_label")
    )
    slices = (
        cells.withColumn("part", explode(lit([total_key, HIGH, LOW])))
        .withColumn("figures", try_element_at("by_label", "part"))
        .select("*", "figures.*")
    )
    return slices.fillna(0, ["summaries", "total_users", "high_risk_users"]).select(
        (col("cell") - (col("part") != total_key).cast("int")).alias("rolled_up"),
        *dimensions,
        nullif("part", lit(total_key)).alias(RISK_LABEL),
        *_prediction_metrics(),
        (col("summaries") / col("by_label")[total_key]["summaries"]).alias(
            "label_share"
        ),
    )


def dashboard_cube(
    df: DataFrame, label: str = TIER, means: Mapping[str, Column | str] = _MINUTES
) -> DataFrame:
    """Compute the headline KPIs for every combination of country, age band, gender and tier.

    Rolled-up dimensions are null. The ``rolled_up`` bitmask distinguishes them from true nulls,
    using 8, 4, 2 and 1 for the four dimensions, in that order. User counts are exact in every cell.

    A user with one summary falls in one cell per grouping set, so such users are additive and are
    pre-aggregated before the sixteen grouping sets expand the rows. Only ids with multiple
    summaries are kept at user grain.
    """
    dimensions = ("country", "age_band", "gender", label)
    has_user_id = col("user_id").isNotNull()
    duplicate_ids = df.groupBy("user_id").count().filter(col("count") > 1)
    multi_summary_users = duplicate_ids.withColumn("split_user", col("user_id"))
    pre_aggregated = (
        look_up(df, multi_summary_users, ["user_id"], weight="count", how="left")
        .withColumn("age_band", age_band(col("age")))
        .groupBy(*dimensions, "split_user")
        .agg(
            count("*").alias("rows"),
            count_if(has_user_id).alias("user_rows"),
            count_if(has_user_id & is_high(label)).alias("high_user_rows"),
            *partial_mean_aggs(means),
        )
    )

    measures = [
        column
        for column in pre_aggregated.columns
        if column not in (*dimensions, "split_user")
    ]
    grouping_sets = [
        [*subset, "split_user"]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cells = pre_aggregated.groupingSets(grouping_sets, *dimensions, "split_user").agg(
        shiftright(grouping_id(), 1).cast("int").alias("rolled_up"),
        *(F.sum(column).alias(column) for column in measures),
    )

    def count_distinct_users(column: str) -> Column:
        capped_count = least(col(column), lit(1))
        return F.sum(
            when(col("split_user").isNull(), col(column)).otherwise(capped_count)
        )

    return cells.groupBy("rolled_up", *dimensions).agg(
        F.sum("rows").alias("summaries"),
        count_distinct_users("user_rows").alias("total_users"),
        count_distinct_users("high_user_rows").alias("high_risk_users"),
        *final_mean_aggs(means),
    )
