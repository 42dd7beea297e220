"""Tests for joins and row fan-out with skewed join keys."""

from pyspark.sql.functions import coalesce, col, lit, when

from scrollgauge.operators.enrichment import attach_tiers
from scrollgauge.operators.joins import join_null_safe, look_up
from scrollgauge.operators.summaries import summarize_users
from scrollgauge.operators.tiers import assign_tiers
from scrollgauge.reports.countries import country_engagement, country_risk_ranking
from scrollgauge.schema import TIER, TIERS
from scrollgauge.sources.literals import create_df
from tests import made_up
from tests.support import assert_same_rows, get_max_partition_share, get_physical_plan


def test_null_keys_match(spark):
    left = create_df(spark, [(None, "a"), (1, "b"), (2, "c")], "k int, l string")
    right = create_df(spark, [(None, "x"), (1, "y")], "k int, r string")
    assert_same_rows(
        join_null_safe(left, right, ["k"]), [(None, "a", "x"), (1, "b", "y")]
    )
    assert_same_rows(join_null_safe(left, right, ["k"], "left_anti"), [(2, "c")])


def test_hot_key_with_identical_rows_is_spread_across_partitions(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(0, 6400, 1, 64).select(
        when(col("id") % 4 == 0, col("id")).alias("k")
    )
    lookup = (
        df.groupBy("k").count().withColumn("twice", coalesce(col("k") * 2, lit(-1)))
    )
    joined = look_up(df, lookup, ["k"], weight="count")
    assert_same_rows(joined, [(None, -1) if n % 4 else (n, 2 * n) for n in range(6400)])
    assert get_max_partition_share(joined) < 0.2


def test_small_lookup_avoids_shuffle(spark):
    df = spark.range(10**7).select((col("id") % 5).alias("k"))
    joined = look_up(df, df.groupBy("k").count(), ["k"], weight="count")
    assert "Exchange hashpartitioning" not in get_physical_plan(joined)


def test_enrichment_handles_skewed_user_in_single_join(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "32"})
    user_id_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 2000 THEN id END AS user_id"
    tiered = spark.range(0, 30_000, 1, 16).selectExpr(
        "id", user_id_expr, f"'Low' AS {TIER}"
    )
    enriched = attach_tiers(tiered, tiered)
    assert get_physical_plan(enriched).count("Join") == 1
    row_counts = enriched.groupBy("id").count()
    assert_same_rows(row_counts, [(n, 300 if n < 300 else 1) for n in range(30_000)])
    assert get_max_partition_share(enriched) < 0.12


def test_enrichment_matches_left_join_and_drops_stale_tiers(spark):
    user_ids = [1] * 300 + [2, 2, 3, None, None]
    tiers = [*(TIERS[n % 7 % 3] for n in range(302)), None, "High", "Low"]
    segmentation = create_df(
        spark, zip(user_ids, tiers, strict=True), f"user_id int, {TIER} string"
    )
    summaries = create_df(spark, enumerate([*user_ids, 4]), "n int, user_id int")
    stale_summaries = summaries.withColumn(TIER, lit("stale"))
    expected = summaries.join(segmentation, "user_id", "left")
    assert_same_rows(attach_tiers(stale_summaries, segmentation), expected)


def test_user_with_two_ages_fans_out_to_four_rows_but_is_ranked_once(spark):
    records = made_up.frame(
        spark, [made_up.make_record(age=20), made_up.make_record(age=21)]
    )
    tiered = assign_tiers(summarize_users(records))
    metrics = ("total_users", "high_risk_users", "high_risk_percentage")
    assert country_engagement(attach_tiers(tiered, tiered)).select(
        *metrics
    ).first() == (1, 4, 400)
    assert country_risk_ranking(tiered).select(*metrics).first() == (1, 1, 100)
