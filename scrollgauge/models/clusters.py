"""Unsupervised clustering of usage patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, stddev_pop

from scrollgauge.functions.codes import is_high
from scrollgauge.models.scaling import z_scores
from scrollgauge.models.training import repartition_deterministically, run_concurrently
from scrollgauge.operators.features import BEHAVIOURS, all_finite
from scrollgauge.operators.splits import SEED
from scrollgauge.schema import SUMMARY_KEYS, TIER
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

# K-means has converged when no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def behaviour_clusters(
    tiered_df: DataFrame, num_clusters: int = 5, num_inits: int = 2, seed: int = SEED
) -> DataFrame:
    """Run k-means on the summaries with finite usage means, and add each cluster's High rate.

    The five means are standardised first, and the best of ``num_inits`` initialisations is kept.
    Clusters are numbered from 0 by ascending daily minutes. ``squared_distance`` is measured to the
    mean of the cluster's members. The tier is not used for clustering.
    """
    valid_df = tiered_df.filter(all_finite(BEHAVIOURS))
    point = z_scores(valid_df, BEHAVIOURS, stddev_pop).alias("point")
    points_df = repartition_deterministically(
        valid_df.select(*SUMMARY_KEYS, TIER, point), row_count := valid_df.count()
    )
    if row_count:
        clustered_df = _assign_clusters(
            points_df, num_clusters, range(seed, seed + num_inits)
        )
    else:
        clustered_df = points_df.withColumn("cluster", lit(0))

    axes = range(len(BEHAVIOURS))
    cluster_stats_df = clustered_df.groupBy("cluster").agg(
        array(*(avg(col("point")[axis]) for axis in axes)).alias("centre"),
        avg(is_high().cast("int")).alias("cluster_high_rate"),
    )
    sorted_clusters = sorted(
        cluster_stats_df.collect(), key=lambda cluster: cluster.centre
    )
    centroids_df = create_df(
        tiered_df.sparkSession,
        [(cluster_id, *cluster) for cluster_id, cluster in enumerate(sorted_clusters)],
        "cluster_id int, cluster int, centre array<double>, cluster_high_rate double",
    )
    squared_distance = sum(
        (col("point")[axis] - col("centre")[axis]) ** 2 for axis in axes
    )
    return clustered_df.join(broadcast(centroids_df), "cluster").select(
        *SUMMARY_KEYS,
        TIER,
        "cluster_id",
        squared_distance.alias("squared_distance"),
        "cluster_high_rate",
    )


def _assign_clusters(
    points_df: DataFrame, num_clusters: int, seeds: range
) -> DataFrame:
    vectors_df = points_df.withColumn(
        "features", array_to_vector(col("point"))
    ).persist()

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=5,
            maxIter=100,
            tol=CONVERGENCE_TOLERANCE,
        )
        return kmeans.setPredictionCol("cluster").fit(vectors_df)

    try:
        models = run_concurrently(points_df.sparkSession, fit_kmeans, seeds)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return materialize(best_model.transform(vectors_df).drop("features"))
    finally:
        vectors_df.unpersist()
