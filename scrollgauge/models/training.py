"""Reproducible training of MLlib tree ensembles."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scrollgauge.figures import log, log_metrics, count_rows_by_class
from scrollgauge.operators.features import BINARY, MULTICLASS, FeatureSet
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.scratch import checkpoint

# Each partition shuffles split statistics at every tree level, so the partition count is capped.
# Small tables use smaller partitions to keep all cores of a single machine busy.
ROWS_PER_PARTITION = 100_000
MOST_PARTITIONS = 20_000
ROWS_PER_SMALL_PARTITION = 10_000
MOST_SMALL_PARTITIONS = 8

CONCURRENT_FITS = 4

# A running fit caches each row's bootstrap count and node ID for every tree. If that exceeds
# executor memory, it spills to disk and is re-read at every tree level.
CACHED_ROWS_PER_CORE = 1_000_000

# Maximum copies of a row when oversampling; row weights correct the remaining class imbalance.
MAX_OVERSAMPLING_FACTOR = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for a random forest or, with ``boosted``, gradient-boosted trees.

    With ``balanced``, every class has the same total weight in training.
    """

    name: str
    features: FeatureSet
    num_trees: int = 50
    max_depth: int = 10
    seed: int = 42
    boosted: bool = False
    balanced: bool = False

    def classifier(self) -> GBTClassifier | RandomForestClassifier:
        """Build the MLlib estimator for this spec."""
        params = {"maxDepth": self.max_depth, "seed": self.seed, "weightCol": "weight"}
        if self.boosted:
            return GBTClassifier(maxIter=self.num_trees, stepSize=0.1, **params)
        # Cache node IDs to avoid traversing every tree from the root at each level.
        return RandomForestClassifier(
            numTrees=self.num_trees, cacheNodeIds=True, checkpointInterval=20, **params
        )


TIER_FOREST = ModelSpec("tier_forest", MULTICLASS)
RISK_BOOSTING = ModelSpec("risk_boosting", BINARY, max_depth=5, boosted=True)
RISK_FOREST = ModelSpec("risk_forest", BINARY)


def prepare_training_data(
    train: DataFrame, features: FeatureSet, most_rows: int | None = None
) -> DataFrame:
    """Repartition and checkpoint complete, labelled summaries for reuse across fits.

    Bootstrap samples depend on partitioning and row order, so both are made deterministic: the same
    summaries give the same model on any cluster. With ``most_rows``, larger inputs are sampled by
    key hash to about that many rows, which bounds the cost of the many passes in tree training.
    """
    row_count = train.count()
    if most_rows is not None and row_count > most_rows:
        train = train.filter(pmod(xxhash64(*SUMMARY_KEYS), lit(row_count)) < most_rows)
        row_count = most_rows
    columns = [c for c in train.columns if c in (*features.columns, "label", "bucket")]
    # MLlib samples rows to find split candidates, and Spark cannot retry a sample of shuffled rows.
    return checkpoint(
        repartition_deterministically(train, row_count, features.columns).select(
            columns
        )
    )


def fit(spec: ModelSpec, train: DataFrame) -> PipelineModel:
    """Fit a model on complete, labelled summaries. The model assembles its own feature vector."""
    return fit_prepared(spec, prepare_training_data(train, spec.features))


def fit_prepared(spec: ModelSpec, rows: DataFrame) -> PipelineModel:
    """Fit a model on the output of :func:`prepare_training_data`, or a filtered subset of it."""
    class_counts = count_rows_by_class(rows, "label")
    log_metrics(
        f"fitting {spec.name}", train_class_rows=dict(sorted(class_counts.items()))
    )
    if not class_counts:
        log.warning(
            "%s has no rows to learn from and will always answer class 0", spec.name
        )
        zero_cols = {column: lit(0) for column in (*spec.features.columns, "label")}
        rows = rows.sparkSession.range(1).withColumns(zero_cols)
        class_counts = {0: 1}

    if spec.balanced:
        rows = balance_classes(rows, class_counts)
    else:
        rows = rows.withColumn("weight", lit(1.0))

    # Declare the number of classes so each gets a probability, even if it has no training rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": spec.features.classes}}
    assembler = VectorAssembler(
        inputCols=list(spec.features.columns), outputCol="features"
    )
    assembled_df = assembler.transform(rows).select(
        "features", col("label").alias("label", metadata=label_metadata), "weight"
    )
    return PipelineModel([assembler, spec.classifier().fit(assembled_df)])


def has_splits(model: PipelineModel) -> bool:
    """Return whether any tree has a split. A model without splits predicts a constant."""
    ensemble = model.stages[-1]
    return ensemble.totalNumNodes > ensemble.getNumTrees


def repartition_deterministically(
    summaries: DataFrame, rows: int, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Partition and sort summaries based only on their values and the row count, ``rows``.

    Rows with similar magnitudes in the ``cluster_by`` columns are sorted together. Consecutive rows
    then visit the same tree nodes, which improves CPU cache locality.
    """
    num_partitions = max(
        min(math.ceil(rows / ROWS_PER_PARTITION), MOST_PARTITIONS),
        min(rows // ROWS_PER_SMALL_PARTITION + 1, MOST_SMALL_PARTITIONS),
    )
    sort_key = lit(0.0)
    for column in cluster_by:
        sort_key = sort_key * 32 + floor(2 * log1p(F.abs(column)))
    partitioned_df = summaries.repartition(num_partitions, *SUMMARY_KEYS).withColumn(
        "_sizes", sort_key
    )
    return partitioned_df.sortWithinPartitions("_sizes", *SUMMARY_KEYS).drop("_sizes")


def balance_classes(rows: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Oversample minority classes and add a ``weight`` that gives all classes equal total weight.

    Weights alone have no effect in a pure leaf, and deep trees have many of those. Oversampled
    rows also appear in more of the trees' bootstrap samples.
    """
    label = col("label")
    max_count = max(class_counts.values())
    ratio = coalesce(
        *(when(label == c, max_count / n) for c, n in class_counts.items())
    )
    copies = least(F.round(ratio), lit(MAX_OVERSAMPLING_FACTOR)).cast("int")
    weighted_df = rows.withColumn("weight", ratio / copies)
    return weighted_df.withColumn("_copy", explode(sequence(lit(1), copies))).drop(
        "_copy"
    )


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    rows_each: int = 0,
) -> list[Result]:
    """Run ``work`` on each item in a thread pool, as a single fit leaves cores idle between passes.

    ``rows_each`` is the number of training rows per fit. Concurrency is reduced for large fits.
    """
    capacity = (
        spark.sparkContext.defaultParallelism
        * CACHED_ROWS_PER_CORE
        // max(rows_each, 1)
    )
    with ThreadPoolExecutor(max(min(capacity, CONCURRENT_FITS), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(work), item) for item in items
        ]
        return [future.result() for future in futures]
