"""Cross-validation, feature ablation and comparison of published model versions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, floor

from scrollgauge.models.depths import fit_depths
from scrollgauge.models.evaluation import accuracy_by
from scrollgauge.models.examples import Examples
from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN, feature_names, score
from scrollgauge.models.store import PROD, ModelStore
from scrollgauge.models.training import (
    ModelSpec,
    fit_prepared,
    run_concurrently,
    prepare_training_data,
)
from scrollgauge.operators.features import BINARY
from scrollgauge.operators.reshape import union_with_source
from scrollgauge.operators.splits import TRAIN_PERCENT
from scrollgauge.operators.statistics import area_under_roc
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

# Total screen time only, time by content type only, and all features.
ABLATION_FEATURE_SETS = {
    "time": ("avg_daily_minutes",),
    "content": ("avg_feed_time", "avg_reels_time"),
    "all": BINARY.columns,
}


def cross_validate(
    spec: ModelSpec, examples: Examples, depths: Sequence[int] = (5, 10), folds: int = 4
) -> DataFrame:
    """Return validation accuracy per tree depth and training fold. The test set is not used.

    Folds are ranges of split buckets, so each user is in only one fold. ``is_best`` marks the depth
    with the highest mean accuracy, with ties going to the smallest depth.
    """
    fold_col = floor(col("bucket") * folds / TRAIN_PERCENT)
    train_df = prepare_training_data(examples.train, spec.features)

    def evaluate_fold(fold: int) -> dict[int, Row]:
        models = fit_depths(spec, train_df.filter(fold_col != fold), depths)
        validation_df = train_df.filter(fold_col == fold)
        return {
            depth: accuracy_by(score(models[depth], validation_df)).first()
            for depth in models
        }

    spark = examples.rows.sparkSession
    rows_per_fit = examples.train_rows * (folds - 1) // folds
    by_fold = run_concurrently(spark, evaluate_fold, range(folds), rows_per_fit)
    results = {
        (depth, fold): by_fold[fold][depth] for depth in depths for fold in range(folds)
    }

    def compute_mean_accuracy(depth: int) -> float | None:
        fold_results = (results[depth, fold] for fold in range(folds))
        accuracies = [result.accuracy for result in fold_results if result.rows]
        return fmean(accuracies) if accuracies else None

    means = {depth: compute_mean_accuracy(depth) for depth in sorted(depths)}
    best_depth = max(means, key=lambda depth: means[depth] or 0)
    rows = [
        (
            depth,
            fold,
            examples.train_rows - result.rows,
            *result,
            means[depth],
            depth == best_depth,
        )
        for (depth, fold), result in sorted(results.items())
    ]
    return create_df(
        spark,
        rows,
        "max_depth int, fold int, train_rows bigint, validation_rows bigint, "
        "majority_accuracy double, accuracy double, mean_accuracy double, is_best boolean",
    )


def compare_feature_sets(
    spec: ModelSpec,
    examples: Examples,
    subsets: Mapping[str, Sequence[str]] = ABLATION_FEATURE_SETS,
) -> DataFrame:
    """Fit a binary model on each named feature subset and return its test accuracy and AUC."""
    train_df = prepare_training_data(examples.train, spec.features)

    def fit_and_score(columns: Sequence[str]) -> DataFrame:
        subset_spec = replace(
            spec, features=replace(spec.features, columns=tuple(columns))
        )
        scored_df = score(fit_prepared(subset_spec, train_df), examples.test)
        return materialize(
            scored_df.select("label", "prediction", HIGH_PROBABILITY_COLUMN)
        )

    spark = examples.rows.sparkSession
    by = ["feature_set"]
    subset_dfs = run_concurrently(
        spark, fit_and_score, subsets.values(), examples.train_rows
    )
    scored_df = union_with_source(
        dict(zip(subsets, subset_dfs, strict=True)), "feature_set"
    )
    row_counts = [(name, examples.train_rows, examples.test_rows) for name in subsets]
    return (
        create_df(
            spark, row_counts, "feature_set string, train_rows bigint, test_rows bigint"
        )
        .join(accuracy_by(scored_df, by).select(*by, "accuracy"), by, "left")
        .join(
            area_under_roc(scored_df, HIGH_PROBABILITY_COLUMN, col("label") == 1, by),
            by,
            "left",
        )
    )


def describe_versions(store: ModelStore, name: str, examples: Examples) -> DataFrame:
    """Load each published version of a model and return its metadata and test accuracy."""
    prod_version = store.resolve(name, PROD)

    def describe_version(version: int) -> tuple:
        model = store.load(name, version)
        ensemble = model.stages[-1]
        return (
            version,
            version == prod_version,
            ensemble.getNumTrees,
            ensemble.getMaxDepth(),
            feature_names(model),
            examples.train_rows,
            examples.test_rows,
            examples.skipped_rows,
            accuracy_by(score(model, examples.test)).first().accuracy,
        )

    return create_df(
        store.spark,
        run_concurrently(store.spark, describe_version, store.versions(name)),
        "version int, is_prod boolean, num_trees int, max_depth int, feature_names array<string>, "
        "train_rows bigint, test_rows bigint, skipped_rows bigint, accuracy double",
    )
