"""Queries that train, publish and run inference with the three classifiers."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from scrollgauge import tables
from scrollgauge.models.evaluation import with_split_accuracy
from scrollgauge.models.examples import Examples, prepare_examples
from scrollgauge.models.monitoring import replay_by_day, weekly_reliability
from scrollgauge.models.runs import (
    LINEAGE_COLUMNS,
    RunLineage,
    record_runs,
    evaluate_logged_model,
    train_all,
)
from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN, score
from scrollgauge.models.store import PROD, ModelStore
from scrollgauge.models.training import (
    RISK_BOOSTING,
    RISK_FOREST,
    TIER_FOREST,
    fit,
    fit_prepared,
    run_concurrently,
    prepare_training_data,
)
from scrollgauge.models.validation import describe_versions
from scrollgauge.operators.features import BINARY, MULTICLASS
from scrollgauge.operators.splits import TEST, split_by_user
from scrollgauge.operators.summaries import select_summary_inputs
from scrollgauge.plans import gold, modelling
from scrollgauge.plans.erasure import erase_underage
from scrollgauge.plans.silver import build_silver
from scrollgauge.queries.inputs import (
    ARRIVALS,
    RECORDS,
    load_examples,
    read_input,
    load_summaries,
    load_tiered_users,
)
from scrollgauge.reports import dashboard
from scrollgauge.schema import SCORE, SUMMARY_KEYS
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize
from scrollgauge.sources.warehouse import Warehouse

# A shallow, fast-to-train random forest used as the first release.
SMALL_RISK_FOREST = replace(RISK_FOREST, num_trees=10, max_depth=3)


def _fit_shallow_and_full_forests(examples: Examples) -> list[PipelineModel]:
    specs = (SMALL_RISK_FOREST, RISK_FOREST)
    train_df = prepare_training_data(examples.train, BINARY)
    return run_concurrently(
        train_df.sparkSession, lambda spec: fit_prepared(spec, train_df), specs
    )


def _release_and_predict(warehouse: Warehouse, examples: Examples) -> DataFrame:
    modelling.release_risk_model(
        warehouse, fit(RISK_FOREST, examples.train), examples.rows
    )
    return modelling.write_predictions(warehouse, examples.test)


def tier_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, log and save the three-class random forest, and return its test set predictions."""
    [run] = train_all([TIER_FOREST], load_tiered_users(spark, data_dir))
    record_runs(Warehouse.scratch(spark), [run], RunLineage())
    accuracy = lit(run.accuracy).cast("double").alias("accuracy")
    scored = score(run.model, run.examples.test)
    return scored.select(*SUMMARY_KEYS, "label", "prediction", "probability", accuracy)


def risk_boosting_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree predictions and accuracy for both splits, to reveal overfitting."""
    examples = load_examples(spark, data_dir)
    scored = score(fit(RISK_BOOSTING, examples.train), examples.rows)
    return with_split_accuracy(
        scored.select(
            *SUMMARY_KEYS, "split", "label", "prediction", HIGH_PROBABILITY_COLUMN
        )
    )


def balanced_risk_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a risk forest that uses balanced class weights to improve recall."""
    examples = load_examples(spark, data_dir)
    scored = score(
        fit(replace(RISK_FOREST, balanced=True), examples.train), examples.test
    )
    return scored.select(*SUMMARY_KEYS, "label", "prediction", HIGH_PROBABILITY_COLUMN)


def gold_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the three-class forest's feature importances, in descending order."""
    model = fit(TIER_FOREST, load_examples(spark, data_dir, MULTICLASS).train)
    return modelling.write_feature_importance(Warehouse.scratch(spark), model)


def evaluation_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each of the three classifiers once and return the run log."""
    warehouse = Warehouse.scratch(spark)
    runs = train_all(
        [TIER_FOREST, RISK_BOOSTING, RISK_FOREST], load_tiered_users(spark, data_dir)
    )
    record_runs(warehouse, runs, RunLineage())
    return warehouse.read(tables.TRAINING_RUNS).drop(*LINEAGE_COLUMNS).orderBy("run_no")


def run_model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of two builds, each with the accuracy reproduced from its saved model."""
    warehouse, test_sets = Warehouse.scratch(spark), {}
    for experiment, period in (("baseline", RECORDS), ("refresh", ARRIVALS)):
        lineage = RunLineage(experiment)
        runs = train_all(
            [TIER_FOREST, RISK_FOREST], load_tiered_users(spark, data_dir, name=period)
        )
        record_runs(warehouse, runs, lineage)
        test_sets |= {
            (lineage.build_id, run.spec.name): run.examples.test for run in runs
        }

    def reproduce_accuracy(run: Row) -> tuple:
        return run.run_id, evaluate_logged_model(
            warehouse, run, test_sets[run.build_id, run.run_name]
        )

    run_log = warehouse.read(tables.TRAINING_RUNS)
    accuracies = run_concurrently(spark, reproduce_accuracy, run_log.collect())
    accuracies = create_df(
        spark, accuracies, "run_id string, reproduced_accuracy double"
    )
    return run_log.join(accuracies, "run_id").select(
        "experiment",
        col("run_name").alias("model_name"),
        *("run_id", "build_id", "model_version"),
        *("train_rows", "test_rows", "accuracy", "reproduced_accuracy"),
    )


def risk_model_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the risk forest twice, then load and describe each version in the model store."""
    warehouse = Warehouse.scratch(spark)
    examples = load_examples(spark, data_dir)
    model = fit(RISK_FOREST, examples.train)
    for _ in range(2):
        modelling.release_risk_model(warehouse, model, examples.rows)
    return describe_versions(ModelStore.of(warehouse), modelling.RISK_MODEL, examples)


def gated_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three candidates (shallow, full, shallow), promoting each only if it beats prod."""
    warehouse = Warehouse.scratch(spark)
    examples = load_examples(spark, data_dir)
    shallow, full = _fit_shallow_and_full_forests(examples)
    return create_df(
        spark,
        [
            modelling.promote_if_better(warehouse, model, examples)
            for model in (shallow, full, shallow)
        ],
        "version int, accuracy double, prod_version int, prod_accuracy double, promoted boolean",
    )


def gold_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the risk forest, load it as prod, and write its test set predictions."""
    return _release_and_predict(
        Warehouse.scratch(spark), load_examples(spark, data_dir)
    )


def prediction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total users, predicted high-risk users and watch time from the prediction table."""
    return dashboard.prediction_dashboard(gold_risk_predictions(spark, data_dir))


def predicted_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the prediction dashboard's metrics for every combination of filters."""
    warehouse = Warehouse.scratch(spark)
    _release_and_predict(warehouse, load_examples(spark, data_dir))
    return gold.build_prediction_cube(warehouse)


def early_detection_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk forest's prediction after each day, and its first alert, per test user."""
    tiered = load_tiered_users(spark, data_dir)
    model = fit(RISK_FOREST, prepare_examples(tiered, BINARY).train)
    test_records = split_by_user(read_input(spark, data_dir)).filter(
        col("split") == TEST
    )
    return replay_by_day(
        model, select_summary_inputs(test_records, "activity_date"), tiered
    )


def prod_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the prod model meets its reliability target in each week of the arrivals."""
    warehouse = Warehouse.scratch(spark)
    examples = load_examples(spark, data_dir)
    modelling.release_risk_model(
        warehouse, fit(RISK_FOREST, examples.train), examples.rows
    )
    arrivals = select_summary_inputs(
        read_input(spark, data_dir, ARRIVALS), "activity_date"
    )
    return weekly_reliability(
        ModelStore.of(warehouse).load(modelling.RISK_MODEL, PROD), arrivals
    )


def underage_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts that reported an age under 13 from a build, and report deletions per table."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse.replace(tables.BRONZE, read_input(spark, data_dir))
    gold.build_gold(warehouse, build_silver(warehouse, bronze))
    _release_and_predict(
        warehouse, prepare_examples(warehouse.read(tables.SEGMENTATION), BINARY)
    )
    return erase_underage(warehouse)


def pinned_version_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the users in the arrivals with both pinned version 1 and the newer prod model."""
    warehouse = Warehouse.scratch(spark)
    examples = load_examples(spark, data_dir)
    for model in _fit_shallow_and_full_forests(examples):
        modelling.release_risk_model(warehouse, model, examples.rows)
    summaries = materialize(load_summaries(spark, data_dir, ARRIVALS).drop(SCORE))
    return modelling.score_with_versions(warehouse, summaries, 1, PROD)
