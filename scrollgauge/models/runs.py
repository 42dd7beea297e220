"""Train models and log the runs, so they can be compared and traced to their saved models."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scrollgauge import tables
from scrollgauge.figures import log_metrics
from scrollgauge.models.evaluation import accuracy_by
from scrollgauge.models.examples import Examples, prepare_examples
from scrollgauge.models.scoring import score
from scrollgauge.models.store import ModelStore
from scrollgauge.models.training import (
    ModelSpec,
    fit_prepared,
    run_concurrently,
    prepare_training_data,
)
from scrollgauge.operators.features import FeatureSet
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.warehouse import Warehouse

DEFAULT_EXPERIMENT = "default"

# Run log columns that identify a run's origin and its saved model.
LINEAGE_COLUMNS = ("experiment", "run_id", "build_id", "model_version")

_LOG_SCHEMA = (
    "run_name string, run_no int, num_trees int, max_depth int, train_rows bigint, "
    "test_rows bigint, majority_accuracy double, accuracy double, "
    "experiment string, run_id string, build_id string, model_version int"
)


@dataclass(frozen=True)
class Run:
    """A fitted model and its test metrics, which are None if the test set is empty."""

    spec: ModelSpec
    examples: Examples
    train_rows: int
    model: PipelineModel
    majority_accuracy: float | None
    accuracy: float | None


@dataclass(frozen=True)
class RunLineage:
    """The experiment and build that a group of runs belongs to."""

    experiment: str = DEFAULT_EXPERIMENT
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def train_all(
    specs: Sequence[ModelSpec], tiered_df: DataFrame, most_rows: int | None = None
) -> list[Run]:
    """Train and evaluate the specs concurrently. Specs with the same features share training data.

    ``most_rows`` is passed to :func:`scrollgauge.models.training.prepare_training_data`.
    Evaluation always uses the full test set.
    """

    def prepare_data(features: FeatureSet) -> tuple[Examples, DataFrame]:
        examples = prepare_examples(tiered_df, features)
        return examples, prepare_training_data(examples.train, features, most_rows)

    def train_and_evaluate(spec: ModelSpec) -> Run:
        examples, train_df = datasets[spec.features]
        model = fit_prepared(spec, train_df)
        result = accuracy_by(score(model, examples.test)).drop("rows").first()
        metrics = log_metrics(f"evaluating {spec.name}", **result.asDict())
        return Run(spec, examples, train_df.count(), model, **metrics)

    spark = tiered_df.sparkSession
    feature_sets = {spec.features for spec in specs}
    datasets = dict(
        zip(
            feature_sets,
            run_concurrently(spark, prepare_data, feature_sets),
            strict=True,
        )
    )
    train_rows = max(
        (examples.train_rows for examples, _ in datasets.values()), default=0
    )
    return run_concurrently(
        spark, train_and_evaluate, specs, min(train_rows, most_rows or train_rows)
    )


def record_runs(
    warehouse: Warehouse, runs: Sequence[Run], lineage: RunLineage
) -> list[int]:
    """Publish the models, log the runs and return the model versions. Run names must be distinct.

    Existing log entries are preserved. Those that predate the lineage columns get nulls in them.
    """
    spark = warehouse.spark
    store = ModelStore.of(warehouse)
    versions = run_concurrently(
        spark,
        lambda run: store.publish(run.spec.name, run.model, run.examples.rows),
        runs,
    )
    existing_df, last_run_no = None, 0
    if warehouse.exists(tables.TRAINING_RUNS):
        existing_df = warehouse.read(tables.TRAINING_RUNS)
        last_run_no = existing_df.agg(F.max("run_no")).first()[0]
    entries = [
        (
            *(run.spec.name, run_no, run.spec.num_trees, run.spec.max_depth),
            *(
                run.train_rows,
                run.examples.test_rows,
                run.majority_accuracy,
                run.accuracy,
            ),
            *(lineage.experiment, uuid.uuid4().hex, lineage.build_id, version),
        )
        for run_no, (run, version) in enumerate(
            zip(runs, versions, strict=True), last_run_no + 1
        )
    ]
    entries = create_df(spark, entries, _LOG_SCHEMA).coalesce(1)
    if existing_df is None or existing_df.columns == entries.columns:
        warehouse.append(tables.TRAINING_RUNS, entries)
    else:
        combined_df = entries.unionByName(existing_df, allowMissingColumns=True)
        warehouse.replace(tables.TRAINING_RUNS, combined_df, overwrite_schema=True)
    return versions


def evaluate_logged_model(
    warehouse: Warehouse, log_entry: Row, test_df: DataFrame
) -> float | None:
    """Load the model referenced by a run log entry and return its accuracy on ``test_df``."""
    model = ModelStore.of(warehouse).load(log_entry.run_name, log_entry.model_version)
    return accuracy_by(score(model, test_df)).first().accuracy
