"""Train models on the segmentation table, publish them and write predictions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from scrollgauge import tables
from scrollgauge.figures import log, log_metrics, count_rows_by_class
from scrollgauge.models.evaluation import accuracy_by
from scrollgauge.models.examples import Examples
from scrollgauge.models.importance import impurity_importance
from scrollgauge.models.runs import (
    DEFAULT_EXPERIMENT,
    RunLineage,
    record_runs,
    train_all,
)
from scrollgauge.models.scoring import (
    HIGH_PROBABILITY_COLUMN,
    predict_risk,
    build_prediction_table,
    score,
)
from scrollgauge.models.store import PROD, ModelStore
from scrollgauge.models.training import (
    RISK_BOOSTING,
    RISK_FOREST,
    TIER_FOREST,
    ModelSpec,
    has_splits,
)
from scrollgauge.operators.features import BINARY, filter_complete_rows
from scrollgauge.operators.reshape import union_all
from scrollgauge.schema import RISK_LABEL, SUMMARY_KEYS
from scrollgauge.sources.folders import DEFAULT_TAG
from scrollgauge.sources.warehouse import Warehouse

# Published name of the model used to score users.
RISK_MODEL = RISK_FOREST.name


@dataclass(frozen=True)
class ModelSettings:
    """Specs for a build's three models, and whether to score all users or only the test set.

    Runs are logged under ``experiment``. If ``most_train_rows`` is set, the models are trained on
    a sample of approximately that many summaries.
    """

    tier_forest: ModelSpec = TIER_FOREST
    risk_boosting: ModelSpec = RISK_BOOSTING
    risk_forest: ModelSpec = RISK_FOREST
    score_everyone: bool = False
    experiment: str = DEFAULT_EXPERIMENT
    most_train_rows: int | None = None


DEFAULT_MODELS = ModelSettings()


def write_feature_importance(
    warehouse: Warehouse, model: PipelineModel, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Overwrite the feature importance table and return it by descending importance."""
    importances = impurity_importance(warehouse.spark, model).coalesce(1)
    stored = warehouse.replace(tables.FEATURE_IMPORTANCE, importances, tag=tag)
    return stored.orderBy(desc("importance"), "feature")


def release_risk_model(
    warehouse: Warehouse, model: PipelineModel, df: DataFrame
) -> int:
    """Publish a new risk model version with an input example from ``df`` and promote it to prod.

    A model with no tree splits never replaces one with splits. Returns the resulting prod version.
    """
    store = ModelStore.of(warehouse)
    return _promote(store, store.publish(RISK_MODEL, model, df), model)


def _promote(store: ModelStore, version: int, model: PipelineModel) -> int:
    prod_version = store.aliased(RISK_MODEL, PROD)
    if (
        prod_version is None
        or has_splits(model)
        or not has_splits(store.load(RISK_MODEL, prod_version))
    ):
        return store.set_alias(RISK_MODEL, PROD, version)
    reason = "it had no complete rows of both classes to learn from"
    log.warning(
        "Version %d of %s does not become prod: %s", version, RISK_MODEL, reason
    )
    log_metrics(
        "promotion refused", version=version, prod_version=prod_version, reason=reason
    )
    return prod_version


class ChallengerResult(NamedTuple):
    """Result of comparing a challenger with the prod version. Unavailable values are None."""

    version: int
    accuracy: float | None
    prod_version: int | None
    prod_accuracy: float | None
    promoted: bool


def promote_if_better(
    warehouse: Warehouse, model: PipelineModel, examples: Examples
) -> ChallengerResult:
    """Publish a new risk model version and promote it only if it is more accurate than prod.

    Both models are evaluated on the same test set, so earlier metrics from other data are not
    used. The first version is always promoted.
    """

    def evaluate_accuracy(candidate: PipelineModel) -> float | None:
        return accuracy_by(score(candidate, examples.test)).first().accuracy

    store = ModelStore.of(warehouse)
    prod_version = store.aliased(RISK_MODEL, PROD)
    prod_accuracy = (
        None
        if prod_version is None
        else evaluate_accuracy(store.load(RISK_MODEL, prod_version))
    )
    version = store.publish(RISK_MODEL, model, examples.rows)
    accuracy = evaluate_accuracy(model)
    promoted = prod_version is None or (
        accuracy is not None and accuracy > prod_accuracy
    )
    if promoted:
        store.set_alias(RISK_MODEL, PROD, version)
    result = ChallengerResult(version, accuracy, prod_version, prod_accuracy, promoted)
    log_metrics("challenge", **result._asdict())
    return result


def write_predictions(
    warehouse: Warehouse,
    df: DataFrame,
    version: int | str = PROD,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Score complete rows with a published risk model and overwrite the prediction table."""
    predictions = build_prediction_table(
        ModelStore.of(warehouse).load(RISK_MODEL, version), df
    )
    stored = warehouse.replace(
        tables.PREDICTIONS, predictions, overwrite_schema=True, tag=tag
    )
    log_metrics("predictions", rows_per_label=count_rows_by_class(stored, RISK_LABEL))
    return stored


def score_with_versions(
    warehouse: Warehouse, summaries: DataFrame, *versions: int | str
) -> DataFrame:
    """Score the complete summaries with each of the given published risk model versions."""
    store = ModelStore.of(warehouse)
    complete_rows = filter_complete_rows(BINARY.derive(summaries), BINARY)

    def score_with_version(requested: int | str) -> DataFrame:
        resolved_version = store.resolve(RISK_MODEL, requested)
        return predict_risk(
            store.load(RISK_MODEL, resolved_version), complete_rows
        ).select(
            *SUMMARY_KEYS,
            lit(str(requested)).alias("requested"),
            lit(resolved_version).alias("model_version"),
            HIGH_PROBABILITY_COLUMN,
            RISK_LABEL,
        )

    return union_all(map(score_with_version, versions))


def build_models(
    warehouse: Warehouse, settings: ModelSettings, build_id: str, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Train, evaluate, save and log the three models, then write predictions.

    Feature importances are written and the risk forest is promoted before scoring. The models are
    trained on the segmentation table, where each summary appears once with its own tier.
    """
    specs = settings.tier_forest, settings.risk_boosting, settings.risk_forest
    runs = train_all(
        specs, warehouse.read(tables.SEGMENTATION), settings.most_train_rows
    )
    *_, risk_version = record_runs(
        warehouse, runs, RunLineage(settings.experiment, build_id)
    )

    tier_forest, _, risk_forest = runs
    write_feature_importance(warehouse, tier_forest.model, tag)
    _promote(ModelStore.of(warehouse), risk_version, risk_forest.model)
    examples = risk_forest.examples
    to_score = examples.rows if settings.score_everyone else examples.test
    return write_predictions(warehouse, to_score, tag=tag)
