"""Tests for fitting, scoring, publishing and explaining small models on synthetic users."""

import threading
import time
from dataclasses import replace
from itertools import permutations
from math import nan

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from scrollgauge import tables
from scrollgauge.models import training
from scrollgauge.models.clusters import behaviour_clusters
from scrollgauge.models.depths import fit_depths
from scrollgauge.models.examples import prepare_examples
from scrollgauge.models.explanations import explain_high_risk
from scrollgauge.models.importance import permutation_importance, with_permuted_values
from scrollgauge.models.interventions import reels_cap_impact, with_reels_cap
from scrollgauge.models.odds import odds_ratios
from scrollgauge.models.runs import (
    LINEAGE_COLUMNS,
    RunLineage,
    record_runs,
    evaluate_logged_model,
    train_all,
)
from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN, score
from scrollgauge.models.store import ModelStore
from scrollgauge.models.training import (
    RISK_BOOSTING,
    RISK_FOREST,
    TIER_FOREST,
    balance_classes,
    fit,
)
from scrollgauge.models.validation import cross_validate
from scrollgauge.operators.features import BEHAVIOURS, BINARY
from scrollgauge.operators.summaries import summarize_users
from scrollgauge.operators.tiers import assign_tiers
from scrollgauge.plans.modelling import (
    RISK_MODEL,
    promote_if_better,
    release_risk_model,
)
from scrollgauge.queries.inputs import load_tiered_users
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.literals import create_df
from scrollgauge.streaming.risk import start_risk_scoring
from scrollgauge.streaming.runner import stream_arrivals
from tests import made_up
from tests.made_up import make_arrival, make_record
from tests.support import assert_same_rows

SMALL_RISK_FOREST = replace(RISK_FOREST, num_trees=5, max_depth=4)


def create_tiered_users_df(spark, records):
    return assign_tiers(summarize_users(made_up.frame(spark, records)))


@pytest.fixture(scope="module")
def tiered(spark):
    """Return tiered users whose score is reels time plus feed time, with other inputs constant."""
    minutes = [(float(n * 7 % 100), float(n * 13 % 41)) for n in range(400)]
    return create_tiered_users_df(
        spark,
        [
            make_record(
                user_id=user_id,
                time_on_reels_per_day=reels,
                time_on_feed_per_day=feed,
                user_engagement_score=reels + feed,
            )
            for user_id, (reels, feed) in enumerate(minutes)
        ],
    )


@pytest.fixture(scope="module")
def examples(tiered):
    return prepare_examples(tiered, BINARY)


@pytest.fixture(scope="module")
def model(examples):
    return fit(SMALL_RISK_FOREST, examples.train)


def test_fit_is_independent_of_partitioning_and_row_order(spark, awkward_dir):
    df = prepare_examples(load_tiered_users(spark, awkward_dir), BINARY).rows
    layouts = df.coalesce(1), df.repartition(5).sortWithinPartitions(
        desc("avg_feed_time")
    )
    assert_same_rows(*(score(fit(SMALL_RISK_FOREST, layout), df) for layout in layouts))


@pytest.mark.parametrize(
    "spec", [RISK_FOREST, RISK_BOOSTING, TIER_FOREST], ids=lambda s: s.name
)
def test_class_missing_from_training_data_still_has_probability(tiered, spec):
    df = prepare_examples(tiered, spec.features).rows
    model = fit(replace(spec, num_trees=2), df.filter("label = 0"))
    predictions = score(model, df).select("probability", "prediction")
    [(probability, prediction)] = predictions.distinct().collect()
    assert len(probability) == spec.features.classes and prediction == 0
    assert spec.boosted or probability[-1] == 0


@pytest.mark.parametrize(
    "spec", [RISK_FOREST, RISK_BOOSTING, TIER_FOREST], ids=lambda s: s.name
)
def test_fit_depths_matches_fitting_each_depth_separately(tiered, spec):
    spec = replace(spec, num_trees=2 if spec.boosted else 8)
    train_df = training.prepare_training_data(
        prepare_examples(tiered, spec.features).rows, spec.features
    )
    models = fit_depths(spec, train_df, (3, 6, 0))
    assert set(models) == {0, 3, 6}
    for depth, actual in models.items():
        expected = training.fit_prepared(replace(spec, max_depth=depth), train_df)
        trees = [
            fitted.stages[-1].toDebugString.splitlines()[1:]
            for fitted in (actual, expected)
        ]
        assert trees[0] == trees[1] and actual.stages[-1].getMaxDepth() == depth
        assert score(actual, train_df).collect() == score(expected, train_df).collect()


def test_cross_validation_fits_once_per_fold_for_all_depths(examples, reported):
    result = cross_validate(SMALL_RISK_FOREST, examples, depths=(2, 4), folds=2)
    assert_same_rows(
        result.select("max_depth", "fold"), [(2, 0), (2, 1), (4, 0), (4, 1)]
    )
    assert len(reported()[f"fitting {SMALL_RISK_FOREST.name}"]) == 2


def test_fits_run_sequentially_only_when_over_memory_budget(spark):
    def get_thread_id(_):
        time.sleep(0.2)
        return threading.get_ident()

    max_cached_rows = (
        spark.sparkContext.defaultParallelism * training.CACHED_ROWS_PER_CORE
    )
    assert (
        len(
            set(
                training.run_concurrently(
                    spark, get_thread_id, range(4), 2 * max_cached_rows
                )
            )
        )
        == 1
    )
    barrier = threading.Barrier(4, timeout=60)
    barrier_indices = training.run_concurrently(
        spark, lambda _: barrier.wait(), range(4), max_cached_rows // 4
    )
    assert sorted(barrier_indices) == [0, 1, 2, 3]


def test_balancing_equalizes_total_weight_even_for_rare_classes(spark):
    class_counts = {0: 1000, 1: 270, 2: 3}
    labels = [(label,) for label, count in class_counts.items() for _ in range(count)]
    balanced = balance_classes(create_df(spark, labels, "label int"), class_counts)
    totals = balanced.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert_same_rows(totals, [(0, 1000, 1000.0), (1, 1080, 1000.0), (2, 30, 1000.0)])


def test_published_model_reproduces_predictions_from_feature_columns_only(
    warehouse, model, examples
):
    store = ModelStore.of(warehouse)
    store.publish("risk", model, examples.rows)
    features = examples.test.select(*BINARY.columns)
    assert_same_rows(score(store.load("risk", 1), features), score(model, features))

    inputs, outputs = store.signature("risk", 1)
    example = store.example("risk", 1)
    assert tuple(inputs.names) == BINARY.columns
    assert example.columns == inputs.names + outputs.names and example.count() == 1
    assert_same_rows(example, score(model, example.select(*inputs.names)))


def test_versions_sort_numerically_and_aliases_can_roll_back(
    warehouse, model, examples
):
    store = ModelStore.of(warehouse)
    assert [store.publish("risk", model, examples.rows) for _ in range(10)] == [
        *range(1, 11)
    ]
    assert store.names() == ["risk"]
    assert store.set_alias("risk", "prod") == store.resolve("risk", "prod") == 10
    assert store.set_alias("risk", "prod", "9") == store.resolve("risk", "prod") == 9
    for name, version in [
        ("risk", 11),
        ("risk", "staging"),
        ("risk", "../1"),
        ("other", "prod"),
    ]:
        with pytest.raises(LookupError):
            store.load(name, version)


def test_run_log_is_append_only_and_references_saved_models(warehouse, tiered):
    [run] = train_all([SMALL_RISK_FOREST], tiered)
    assert record_runs(warehouse, [run], RunLineage("trial", "one")) == [1]
    [first] = warehouse.read(tables.TRAINING_RUNS).collect()
    assert record_runs(
        warehouse, [replace(run, accuracy=None)], RunLineage("trial", "two")
    ) == [2]
    existing, appended = (
        warehouse.read(tables.TRAINING_RUNS).orderBy("run_no").collect()
    )
    assert existing == first and appended.run_id != first.run_id
    assert appended == (
        first.run_name,
        2,
        *first[2:7],
        None,
        "trial",
        appended.run_id,
        "two",
        2,
    )
    assert evaluate_logged_model(warehouse, first, run.examples.test) == first.accuracy


def test_appending_to_log_without_lineage_columns_preserves_runs(warehouse, tiered):
    runs = train_all([SMALL_RISK_FOREST], tiered)
    record_runs(warehouse, runs, RunLineage())
    legacy_log = warehouse.read(tables.TRAINING_RUNS).drop(*LINEAGE_COLUMNS)
    warehouse.replace(tables.TRAINING_RUNS, legacy_log, overwrite_schema=True)
    record_runs(warehouse, runs, RunLineage())
    run_log = warehouse.read(tables.TRAINING_RUNS)
    assert_same_rows(run_log.select("run_no", "model_version"), [(1, None), (2, 2)])


def test_fits_with_same_features_share_one_downsampled_checkpoint(tiered, monkeypatch):
    checkpointed, checkpoint = [], training.checkpoint
    monkeypatch.setattr(
        training, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    runs = train_all(
        [SMALL_RISK_FOREST, replace(SMALL_RISK_FOREST, name="deeper", max_depth=5)],
        tiered,
        most_rows=150,
    )
    assert len(checkpointed) == 1
    for run in runs:
        assert run.train_rows == checkpointed[0].count() == pytest.approx(150, abs=30)
        assert run.accuracy > run.majority_accuracy


def test_permutation_is_one_to_one_and_uncorrelated(spark):
    users = spark.range(3000).select(*(col("id").alias(key) for key in SUMMARY_KEYS))
    pairs = (
        with_permuted_values(users, ["user_id"], 3000)
        .select("user_id", "donor.user_id")
        .collect()
    )
    original_ids, permuted_ids = np.array(pairs).T
    assert sorted(permuted_ids) == sorted(original_ids) == [*range(3000)]
    assert abs(np.corrcoef(original_ids, permuted_ids)[0, 1]) < 0.06


def test_constant_feature_has_zero_permutation_importance(model, examples):
    result = {
        row.feature: row
        for row in permutation_importance(model, examples.test).collect()
    }
    assert (result["age_scaled"].importance, result["age_scaled"].accuracy_drop) == (
        0,
        0,
    )
    assert (
        max(result[name].accuracy_drop for name in ("avg_reels_time", "reels_ratio"))
        > 0.05
    )


def test_contributions_match_exact_shapley_values(model, examples):
    explanations = explain_high_risk(model, examples.rows).collect()
    high_risk_df = score(model, examples.rows).filter("prediction = 1")
    assert len(explanations) == 5 * high_risk_df.count() > 0
    by_behaviour = {
        row.behaviour: row
        for row in explanations
        if row.user_id == explanations[0].user_id
    }

    def predict_probability(coalition):
        values = [
            by_behaviour[b]["user_value" if b in coalition else "typical_value"]
            for b in BEHAVIOURS
        ]
        minutes, _, feed, reels, session_length = values
        ratios = [
            duration / (minutes + 1e-6) for duration in (reels, feed, session_length)
        ]
        return model.stages[-1].predictProbability(
            Vectors.dense(*values, *ratios, 0.3, 0)
        )[1]

    for behaviour, row in by_behaviour.items():
        coalitions = [
            order[: order.index(behaviour)] for order in permutations(BEHAVIOURS)
        ]
        marginal_contributions = [
            predict_probability([*c, behaviour]) - predict_probability(c)
            for c in coalitions
        ]
        assert row.contribution == pytest.approx(
            np.mean(marginal_contributions), abs=1e-12
        )
        assert row.probability_if_typical == pytest.approx(
            predict_probability({*BEHAVIOURS} - {behaviour})
        )
    assert by_behaviour["avg_reels_time"].position == 1


def test_reels_cap_reduces_daily_minutes_and_session_length(spark):
    schema = (
        "avg_reels_time double, avg_daily_minutes double, avg_session_length double"
    )
    usage = [(100, 200, 10), (60, 200, 10), (100, 80, 8), (100, 0, 10), (100, -5, 10)]
    assert_same_rows(
        with_reels_cap(create_df(spark, usage, schema), lit(60)),
        [(60, 160, 8), (60, 200, 10), (60, 60, 6), (60, 0, 10), (60, -5, 10)],
    )


def test_cap_impact_matches_scoring_decreasing_caps_sequentially(model, examples):
    def get_high_risk_ids(df):
        high_risk_df = score(model, BINARY.derive(df)).filter("prediction = 1")
        return {row.user_id for row in high_risk_df.collect()}

    caps = (500, 80, 70, 10)
    reclassified_ids = set()
    expected = []
    for cap in caps:
        over_cap_df = examples.rows.filter(col("avg_reels_time") > cap)
        high_risk_before = get_high_risk_ids(over_cap_df)
        reclassified_ids |= high_risk_before - get_high_risk_ids(
            with_reels_cap(over_cap_df, lit(cap))
        )
        share = len(reclassified_ids) / len(get_high_risk_ids(examples.rows))
        expected.append(
            (
                cap,
                over_cap_df.count(),
                len(high_risk_before),
                len(high_risk_before - reclassified_ids),
                share,
            )
        )
    impact = reels_cap_impact(model, examples.rows, caps)
    assert_same_rows(impact.drop("avg_minutes_saved"), expected)


def test_tied_challenger_is_published_but_not_promoted(warehouse, model, examples):
    assert [
        promote_if_better(warehouse, model, examples).promoted for _ in range(2)
    ] == [True, False]
    store = ModelStore.of(warehouse)
    assert (store.versions(RISK_MODEL), store.resolve(RISK_MODEL, "prod")) == (
        [1, 2],
        1,
    )


def test_odds_ratio_is_one_for_constant_features_and_null_for_single_class(
    spark, tiered
):
    ratios = dict(odds_ratios(tiered).select("term", "odds_ratio").collect())
    assert ratios["age"] == ratios["avg_daily_minutes"] == 1
    assert ratios["avg_reels_time"] > ratios["avg_feed_time"] > 1

    single_class_df = create_tiered_users_df(
        spark, [make_record(user_id=1), make_record(user_id=2, age=40)]
    )
    assert_same_rows(odds_ratios(single_class_df).drop("term").distinct(), [(None, 2)])


@pytest.mark.parametrize("points", [1, 3, 5])
def test_few_distinct_points_each_get_a_cluster(spark, points):
    minutes = [10.0] * 200 + [10.0 * 3**n for n in range(points)]
    records = [
        make_record(user_id=n, daily_active_minutes_instagram=m)
        for n, m in enumerate(minutes)
    ]
    clustered = behaviour_clusters(create_tiered_users_df(spark, records))
    expected = [(n, max(n - 200, 0), 0.0) for n in range(len(minutes))]
    assert_same_rows(
        clustered.select("user_id", "cluster_id", "squared_distance"), expected
    )


def test_streaming_scores_match_batch_scores_of_single_record_summaries(
    spark, warehouse, tmp_path, model, examples
):
    release_risk_model(warehouse, model, examples.rows)
    heavy_usage = {"time_on_reels_per_day": 99.0, "time_on_feed_per_day": 40.0}
    batches = [
        [
            make_arrival(1, **heavy_usage),
            make_arrival(2, age=5),
            make_arrival(3, time_on_feed_per_day=nan),
        ],
        [make_arrival(4, user_id=None, user_engagement_score=None, **heavy_usage)],
    ]
    for batch_index, rows in enumerate(batches):
        made_up.write_parquet(
            tmp_path / "landing" / f"{batch_index}.parquet",
            rows,
            made_up.ARRIVALS_ARROW_SCHEMA,
        )
        arrivals = stream_arrivals(spark, str(tmp_path / "landing"))
        start_risk_scoring(warehouse, arrivals).awaitTermination()

    summary = BINARY.derive(
        summarize_users(made_up.frame(spark, [make_record(**heavy_usage)]))
    )
    high_risk_result = (
        True,
        score(model, summary).first()[HIGH_PROBABILITY_COLUMN],
        "High",
    )
    assert_same_rows(
        warehouse.read(tables.ARRIVAL_SCORES),
        [
            (1, 1, *high_risk_result),
            (2, 1, False, None, None),
            (3, 1, False, None, None),
            (4, None, *high_risk_result),
        ],
    )
