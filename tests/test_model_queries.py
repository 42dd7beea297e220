"""Tests for model queries, checking held-out accuracy and comparing rows and labels with SQL."""

from itertools import product

import numpy as np
import pytest

from scrollgauge.queries import inputs_sql as sql
from scrollgauge.queries import insights, training
from tests.support import assert_same_rows, compute_pairwise_auc, run_sql

KEY_COLUMNS = ["user_id", "country", "age", "gender"]
PROBABILITY_COLUMN = "high_risk_probability"


def get_expected_examples(data_dir, *, multiclass=False, tiered=sql.TIERED):
    features_sql = (
        sql.with_seven_features(tiered) if multiclass else sql.with_ten_features(tiered)
    )
    is_complete = sql.all_finite(sql.SEVEN_FEATURES if multiclass else sql.TEN_FEATURES)
    query = f"SELECT *, {sql.BUCKET} AS bucket, {sql.SPLIT} AS split FROM {features_sql} WHERE {is_complete}"
    return to_pandas(run_sql(query, data_dir))


def to_pandas(table):
    return table.to_pandas(integer_object_nulls=True)


def run(query, spark, data_dir):
    return to_pandas(query(spark, data_dir).toArrow())


def assert_same_column_values(actual, expected, columns):
    assert_same_rows(
        *(df[columns].itertuples(index=False) for df in (actual, expected))
    )


def assert_beats_all_negative_baseline(accuracy, labels):
    assert accuracy >= max(0.80, (labels == 0).mean() + 0.05)


def assert_predictions_match_threshold(result):
    assert result[PROBABILITY_COLUMN].between(0, 1).all()
    assert (result.prediction == (result[PROBABILITY_COLUMN] > 0.5)).all()


@pytest.fixture(scope="module")
def examples(learnable_dir):
    return get_expected_examples(learnable_dir)


@pytest.fixture(scope="module")
def held_out(examples):
    return examples[examples.split == "test"]


@pytest.fixture(scope="module")
def predictions(spark, learnable_dir, held_out):
    """Return predictions with true labels. Training is deterministic, so other queries match."""
    scored = run(training.gold_risk_predictions, spark, learnable_dir)
    labelled = scored.merge(
        held_out[[*KEY_COLUMNS, "label"]].astype(scored[KEY_COLUMNS].dtypes),
        on=KEY_COLUMNS,
    )
    return labelled.assign(correct=labelled.label == labelled.predicted_addiction_risk)


def test_prediction_table_covers_held_out_users(predictions, held_out):
    assert_same_column_values(
        predictions, held_out, [*KEY_COLUMNS, *sql.BEHAVIOURS, "gender_encoded"]
    )
    p_low, p_high = np.stack(predictions.risk_probability).T
    assert np.allclose(p_low + p_high, 1)
    assert (p_high == predictions[PROBABILITY_COLUMN]).all()
    assert (predictions.predicted_addiction_risk == (p_high > p_low)).all()
    assert (
        predictions.addiction_risk_label == np.where(p_high > p_low, "High", "Low")
    ).all()
    assert_beats_all_negative_baseline(predictions.correct.mean(), predictions.label)


def test_tier_forest_beats_majority_class_baseline(spark, learnable_dir, reported):
    result = run(training.tier_forest_training, spark, learnable_dir)
    tier_examples = get_expected_examples(learnable_dir, multiclass=True)
    assert_same_column_values(
        result, tier_examples[tier_examples.split == "test"], [*KEY_COLUMNS, "label"]
    )
    probability = np.stack(result.probability)
    assert probability.shape[1] == 3 and np.allclose(probability.sum(axis=1), 1)
    assert (result.prediction == probability.argmax(axis=1)).all()
    accuracy = (result.prediction == result.label).mean()
    assert np.allclose(result.accuracy, accuracy)
    assert accuracy >= result.label.value_counts(normalize=True).max() + 0.2

    [row_counts] = reported()["multiclass examples"]
    assert (row_counts["train_rows"], row_counts["test_rows"]) == (
        len(tier_examples) - len(result),
        len(result),
    )
    assert (
        sum(row_counts.values())
        == run_sql(f"FROM {sql.SUMMARIES}", learnable_dir).num_rows
    )
    assert reported()["publishing tier_forest"] == [{"version": 1}]


def test_tier_forest_rarely_misclassifies_high_as_low(spark, learnable_dir):
    confusion = run(insights.tier_forest_confusion, spark, learnable_dir)
    tier_examples = get_expected_examples(learnable_dir, multiclass=True)
    tier_counts = tier_examples[
        tier_examples.split == "test"
    ].addiction_risk_level.value_counts()
    assert (
        confusion.groupby("true_tier").test_rows.sum().to_dict()
        == tier_counts.to_dict()
    )
    for axis in ("true", "predicted"):
        totals = confusion.groupby(f"{axis}_tier").test_rows.transform("sum")
        assert np.allclose(confusion[f"share_of_{axis}"], confusion.test_rows / totals)

    shares = confusion.set_index(["true_tier", "predicted_tier"]).share_of_true
    assert all(shares[tier, tier] >= 0.7 for tier in tier_counts.index)
    assert shares.get(("High", "Low"), 0) <= 0.02


def test_only_a_better_model_is_promoted(spark, learnable_dir, predictions):
    first, second, third = training.gated_model_promotion(
        spark, learnable_dir
    ).collect()
    shallow_accuracy = first.accuracy
    full_accuracy = pytest.approx(predictions.correct.mean())
    assert first == (1, shallow_accuracy, None, None, True)
    assert second == (2, full_accuracy, 1, shallow_accuracy, True)
    assert third == (3, shallow_accuracy, 2, full_accuracy, False)


def test_lower_reels_caps_move_more_users_out_of_high_risk(
    spark, learnable_dir, examples
):
    result = run(insights.reels_cap_impact, spark, learnable_dir).sort_values(
        "cap_minutes"
    )
    for row in result.itertuples():
        excess = examples.avg_reels_time - row.cap_minutes
        assert row.capped_summaries == (excess > 0).sum()
        assert row.avg_minutes_saved == pytest.approx(excess[excess > 0].mean())
        assert row.high_after <= row.high_before <= row.capped_summaries
    assert result.share_of_high_relieved.is_monotonic_decreasing
    assert 0 < result.share_of_high_relieved.max() <= 1


def test_boosting_is_accurate_on_both_splits(spark, learnable_dir, examples):
    result = run(training.risk_boosting_training, spark, learnable_dir)
    assert_same_column_values(result, examples, [*KEY_COLUMNS, "split", "label"])
    assert_predictions_match_threshold(result)
    for _, group in result.groupby("split"):
        accuracy = (group.prediction == group.label).mean()
        assert np.allclose(group.split_accuracy, accuracy)
        assert_beats_all_negative_baseline(accuracy, group.label)


def test_balanced_forest_has_high_recall_for_both_classes(
    spark, learnable_dir, held_out
):
    result = run(training.balanced_risk_forest, spark, learnable_dir)
    assert_same_column_values(result, held_out, [*KEY_COLUMNS, "label"])
    assert_predictions_match_threshold(result)
    recall = (result.prediction == result.label).groupby(result.label).mean()
    assert recall[1] >= 0.75 and recall[0] >= 0.80


def test_balancing_improves_high_risk_recall_when_classes_overlap(spark, supplied_dir):
    high_risk_keys = get_expected_examples(supplied_dir).query(
        "label == 1 and split == 'test'"
    )[KEY_COLUMNS]

    def count_true_positives(query):
        scored = run(query, spark, supplied_dir)
        return (
            scored.merge(
                high_risk_keys.astype(scored[KEY_COLUMNS].dtypes), on=KEY_COLUMNS
            )[PROBABILITY_COLUMN]
            > 0.5
        ).sum()

    assert (
        count_true_positives(training.balanced_risk_forest)
        > count_true_positives(training.gold_risk_predictions)
        > 0
    )


def test_reels_time_has_highest_feature_importance(spark, learnable_dir):
    result = run(training.gold_feature_importance, spark, learnable_dir).set_index(
        "feature"
    )
    assert set(result.index) == set(sql.SEVEN_FEATURES)
    assert (
        result.importance.is_monotonic_decreasing
        and result.index[0] == "avg_reels_time"
    )
    assert result.importance.sum() == pytest.approx(1)
    assert 0 <= result.importance["gender_encoded"] < 0.05


def test_run_log_compares_three_models(spark, learnable_dir, examples, predictions):
    log = run(training.evaluation_run_log, spark, learnable_dir)
    split_sizes = [len(examples) - len(predictions), len(predictions)]
    tier_split_sizes = get_expected_examples(
        learnable_dir, multiclass=True
    ).split.value_counts()
    assert log.iloc[:, :6].values.tolist() == [
        ["tier_forest", 1, 50, 10, tier_split_sizes["train"], tier_split_sizes["test"]],
        ["risk_boosting", 2, 50, 5, *split_sizes],
        ["risk_forest", 3, 50, 10, *split_sizes],
    ]
    assert (log.accuracy >= log.majority_accuracy + [0.2, 0.05, 0.05]).all()
    assert log.accuracy[2] == pytest.approx(predictions.correct.mean())
    assert log.majority_accuracy[2] == pytest.approx((predictions.label == 0).mean())


def test_published_versions_match_after_reload(
    spark, learnable_dir, examples, predictions
):
    summary_count = run_sql(f"FROM {sql.SUMMARIES}", learnable_dir).num_rows
    row_counts = (
        len(examples) - len(predictions),
        len(predictions),
        summary_count - len(examples),
    )
    expected_metadata = (
        50,
        10,
        list(sql.TEN_FEATURES),
        *row_counts,
        predictions.correct.mean(),
    )
    assert_same_rows(
        training.risk_model_publishing(spark, learnable_dir),
        [(1, False, *expected_metadata), (2, True, *expected_metadata)],
    )


def test_pinned_and_prod_versions_score_new_period_with_high_auc(spark, learnable_dir):
    result = run(training.pinned_version_scoring, spark, learnable_dir)
    ground_truth = get_expected_examples(
        learnable_dir, tiered=sql.segmented(sql.summarized("usage_arrivals"))
    )
    versions = dict(iter(result.groupby(["requested", "model_version"])))
    assert set(versions) == {("1", 1), ("prod", 2)}
    for scored in versions.values():
        assert_same_column_values(scored, ground_truth, KEY_COLUMNS)
        scored = scored.merge(ground_truth, on=KEY_COLUMNS)
        assert compute_pairwise_auc(scored.label, scored[PROBABILITY_COLUMN]) >= 0.9
        assert (
            (scored.addiction_risk_label == "High")
            == (scored[PROBABILITY_COLUMN] > 0.5)
        ).all()
    assert (
        versions["1", 1][PROBABILITY_COLUMN].nunique()
        < versions["prod", 2][PROBABILITY_COLUMN].nunique()
    )


def figures(df):
    if df.empty:
        return 0, 0, None, 0, None, None, None
    high_risk_df = df[df.addiction_risk_label == "High"]
    user_count = df.user_id.nunique()
    high_risk_count = high_risk_df.user_id.nunique()
    high_risk_means = [
        high_risk_df[c].mean() if high_risk_count else None for c in sql.BEHAVIOURS[::3]
    ]
    avg_minutes = df.avg_daily_minutes.mean()
    return (
        len(df),
        user_count,
        avg_minutes,
        high_risk_count,
        high_risk_count / user_count,
        *high_risk_means,
    )


def with_age_band(df):
    bands = np.array(["13-17", "18-24", "25-34", "35-49", "50+"])
    return df.assign(age_band=bands[np.digitize(df.age, [18, 25, 35, 50])])


def test_prediction_cube_aggregates_every_grouping_set(
    spark, learnable_dir, predictions
):
    df = with_age_band(predictions).assign(everyone=0)
    expected = []
    dimension_bits = {"country": 8, "age_band": 4, "gender": 2}
    for mask in product([True, False], repeat=3):
        group_columns = [
            name
            for name, is_grouped in zip(dimension_bits, mask, strict=True)
            if is_grouped
        ]
        grouping_id = sum(
            bit for name, bit in dimension_bits.items() if name not in group_columns
        )
        for _, cell in df.groupby([*group_columns, "everyone"], dropna=False):
            values = [
                cell[name].iloc[0] if name in group_columns else None
                for name in dimension_bits
            ]
            expected.append((grouping_id + 1, *values, None, *figures(cell), 1.0))
            for label in ("High", "Low"):
                subset = cell[cell.addiction_risk_label == label]
                expected.append(
                    (
                        grouping_id,
                        *values,
                        label,
                        *figures(subset),
                        len(subset) / len(cell),
                    )
                )
    assert_same_rows(training.predicted_dashboard_cube(spark, learnable_dir), expected)


def test_each_logged_model_reproduces_its_run_accuracy(
    spark, learnable_dir, predictions
):
    runs = run(training.run_model_lineage, spark, learnable_dir)
    assert_same_rows(
        runs[["experiment", "model_name", "model_version"]].itertuples(index=False),
        [
            (experiment, name, version)
            for version, experiment in enumerate(["baseline", "refresh"], start=1)
            for name in ("tier_forest", "risk_forest")
        ],
    )
    assert runs.run_id.nunique() == 4
    assert runs.groupby("build_id").experiment.nunique().tolist() == [1, 1]
    assert (runs.accuracy == runs.reproduced_accuracy).all() and (
        runs.accuracy > 0.7
    ).all()
    baseline = runs.set_index(["experiment", "model_name"]).loc[
        "baseline", "risk_forest"
    ]
    assert baseline.test_rows == len(predictions)
    assert baseline.accuracy == pytest.approx(predictions.correct.mean())


def test_replay_uses_only_records_up_to_each_day(spark, learnable_dir):
    days = run(training.early_detection_replay, spark, learnable_dir).sort_values(
        "day_no"
    )
    join_condition = " AND ".join(
        f"days.{key} IS NOT DISTINCT FROM tiers.{key}" for key in KEY_COLUMNS
    )
    cumulative_sql = f"""
        WITH days AS (
            SELECT DISTINCT {sql.KEYS}, activity_date, dense_rank() OVER so_far,
                count(*) OVER so_far, avg(daily_active_minutes_instagram) OVER so_far,
                avg(time_on_reels_per_day) OVER so_far
            FROM {sql.cleaned("usage_records")}
            WHERE activity_date IS NOT NULL AND {sql.SPLIT} = 'test'
            WINDOW so_far AS (PARTITION BY {sql.KEYS} ORDER BY activity_date))
        SELECT days.*, {sql.IS_HIGH}::INTEGER FROM days JOIN {sql.TIERED} tiers ON {join_condition}"""
    actual = days.drop(columns=[PROBABILITY_COLUMN, "is_first_alert"])
    expected = to_pandas(run_sql(cumulative_sql, learnable_dir))
    assert_same_rows(actual.itertuples(index=False), expected.itertuples(index=False))

    alerts = days[days[PROBABILITY_COLUMN] > 0.5].drop_duplicates(KEY_COLUMNS)
    assert set(alerts.index) == set(days.index[days.is_first_alert])
    first_days = days[days.day_no == 1].dropna(subset=PROBABILITY_COLUMN)
    assert compute_pairwise_auc(first_days.label, first_days[PROBABILITY_COLUMN]) >= 0.9


def test_prod_model_is_evaluated_per_week(spark, learnable_dir):
    weeks = run(training.prod_model_monitoring, spark, learnable_dir)
    summaries_sql = sql.summarized(
        "(FROM usage_arrivals WHERE activity_date IS NOT NULL)",
        ", date_trunc('week', activity_date)::DATE AS week_start",
    )
    is_complete = sql.all_finite(sql.TEN_FEATURES)
    counts_sql = f"""
        SELECT week_start, count(*) FILTER ({is_complete}), count(*) FILTER (NOT {is_complete}),
            count(*) FILTER ({is_complete} AND label = 1)
        FROM {sql.with_ten_features(sql.segmented(summaries_sql, "PARTITION BY week_start"))}
        GROUP BY week_start"""
    assert_same_rows(
        weeks.iloc[:, :4].itertuples(index=False), run_sql(counts_sql, learnable_dir)
    )

    metrics = weeks[["accuracy", "high_precision", "high_recall"]]
    misclassified = (
        weeks.high_rows + weeks.predicted_high_rows - 2 * weeks.true_positives
    )
    denominators = weeks.predicted_high_rows, weeks.high_rows
    expected = [
        1 - misclassified / weeks.scored_rows,
        *(weeks.true_positives / n for n in denominators),
    ]
    np.testing.assert_allclose(metrics.T, expected)
    assert (weeks.below_goal == (metrics < 0.8).any(axis=1)).all()
    assert (metrics[weeks.scored_rows >= 500] >= [0.85, 0.60, 0.75]).all(axis=None)


def test_prediction_dashboard_aggregates_prediction_table(
    spark, learnable_dir, predictions
):
    country_rows = [
        ("country", group.country.iloc[0], *figures(group))
        for _, group in predictions.groupby("country", dropna=False)
    ]
    expected = [("all", None, *figures(predictions)), *country_rows]
    assert_same_rows(training.prediction_dashboard(spark, learnable_dir), expected)
    assert 0.12 <= figures(predictions)[4] <= 0.28


def test_accuracy_is_stable_across_segments(spark, learnable_dir, predictions):
    banded = with_age_band(predictions)
    expected = []
    for dimension in ("country", "gender", "age_band"):
        for _, group in banded.groupby(dimension, dropna=False):
            counts = len(group), group.label.sum(), group.correct.sum()
            accuracies = group.correct.mean(), max(
                group.label.mean(), 1 - group.label.mean()
            )
            expected.append((dimension, group[dimension].iloc[0], *counts, *accuracies))
            assert len(group) < 200 or group.correct.mean() >= 0.80
    assert_same_rows(insights.segment_stability(spark, learnable_dir), expected)


def test_probabilities_are_calibrated(spark, learnable_dir, predictions):
    ordered = predictions.sort_values(KEY_COLUMNS, na_position="first")
    ordered = ordered.sort_values(PROBABILITY_COLUMN, ascending=False, kind="stable")
    deciles = ordered.groupby(np.arange(len(ordered)) * 10 // len(ordered) + 1)
    positives = deciles.label.sum()
    probability = deciles[PROBABILITY_COLUMN].mean()
    rate = deciles.label.mean()
    recall = positives.cumsum() / positives.sum()
    expected = zip(
        positives.index,
        deciles.size(),
        positives,
        probability,
        rate,
        recall,
        strict=True,
    )
    assert_same_rows(insights.risk_calibration(spark, learnable_dir), expected)
    assert recall[3] >= 0.85 and (rate - probability).abs().mean() <= 0.05


def test_cross_validation_uses_only_train_users(spark, learnable_dir, examples):
    result = run(insights.forest_cross_validation, spark, learnable_dir)
    train = examples[examples.split == "train"]
    expected = [
        (
            depth,
            fold,
            len(train) - len(validation),
            len(validation),
            (validation.label == 0).mean(),
        )
        for fold, validation in train.groupby(train.bucket // 20)
        for depth in (5, 10)
    ]
    assert_same_rows(result.iloc[:, :5].itertuples(index=False), expected)
    assert (result.accuracy >= result.majority_accuracy + 0.05).all()
    means = result.groupby("max_depth").accuracy.mean()
    assert np.allclose(result.mean_accuracy, means[result.max_depth])
    assert (result.is_best == (result.max_depth == means.idxmax())).all()


def test_all_features_beat_screen_time_alone(spark, learnable_dir, predictions):
    result = run(insights.content_vs_time_models, spark, learnable_dir).set_index(
        "feature_set"
    )
    assert set(result.index) == {"time", "content", "all"}
    assert (result.test_rows == len(predictions)).all()
    assert (result.auc >= 0.85).all() and (result.accuracy >= 0.80).all()
    assert result.auc["all"] > result.auc["time"]
    expected_auc = compute_pairwise_auc(
        predictions.label, predictions[PROBABILITY_COLUMN]
    )
    assert result.auc["all"] == pytest.approx(expected_auc)


def test_reels_time_has_highest_permutation_importance(
    spark, learnable_dir, predictions
):
    result = run(insights.risk_forest_importance, spark, learnable_dir).set_index(
        "feature"
    )
    assert tuple(result.index) == sql.TEN_FEATURES
    assert result.importance.sum() == pytest.approx(1)
    assert (result.test_rows == len(predictions)).all()
    assert np.allclose(result.accuracy, predictions.correct.mean())
    accuracy_drop = result.accuracy_drop
    assert accuracy_drop.idxmax() == "avg_reels_time" and accuracy_drop.max() >= 0.03
    assert abs(accuracy_drop["gender_encoded"]) <= 0.02


def test_contributions_explain_each_high_risk_prediction(
    spark, learnable_dir, predictions
):
    result = run(insights.user_risk_explanations, spark, learnable_dir)
    users = result.groupby(KEY_COLUMNS, dropna=False)
    assert (users.position.apply(sorted).map(tuple) == (1, 2, 3, 4, 5)).all()
    probability_delta = (
        users[PROBABILITY_COLUMN].first() - users.baseline_probability.first()
    )
    assert np.allclose(users.contribution.sum(), probability_delta)

    top_contributions = result[result.position == 1]
    assert top_contributions.behaviour.mode()[0] == "avg_reels_time"
    assert_same_column_values(
        top_contributions[top_contributions.user_id.isin(predictions.user_id)],
        predictions[predictions.addiction_risk_label == "High"],
        [*KEY_COLUMNS, PROBABILITY_COLUMN],
    )


def test_past_usage_predicts_next_period_risk(spark, learnable_dir, held_out):
    result = run(insights.next_period_risk_forecast, spark, learnable_dir)
    next_labels_sql = f"""SELECT user_id, max({sql.IS_HIGH}::INTEGER) AS next_label
        FROM {sql.segmented(sql.summarized("usage_arrivals"))} GROUP BY user_id"""
    expected = held_out.merge(
        to_pandas(run_sql(next_labels_sql, learnable_dir)), on="user_id"
    )
    assert_same_column_values(result, expected, [*KEY_COLUMNS, "next_label"])
    assert_predictions_match_threshold(result)
    assert compute_pairwise_auc(result.next_label, result[PROBABILITY_COLUMN]) >= 0.85


@pytest.mark.parametrize("data_dir", ["supplied", "awkward"], indirect=True)
def test_odds_ratios_match_newtons_method(spark, data_dir):
    df = get_expected_examples(data_dir, multiclass=True)
    features = df[list(sql.SEVEN_FEATURES)].astype(float)
    x = np.column_stack(
        [np.ones(len(df)), (features - features.mean()) / features.std()]
    )
    y = (df.label == 2).to_numpy()
    penalty = np.diag([0] + [0.01] * 7)
    weights = np.zeros(8)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + penalty @ weights)

    result = run(insights.logistic_risk_drivers, spark, data_dir)
    assert tuple(result.term) == ("intercept", *sql.SEVEN_FEATURES)
    assert (result.row_count == len(df)).all()
    np.testing.assert_allclose(result.odds_ratio, np.exp(weights), rtol=1e-6)


@pytest.mark.parametrize("data_dir", ["supplied", "awkward"], indirect=True)
def test_clusters_are_compact_around_centroids(spark, data_dir, supplied_dir):
    result = run(insights.behaviour_clusters, spark, data_dir)
    valid_summaries_sql = f"FROM {sql.TIERED} WHERE {sql.all_finite(sql.BEHAVIOURS)}"
    summaries = to_pandas(run_sql(valid_summaries_sql, data_dir))
    assert_same_column_values(result, summaries, [*KEY_COLUMNS, "addiction_risk_level"])

    df = result.merge(summaries, on=[*KEY_COLUMNS, "addiction_risk_level"])
    features = df[list(sql.BEHAVIOURS)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(df.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.avg_daily_minutes.is_monotonic_increasing
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        df.squared_distance, distances[np.arange(len(df)), df.cluster_id]
    )
    assert (distances.argmin(axis=1) == df.cluster_id).mean() >= 0.98
    high_risk_rate = (
        (df.addiction_risk_level == "High").groupby(df.cluster_id).transform("mean")
    )
    assert np.allclose(df.cluster_high_rate, high_risk_rate)
    if data_dir == supplied_dir:
        assert df.squared_distance.mean() <= 2.5


EMPTY_INPUT_ROW_COUNTS = {
    training.tier_forest_training: 0,
    training.balanced_risk_forest: 0,
    training.gold_feature_importance: 7,
    training.risk_model_publishing: 2,
    training.prediction_dashboard: 1,
    training.pinned_version_scoring: 0,
    training.gated_model_promotion: 3,
    training.predicted_dashboard_cube: 0,
    training.run_model_lineage: 4,
    training.early_detection_replay: 0,
    training.prod_model_monitoring: 0,
    training.underage_account_erasure: 6,
    insights.tier_forest_confusion: 0,
    insights.reels_cap_impact: 5,
    insights.segment_stability: 0,
    insights.risk_calibration: 0,
    insights.forest_cross_validation: 8,
    insights.content_vs_time_models: 3,
    insights.risk_forest_importance: 10,
    insights.user_risk_explanations: 0,
    insights.logistic_risk_drivers: 8,
    insights.behaviour_clusters: 0,
    insights.next_period_risk_forecast: 0,
}


@pytest.mark.parametrize(
    "query", EMPTY_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_empty_input_yields_null_metrics_and_zero_importance(spark, empty_dir, query):
    result = run(query, spark, empty_dir)
    assert len(result) == EMPTY_INPUT_ROW_COUNTS[query]
    assert result.filter(regex="accuracy|auc|odds_ratio").isna().all(axis=None)
    assert (result.filter(["importance"]) == 0).all(axis=None)
