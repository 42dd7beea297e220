"""Tests for the quality classifier: risk gradient, class prior and accuracy on unseen text."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from scrollgauge.llm import queries
from scrollgauge.llm.positive_unlabelled import (
    fit_positive_unlabelled,
    risk_gradient,
    sigmoid,
)
from scrollgauge.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.llm.made_up import (
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import compute_pairwise_auc


def make_corpus(seeds):
    """Generate one document row per seed, using junk text for seeds divisible by four."""
    return [
        (n, (junk if n % 4 == 0 else prose)(20 + n % 150, n), "en", "a") for n in seeds
    ]


def make_positive_ids(spark):
    return spark.range(1, 600, 4).toDF("doc_id")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents(spark, make_corpus(range(600))), make_positive_ids(spark)
    )


def make_two_clusters(rng, positives, negatives):
    points = rng.normal(size=(positives + negatives, 3))
    points[positives:, 0] += 5
    points[:, 2] = 1
    return points


@pytest.mark.parametrize(("prior", "overfits"), [(0.3, False), (0.95, True)])
def test_risk_gradient_matches_finite_differences(prior, overfits):
    rng = np.random.default_rng(0)
    positives = make_two_clusters(rng, 50, 0)
    unlabelled = make_two_clusters(rng, 50, 50)
    weights = np.array([-1.0, 0.1, 2.0])

    def objective(w):
        mean_positive_score = sigmoid(positives @ w).mean()
        negative_risk = sigmoid(unlabelled @ w).mean() - prior * mean_positive_score
        assert (negative_risk < 0) == overfits
        return (
            -negative_risk
            if overfits
            else prior * (1 - mean_positive_score) + negative_risk
        )

    expected = [
        (objective(weights + d) - objective(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(3)
    ]
    gradient = risk_gradient(weights, positives, unlabelled, prior, np.zeros(3))
    assert gradient == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    n_positive = int(2000 * prior)
    positives = make_two_clusters(rng, 300, 0)
    unlabelled = make_two_clusters(rng, n_positive, 2000 - n_positive)
    weights, estimate = fit_positive_unlabelled(
        positives, unlabelled, np.array([1e-3, 1e-3, 0])
    )
    assert estimate == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ weights > 0) == (np.arange(2000) < n_positive)) > 0.97


def test_filter_drops_only_junk_from_unseen_text_and_preserves_schema(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, make_corpus(range(1000, 1200)))
    )
    filtered = filter_by_quality_score(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered.collect()} == {
        n for n in range(1000, 1200) if n % 4
    }
    assert model.prior == pytest.approx(0.75, abs=0.02)


def test_detects_junk_after_clean_prefix(spark, model):
    text = f"{prose(2000, 1)} {junk(18_000, 1)}"
    assert filter_by_quality_score(make_documents(spark, [text]), model).isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = score_quality(docs, fit_quality_model(docs, docs)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(row.score == 0 for row in rows if not (row.text or "").strip())
    assert len({row.score for row in rows if row.doc_id == 50}) == 1


def test_sampled_fit_is_independent_of_partitioning_and_row_order(spark):
    rows = make_corpus(range(600))
    positive_ids = make_positive_ids(spark)
    first = fit_quality_model(
        make_documents(spark, rows, partitions=1), positive_ids, sample_rows=50
    )
    second = fit_quality_model(
        make_documents(spark, rows[::-1], partitions=5), positive_ids, sample_rows=50
    )
    assert first.weights.tolist() == second.weights.tolist()


def test_handles_empty_input(spark, model):
    empty = make_documents(spark, [])
    assert score_quality(empty, model).collect() == []
    untrained = fit_quality_model(empty, empty)
    assert (
        score_quality(make_documents(spark, ["some text"]), untrained).first().score
        == 0.5
    )


def test_held_out_accuracy_on_supplied_documents(spark, supplied_dir):
    labels = spark.read.parquet(f"{supplied_dir}/labels.parquet")
    scored = queries.document_quality(spark, supplied_dir).where(col("held_out"))
    held_out = scored.join(labels, "doc_id").toPandas()
    assert compute_pairwise_auc(held_out.quality, held_out.score) > 0.97
    assert (held_out.quality == held_out.predicted).mean() > 0.95
