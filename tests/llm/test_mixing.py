"""Tests for source mixing: per-source targets and pivotal sampling guarantees."""

from collections import defaultdict

import numpy as np
import pytest

from scrollgauge.llm import queries
from scrollgauge.llm.mixing import (
    cyclic_weights,
    pivotal_sample,
    plan_mix,
    with_targets,
)
from scrollgauge.sources.literals import create_df
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_skewed_rows():
    sources = ["hot", "hot", "hot", "Z", "é", "b", None]
    return [(n, "w " * (1 + n * 7 % 40), "en", sources[n % 7]) for n in range(1500)]


def assert_targets_are_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        assert (
            row.size == len((row.text or "").encode().split()) and 0 <= row.copies <= 3
        )
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        target, size = source_rows[0].target, sum(row.size for row in source_rows)
        assert {row.source_size for row in source_rows} == {size}
        assert all(
            abs(row.copies - target / size) < 1 for row in source_rows if row.size
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(r.size * source_rows.count(r) for r in source_rows) / 2 + 1e-6
        )
    total_target = sum(source_rows[0].target for source_rows in by_source.values())
    assert total_target == pytest.approx(sum(row.size for row in rows))


def test_pivotal_sample_preserves_total_and_is_unbiased():
    rng = np.random.default_rng(0)
    capacities = np.array([1, 5, 2, 40, 7, 3, 3])
    masses = capacities * np.array([0.5, 0.1, 0.9, 0.3, 0.0, 1.0, 0.6])
    draws = rng.integers(2**64, size=(4000, 7), dtype=np.uint64)
    samples = np.array([pivotal_sample(masses, capacities, row) for row in draws])
    assert samples.sum(axis=1) == pytest.approx(masses.sum())
    assert ((samples > 0) & (samples < capacities)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) / capacities == pytest.approx(
        masses / capacities, abs=0.03
    )


def test_weights_cycle_over_sources_in_code_point_order(spark):
    weights = cyclic_weights(make_documents(spark, make_skewed_rows()))
    assert_same_rows(
        weights, [("Z", 1.0), ("b", 2.0), ("hot", 3.0), ("é", 1.0), (None, 2.0)]
    )


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1.0, [0, 30, 420, 550]), (0.06, [0, 30, 20, 10]), (9, [0, 30, 420, 2550])],
)
def test_redistributes_shortfall_from_capped_sources(spark, share, targets):
    rows = [(0, 2.0), (10, 3.0), (140, 2.0), (850, 1.0)]
    sources = with_targets(
        create_df(spark, rows, "source_size long, weight double"), share, 3
    )
    assert [row.target for row in sorted(sources.collect())] == pytest.approx(targets)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    def collect_plan(rows, partitions, seed=0):
        docs = make_documents(spark, rows, partitions)
        return (
            plan_mix(docs, cyclic_weights(docs), seed=seed, fan_in=8)
            .annotated()
            .collect()
        )

    rows = collect_plan(make_skewed_rows(), 1)
    assert_targets_are_met(rows)
    assert_same_rows(collect_plan(make_skewed_rows()[::-1], 7), rows)
    assert set(collect_plan(make_skewed_rows(), 1, seed=1)) != set(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    plan = plan_mix(docs, cyclic_weights(docs))
    rows = plan.annotated().collect()
    mixed = plan.mixed()
    assert len(rows) == len(make_edge_case_rows())
    assert_targets_are_met(rows)
    assert mixed.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.text, "extra") for row in rows for _ in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "text", "copies"), expected)


def test_excludes_sources_without_a_weight(spark):
    docs = make_documents(
        spark, [(0, "a b", "en", "kept"), (1, "c d", "en", "unlisted")]
    )
    weights = create_df(spark, [("kept", 1)], "source string, weight int")
    assert [row.doc_id for row in plan_mix(docs, weights).mixed().collect()] == [0, 0]


def test_empty_input_returns_no_rows(spark):
    empty = make_documents(spark, [])
    assert plan_mix(empty, cyclic_weights(empty)).mixed().collect() == []


def test_query_meets_targets_on_supplied_documents(spark, supplied_dir):
    docs = spark.read.parquet(f"{supplied_dir}/documents.parquet")
    rows = queries.source_mix(spark, supplied_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_targets_are_met(rows)
