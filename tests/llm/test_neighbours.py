"""Tests for nearest-neighbour search against brute-force pairwise scoring."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from scrollgauge.llm import queries
from scrollgauge.llm.neighbours import (
    SearchSettings,
    nearest_neighbours,
    compute_recall,
)
from scrollgauge.llm.stable_hashing import CELL_MASK, HashTables, augment_queries
from scrollgauge.sources.literals import create_df
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, k=20):
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [int(n) for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        rows += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(top_k, 1)
        ]
    return rows


def search(spark, vectors, **options):
    df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).repartition(3)
    return nearest_neighbours(df, df.filter("vec_id % 20 = 0"), **options)


def assert_high_recall(result, vectors):
    rows = result.collect()
    expected = brute_force_neighbours(vectors)
    assert sorted((row.query_id, row.rank) for row in rows) == [
        row[:2] for row in expected
    ]
    assert all(
        r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) for r in rows
    )
    hits = {(row.query_id, row.vec_id) for row in rows} & {
        (row[0], row[2]) for row in expected
    }
    assert len(hits) >= 0.9 * len(expected)


def test_probe_order_matches_lowest_cost_perturbations():
    tables = replace(
        HashTables.draw(1, 4, 1.0, 1.0, seed=0), hashes=5, probes=30, routing=5
    )
    query = np.random.default_rng(1).normal(size=(1, 4))
    projections = (
        tables.directions[0, :5] @ augment_queries(query)[0] + tables.shifts[0, :5]
    )
    deltas = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.where(deltas < 0, projections % 1, 1 - projections % 1) ** 2 * (deltas != 0)
    ).sum(axis=1)
    slots = np.floor(projections).astype(int) + deltas[costs.argsort()[:30]]
    expected = slots @ tables.codes[0, :5] + tables.codes[0, -1]
    assert tables.probe_order(query)[0, 0].tolist() == expected.tolist()


def test_tuned_tables_probe_small_fraction_of_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(rng.normal(size=(100, 32)).repeat(30, axis=0), 0.2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids, _, neighbour_ids, _ = map(list, zip(*brute_force_neighbours(vectors)))
    tables = HashTables.draw(8, 32, 1.0, 0.8, 0).tuned(
        vectors[query_ids], vectors[neighbour_ids], 0.95, 64
    )
    buckets = tables.buckets(vectors)
    cluster_probes = tables.probe_order(vectors[1::30])
    probed = np.array([np.isin(buckets, x).any(axis=1) for x in cluster_probes])
    same_cluster = np.eye(100, dtype=bool).repeat(30, axis=1)
    assert probed[same_cluster].mean() > 0.85 and probed.mean() < 0.05


def test_vector_has_one_cell_per_family_and_one_bucket_per_table():
    tables = replace(
        HashTables.draw(8, 6, 9.0, 0.3, seed=0), hashes=8, routing=4, families=3
    )
    buckets = tables.buckets(np.random.default_rng(0).normal(size=(200, 6)))
    cells = buckets & CELL_MASK
    assert (cells == cells[:, np.arange(8) % 3]).all() and len(
        np.unique(cells[:, 0])
    ) > 20
    assert all(len(set(row)) == 8 and len(set(row & CELL_MASK)) == 3 for row in buckets)


def test_duplicate_candidates_across_tables_do_not_displace_neighbours(spark):
    vectors = np.random.default_rng(0).integers(-9, 10, (200, 4)).astype(float)
    settings = SearchSettings(families=1, recall=1.0)
    assert_same_rows(
        search(spark, vectors, settings=settings), brute_force_neighbours(vectors)
    )


@pytest.mark.parametrize("families", [0, 9])
def test_rejects_invalid_family_count(families):
    with pytest.raises(ValueError):
        SearchSettings(tables=8, families=families)


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_on_skewed_data_with_one_dense_cluster(
    spark, as_if_large, spread_of_lengths
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(1000, 24))
    settings = SearchSettings(sample_queries=60, block_rows=200, block_queries=30)
    assert_high_recall(search(spark, vectors, settings=settings), vectors)


def test_exact_search_breaks_ties_by_id_across_blocks(spark):
    vectors = np.random.default_rng(0).integers(1, 3, (400, 3)).astype(float)
    settings = SearchSettings(block_rows=30, block_queries=7)
    exact = search(spark, vectors, settings=settings, exact=True)
    assert_same_rows(exact, brute_force_neighbours(vectors))
    assert compute_recall(exact.filter("rank <= 15"), exact) == 0.75


def test_merges_query_candidates_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    vectors = np.random.default_rng(0).integers(1, 9, (100, 3)).astype(float)
    exact = search(spark, vectors, settings=SearchSettings(block_rows=15), exact=True)
    assert_same_rows(exact, brute_force_neighbours(vectors))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    rows += [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 9.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*rows, (None, [5.0, 5.0])], VECTOR_SCHEMA)
    )
    result = nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    assert_same_rows(result, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -5.0)])


@pytest.mark.parametrize("rows", [0, 1])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, np.ones((rows, 2))).collect() == []


def test_recall_on_supplied_embeddings(spark, supplied_dir):
    table = pq.read_table(f"{supplied_dir}/embeddings.parquet").sort_by("vec_id")
    result = queries.embedding_neighbours(spark, supplied_dir)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_high_recall(result, np.array(table["embedding"].to_pylist()))
