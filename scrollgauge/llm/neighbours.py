"""Nearest neighbour search by inner product, using multiprobe LSH with exact reranking.

Every row is indexed in each hash table. Buckets are partitioned across tasks by cell, and tables in
the same family share cells. Each row is therefore shuffled once per family, and each query once per
cell that it probes. Skewed cells are split into blocks of rows and queries. The tables are tuned on
the true neighbours of a bounded query sample, so recall holds regardless of the size and
distribution of the data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from scrollgauge.figures import log_metrics
from scrollgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)
from scrollgauge.llm.batches import lengths_of, list_array
from scrollgauge.llm.frames import (
    Store,
    bounded_sample,
    stored_steps,
    with_arrow_columns,
)
from scrollgauge.llm.stable_hashing import (
    CELL_BITS,
    CELL_MASK,
    HashTables,
    augment_queries,
    augment_rows,
)
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

RESULT_SCHEMA = "id long, ids array<long>, scores array<double>"

# Hash slot width, as a multiple of the 75th percentile of neighbour distances.
SLOT_WIDTH = 2.5

# Number of queries whose probes or scores are held in memory at once.
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchSettings:
    """Index size and tuning targets."""

    tables: int = 8
    # Each family of tables costs one shuffled copy of the rows. More families scan fewer rows.
    families: int = 2
    max_probes: int = 256
    # Target fraction of true neighbours to find, measured on at most ``sample_queries`` queries.
    recall: float = 0.96
    sample_queries: int = 256
    # Rows and queries that a task compares at a time. These only affect partitioning.
    block_rows: int = 16_384
    block_queries: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.families <= self.tables:
            raise ValueError("families must be from 1 to the number of tables")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
    exact: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` rows found per query: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the inner product in double precision, and ties go to the smaller id. Rows with the
    same id as the query are excluded. A query whose buckets hold fewer than ``k`` rows falls back to
    a full scan; ``exact`` forces a full scan for every query.

    Rows and queries are skipped if the id or vector is null, or the vector is zero or has a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and queries
    with the same id share one result list. Other columns are ignored; empty input returns no rows.
    """
    spark = rows.sparkSession
    with stored_steps(spark) as store:
        queries = store(
            _filter_valid_vectors(queries, id_column, vector_column).distinct()
        )
        rows = store(
            _limit_duplicate_vectors(
                _filter_valid_vectors(rows, id_column, vector_column), k
            )
        )
        if rows.isEmpty() or queries.isEmpty():
            results = create_df(spark, [], RESULT_SCHEMA)
        else:
            results = materialize(
                _find_neighbours(rows, queries, k, settings, exact, store)
            )
    ranked = results.select("id", posexplode(arrays_zip("ids", "scores")))
    return ranked.select(
        col("id").alias("query_id"),
        (col("pos") + 1).alias("rank"),
        col("col.ids").alias(id_column),
        col("col.scores").alias("score"),
    )


def compute_recall(
    results: DataFrame, ground_truth: DataFrame, id_column: str = "vec_id"
) -> float:
    """Return recall against the ground truth from an ``exact`` search, or 1 if that is empty."""
    hits = ground_truth.join(results, ["query_id", id_column], "left_semi").count()
    return hits / total if (total := ground_truth.count()) else 1.0


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    return df.filter(col("id").isNotNull() & is_finite & is_nonzero)


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Deduplicate rows and keep each vector's k + 1 smallest ids; no others can be in a top ``k``.

    Vectors are compared by two 64-bit hashes, so the vectors themselves are shuffled only once.
    """
    digest = struct(*(xxhash64(lit(salt), "vector") for salt in range(2)))
    rows = rows.withColumn("digest", digest)
    key_columns = ["id", "digest"]
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    retained_keys = (
        rows.select(key_columns)
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= k + 1)
    )
    return (
        rows.dropDuplicates(key_columns)
        .join(retained_keys, key_columns, "left_semi")
        .drop("digest")
    )


def _find_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
    exact: bool,
    store: Store,
) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_length = F.max(size("vector"))
    row_count, radius, dimensions = rows.agg(
        count("*"), sqrt(F.max(squared_norm)), max_length
    ).first()
    dimensions = max(dimensions, queries.agg(max_length).first()[0])
    flat_index = HashTables.draw(1, dimensions, radius, 1.0, settings.seed)
    search = partial(_search_buckets, rows, k=k, settings=settings, store=store)
    if exact:
        return search(queries, flat_index)

    sample = store(bounded_sample(queries, settings.sample_queries))
    pairs = _brute_force_search(rows, sample.toArrow(), flat_index, k).join(
        sample.toDF("id", "query"), "id"
    )
    pairs = broadcast(pairs.select("query", explode("ids").alias("id")))
    ground_truth = (
        rows.join(pairs, "id")
        .groupBy("query", "id")
        .agg(F.max("vector").alias("vector"))
    )
    routing = max(math.ceil(math.log2(row_count / settings.block_rows)), 0)
    tables = _tune_hash_tables(flat_index, ground_truth.toArrow(), routing, settings)
    log_metrics(
        "neighbour index",
        hashes=tables.hashes,
        probes=tables.probes,
        recall=tables.recall,
    )

    complete_results = store(search(queries, tables).filter(size("ids") == k))
    fallback_queries = store(queries.join(complete_results, "id", "left_anti"))
    return (
        complete_results
        if fallback_queries.isEmpty()
        else complete_results.union(search(fallback_queries, flat_index))
    )


def _tune_hash_tables(
    untuned: HashTables, ground_truth: pa.Table, routing: int, settings: SearchSettings
) -> HashTables:
    """Tune hash tables for the target recall on the (query, neighbour) pairs in ``ground_truth``."""
    if not len(ground_truth):
        return untuned
    dimensions = untuned.dimensions
    radius = untuned.radius
    queries, neighbours = (
        _to_matrix(ground_truth[name], dimensions) for name in ("query", "vector")
    )
    distances = np.linalg.norm(
        augment_queries(queries) - augment_rows(neighbours, radius), axis=1
    )
    width = max(
        SLOT_WIDTH * np.quantile(distances, 0.75), np.quantile(distances, 0.99), 0.01
    )
    tables = HashTables.draw(settings.tables, dimensions, radius, width, settings.seed)
    tables = replace(tables, routing=routing, families=settings.families)
    return tables.tuned(queries, neighbours, settings.recall, settings.max_probes)


def _brute_force_search(
    rows: DataFrame, sample: pa.Table, flat_index: HashTables, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded query sample by sending it to every row partition."""
    probe_batches = list(_plan_probes(sample.combine_chunks().to_batches(), flat_index))

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = pa.table(
                batch.append_column(
                    "buckets", *_assign_buckets(flat_index, batch["vector"])
                )
            )
            yield from (
                _rank_tile(entries, pa.table(probes), flat_index, k)
                for probes in probe_batches
            )

    return _merge_results(rows.mapInArrow(rank_batches, RESULT_SCHEMA), k)


def _search_buckets(
    rows: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    settings: SearchSettings,
    store: Store,
) -> DataFrame:
    """Return the top-k ``ids`` and ``scores`` for each query across all buckets that it probes."""
    bucketed = with_arrow_columns(
        rows, partial(_assign_buckets, tables), [col("vector")], "buckets array<long>"
    )
    by_family = transform(
        lit(list(range(tables.families))),
        lambda family: F.filter(
            "buckets", lambda _, table: table % tables.families == family
        ),
    )
    entries = store(bucketed).select(
        "id", "vector", explode(by_family).alias("buckets")
    )
    entries = entries.withColumn("cell", col("buckets")[0].bitwiseAND(CELL_MASK))
    probe_schema = f"{queries.schema.toDDL()}, cell long, buckets array<int>"
    probes = store(
        queries.mapInArrow(partial(_plan_probes, tables=tables), probe_schema)
    )

    def count_blocks(df: DataFrame, block_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / block_size).alias(name))

    cells = count_blocks(entries, settings.block_rows, "row_block")
    cells = store(
        cells.join(count_blocks(probes, settings.block_queries, "query_block"), "cell")
    )

    def group_by_tile(df: DataFrame, salt_column: str, replica_column: str):
        salted = df.join(cells, "cell").withColumn(
            salt_column, pmod(xxhash64("id", "vector"), salt_column)
        )
        replicated = salted.withColumn(
            replica_column, explode(sequence(lit(0), col(replica_column) - 1))
        )
        tile = xxhash64("cell", "row_block", "query_block").alias("tile")
        return replicated.select(tile, *df.drop("cell").columns).groupBy("tile")

    def rank_tile(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return pa.table(_rank_tile(entries, probes, tables, k))

    tiles = group_by_tile(entries, "row_block", "query_block").cogroup(
        group_by_tile(probes, "query_block", "row_block")
    )
    return _merge_results(tiles.applyInArrow(rank_tile, RESULT_SCHEMA), k)


def _merge_results(results: DataFrame, k: int) -> DataFrame:
    by_query = results.repartition("id").sortWithinPartitions("id")
    return by_query.mapInArrow(partial(_merge_top_k_batches, k=k), RESULT_SCHEMA)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < lengths_of(vectors)[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _assign_buckets(tables: HashTables, vectors: pa.Array) -> list[pa.Array]:
    buckets = tables.buckets(_to_matrix(vectors, tables.dimensions))
    return [list_array(buckets.ravel(), np.arange(len(vectors) + 1) * buckets.shape[1])]


def _plan_probes(
    batches: Iterable[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing buckets in probe order with cell bits removed."""
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            queries = batch.slice(start, QUERY_BATCH_SIZE)
            buckets = tables.probe_order(
                _to_matrix(queries["vector"], tables.dimensions)
            )
            buckets = buckets.reshape(len(queries), -1)
            cell_order = np.argsort(buckets & CELL_MASK, axis=1, kind="stable")
            query_idx = np.arange(len(queries)).repeat(buckets.shape[1])
            buckets = np.take_along_axis(buckets, cell_order, axis=1).ravel()
            cells = buckets & CELL_MASK
            runs = run_offsets(cells * QUERY_BATCH_SIZE + query_idx)
            run_starts = runs[:-1]
            probes = queries.take(query_idx[run_starts]).append_column(
                "cell", pa.array(cells[run_starts])
            )
            local_buckets = (buckets >> CELL_BITS).astype(np.int32)
            yield probes.append_column("buckets", list_array(local_buckets, runs))


def _rank_tile(
    entries: pa.Table, probes: pa.Table, tables: HashTables, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` rows for each query in a tile, among the buckets that it probes."""
    row_ids = entries["id"].to_numpy()
    query_ids = probes["id"].to_numpy()
    rows, queries = (
        _to_matrix(side["vector"], tables.dimensions) for side in (entries, probes)
    )
    # Rounding in a matrix product varies with its shape, so use it only to select candidates.
    tolerances = 1e-12 * tables.radius * np.linalg.norm(queries, axis=1)
    top_scores = np.full((len(queries), k), np.finfo(float).min)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    probe_index = _Probes(probes["buckets"])
    for buckets in (
        pc.list_flatten(entries["buckets"]).to_numpy().reshape(len(rows) or 1, -1).T
    ):
        # A row can match in every table, so carry over only the k-th best score as a threshold.
        top_scores[:] = top_scores[:, :1]
        for bucket_rows, bucket_queries in probe_index.meetings(buckets >> CELL_BITS):
            scores = queries[bucket_queries] @ rows[bucket_rows].T
            scores[query_ids[bucket_queries, None] == row_ids[bucket_rows]] = -np.inf
            top_scores[bucket_queries] = np.partition(
                np.hstack([top_scores[bucket_queries], scores]), -k
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                scores
                >= (top_scores[bucket_queries, 0] - tolerances[bucket_queries])[:, None]
            )
            candidates.append(
                (
                    bucket_queries[query_idx],
                    bucket_rows[row_idx],
                    scores[query_idx, row_idx],
                )
            )

    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = scores >= (top_scores[:, 0] - tolerances)[query_idx]
    query_idx, row_idx = query_idx[meets_threshold], row_idx[meets_threshold]
    scores = sum(
        queries[query_idx, axis] * rows[row_idx, axis]
        for axis in range(tables.dimensions)
    )
    return _select_top_k(query_ids[query_idx], row_ids[row_idx], scores, k)


class _Probes:
    """The buckets probed by a tile's queries, sorted once and reused for every hash table."""

    def __init__(self, probed_buckets: pa.ChunkedArray):
        buckets = pc.list_flatten(probed_buckets).to_numpy().astype(np.int64)
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.query = offsets_to_row_indices(
            sizes_to_offsets(lengths_of(probed_buckets))
        )[order]

    def meetings(
        self, row_buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and batches of query indices for each probed bucket of one table."""
        order = np.argsort(row_buckets)
        runs = run_offsets(row_buckets[order])
        unique_buckets = row_buckets[order[runs[:-1]]]
        lows, highs = (
            self.buckets.searchsorted(unique_buckets, side).tolist()
            for side in ("left", "right")
        )
        for (row_start, row_stop), low, high in zip(
            pairwise(runs.tolist()), lows, highs
        ):
            for start in range(low, high, QUERY_BATCH_SIZE):
                yield order[row_start:row_stop], self.query[
                    start : min(start + QUERY_BATCH_SIZE, high)
                ]


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct candidates in rank order."""
    order = np.lexsort((ids, -scores, query_ids))
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any(
        [np.diff(key[order]) != 0 for key in (query_ids, ids, scores)], axis=0
    )
    order = order[is_new]
    runs = run_offsets(query_ids[order])
    sizes = np.minimum(np.diff(runs), k)
    top_idx = order[ranges(runs[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    return pa.record_batch(
        {
            "id": query_ids[order[runs[:-1]]],
            "ids": list_array(ids[top_idx], offsets),
            "scores": list_array(scores[top_idx], offsets),
        }
    )


def _merge_top_k_batches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results that are sorted by query. A query may span batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        parts = [*pending, batch]
        query_ids = np.concatenate(
            [x["id"].to_numpy().repeat(lengths_of(x["ids"])) for x in parts]
        )
        ids, scores = (
            np.concatenate([part[name].flatten().to_numpy() for part in parts])
            for name in ("ids", "scores")
        )
        merged = _select_top_k(query_ids, ids, scores, k)
        yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending
