"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scrollgauge.llm import near_duplicates, queries
from scrollgauge.llm.components import connected_components
from scrollgauge.llm.frames import stored_steps
from scrollgauge.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from scrollgauge.llm.prefixes import Similarity, choose_prefixes
from scrollgauge.llm.verification import (
    build_cross_label_tiles,
    build_spanning_tiles,
    verified_links,
)
from scrollgauge.sources.literals import create_df
from tests.llm.made_up import (
    make_documents,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_groups(rows, similarity):
    sets = [shingles(text, similarity.words) for _, text, *_ in rows]
    groups = [{n} for n in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (row[0], len(tokens), min({rows[n][0] for n in group} - {None}, default=None))
        for row, tokens, group in zip(rows, sets, groups)
    ]


def assert_groups_match_brute_force(docs, similarity, **options):
    expected = brute_force_groups(docs.collect(), similarity)
    assert_same_rows(near_duplicate_groups(docs, similarity, **options), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_groups_match_brute_force(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        Similarity(),
    )


def test_handles_threshold_boundary_letter_case_and_short_texts(spark):
    words = [f"w{n}" for n in range(300)]
    texts = [
        " ".join(words[a:b]) for a, b in [(0, 102), (0, 92), (150, 252), (150, 241)]
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two",
        "two words more",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    result = near_duplicate_groups(
        make_documents(spark, texts), Similarity(3, 90)
    ).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        *range(6, 13),
    ]


def test_splitting_large_groups_into_blocks_preserves_near_threshold_matches(
    spark, as_if_large
):
    base, other = prose(150, 0), prose(150, 1)
    texts = [make_near_duplicate(base, 1 + n % 5, n) for n in range(150)]
    texts += [make_near_duplicate(text, 1, -n) for n, text in enumerate(texts[::3])]
    texts += [f"{other} {prose(n, n)}" for n in range(40)] + [base] * 50
    assert_groups_match_brute_force(
        make_documents(spark, texts), Similarity(3, 90), block_tokens=4000
    )


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_handles_short_texts_with_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    words = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 30))) for _ in range(300)
    ]
    texts += [make_near_duplicate(text, 1, n) for n, text in enumerate(texts[:100])]
    docs = make_documents(spark, texts)
    assert_groups_match_brute_force(docs, Similarity(1, percent), block_tokens=9000)


def test_join_returns_all_similar_pairs_of_equivalence_classes(spark):
    texts = [make_near_duplicate(prose(100, n % 7 // 5), n % 4, n) for n in range(90)]
    texts += [
        *(make_near_duplicate(prose(100, 2 + n // 2), 1, n) for n in range(20)),
        None,
        "",
    ]
    sets = [shingles(text, 3) for text in texts]
    classes = [sets.index(tokens) if tokens else n for n, tokens in enumerate(sets)]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(classes)), 2)
        if 0 < 85 * len(sets[a] | sets[b]) <= 100 * len(sets[a] & sets[b])
    ]
    joined = jaccard_join(
        make_documents(spark, texts), Similarity(3, 85), block_tokens=5000
    )
    assert_same_rows(joined.classes, enumerate(classes))
    assert_same_rows(joined.pairs, pairs)


def test_extends_prefix_only_when_cost_decreases(spark):
    posting_lists = {
        "dodges one crowded list": [(0, 5000), (1, 2), (2, 2), (3, 2)],
        "would only add crowded lists": [(0, 2), (11, 5000), (12, 5000), (13, 5000)],
        "has too few lists for a partner": [(3, 2), (4, 5000)],
        "must read its crowded lists": [(position, 100) for position in range(14)],
    }
    rows = [
        (node, 100, 10, 14, *entry)
        for node, entries in posting_lists.items()
        for entry in entries
    ]
    schema = (
        "node string, size long, slack long, longest int, position int, length long"
    )
    assert_same_rows(
        choose_prefixes(create_df(spark, rows, schema)),
        [
            ("dodges one crowded list", 4, 3, False),
            ("would only add crowded lists", 1, 1, False),
            ("must read its crowded lists", 4, 4, True),
        ],
    )


def test_tiling_connected_group_scales_linearly(spark):
    members = spark.range(5000).selectExpr(
        "0L AS hub", "id AS node", "244L AS size", "0L AS label"
    )
    with stored_steps(spark) as store:
        sizes = build_spanning_tiles(members, 25_000, store).groupBy("tile").count()
        total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
        assert total < 2.1 * 5000 and largest < 150
        assert build_cross_label_tiles(
            members.withColumn("home", lit(0)), 25_000, store
        ).isEmpty()


def test_verifying_near_duplicates_around_threshold_scales_linearly(spark, monkeypatch):
    def make_variant(seed):
        words = prose(200, 0).split()
        for position in random.Random(seed).sample(range(200), seed % 8):
            words[position] = f"only{seed}"
        return " ".join(words)

    def verified_links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return verified_links(tiles, *args)

    tile_row_counts = []
    monkeypatch.setattr(near_duplicates, "verified_links", verified_links_spy)
    docs = make_documents(spark, map(make_variant, range(1000)))
    assert_groups_match_brute_force(docs, Similarity(3, 90), block_tokens=5000)
    assert sum(tile_row_counts) < 3 * 1000


def test_connected_components_of_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with stored_steps(spark) as store:
        roots = connected_components(
            create_df(spark, edges, "node long, root long"), store
        )
        assert_same_rows(roots, [(n, min(c)) for c in chains for n in c if n != min(c)])


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    duplicate_of_51 = (None, prose(80, 51), "en", None)
    assert_same_rows(
        deduplicated.select("doc_id", "text", "lang", "source"),
        set(rows) - {duplicate_of_51},
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_supplied_documents(spark, supplied_dir):
    docs = pq.read_table(f"{supplied_dir}/documents.parquet").to_pydict()
    expected = brute_force_groups(
        list(zip(docs["doc_id"], docs["text"])), Similarity(3, 90)
    )
    assert_same_rows(queries.jaccard_components(spark, supplied_dir), expected)
