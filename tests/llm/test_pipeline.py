"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from scrollgauge.sources.scratch import materialize
from tests.llm.made_up import (
    make_documents,
    make_near_duplicate,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = prose(55, seed=1000)

CLEAN = {n: prose(120 + n, n) for n in range(150)}
JUNK = {n: junk(150, n) for n in range(200, 230)}
DUPLICATES = {
    300: CLEAN[0],
    301: CLEAN[0],
    302: make_near_duplicate(CLEAN[100], 2, seed=0),
}
SHARED_PASSAGE_DOCS = {
    n: f"{prose(90, n)} {n % 10}{PASSAGE}{n % 10} {prose(90, -n)}" for n in (400, 401)
}


def make_corpus(spark, texts):
    return make_documents(
        spark, [(n, text, "en", "abc"[n % 3]) for n, text in texts.items()]
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_corpus(spark, CLEAN | JUNK | DUPLICATES | SHARED_PASSAGE_DOCS)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.select(
        "doc_id", (~docs.doc_id.isin(*JUNK)).cast("int").alias("quality")
    )
    labels.filter("doc_id % 2 = 0").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def run_stage(stage, spark, texts, corpus_dir):
    return STAGES[stage](spark, make_corpus(spark, texts), corpus_dir).select(
        "doc_id", "text"
    )


def test_quality_classifier_drops_only_junk(spark, corpus_dir):
    assert_same_rows(
        run_stage("quality_classifier", spark, CLEAN | JUNK, corpus_dir), CLEAN.items()
    )


def test_jaccard_join_drops_only_duplicates(spark, corpus_dir):
    deduplicated = run_stage(
        "ngram_jaccard_join",
        spark,
        CLEAN | DUPLICATES | SHARED_PASSAGE_DOCS,
        corpus_dir,
    )
    assert_same_rows(deduplicated, (CLEAN | SHARED_PASSAGE_DOCS).items())


def test_suffix_array_dedup_removes_only_repeated_passage(spark, corpus_dir):
    expected = {
        n: text.replace(PASSAGE, "")
        for n, text in (CLEAN | SHARED_PASSAGE_DOCS).items()
    }
    assert_same_rows(
        run_stage("suffix_array_dedup", spark, CLEAN | SHARED_PASSAGE_DOCS, corpus_dir),
        expected.items(),
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus_dir, stage
):
    docs = make_documents(spark, make_edge_case_rows()).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    docs = materialize(with_conflicting_columns(docs))
    result = materialize(STAGES[stage](spark, docs, corpus_dir))
    assert_same_rows(result.select("key", "`a.b`").distinct(), [("extra", "extra")])
    assert stage == "bpe_encoding" or result.dtypes == docs.dtypes
    assert STAGES[stage](spark, materialize(docs.limit(0)), corpus_dir).collect() == []


def test_pipeline_produces_weighted_mix_of_cleaned_texts(spark, corpus_dir):
    cleaned = {
        n: text.replace(PASSAGE, "")
        for n, text in (CLEAN | SHARED_PASSAGE_DOCS).items()
    }
    word_counts = Counter()
    for row in corpus_pipeline.run(spark, corpus_dir).collect():
        text = cleaned[row.doc_id]
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_chars, row.n_tokens) == (len(text), len(row.token_ids))
        word_counts[row.source] += len(text.split())
    total = sum(len(text.split()) for text in cleaned.values())
    assert [6 * word_counts[source] / total for source in "abc"] == pytest.approx(
        [1, 2, 3], abs=0.05
    )
