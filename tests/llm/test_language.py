"""Tests for language identification: inference correctness and accuracy on unseen text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, count, expr

from scrollgauge.llm import queries
from scrollgauge.llm.chains import non_final_positions, forward_backward
from scrollgauge.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.made_up import (
    LANGUAGES,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_labelled_rows(seeds):
    return [(n, prose(60, n, lang), lang, "a") for n in seeds for lang in LANGUAGES]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents(spark, make_labelled_rows(range(40))))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 12])
    emissions = rng.random((12, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((12, 3))
    counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = [
            emissions[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, probability in zip(paths, np.divide(weights, sum(weights))):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)

    beliefs = forward_backward(emissions, transitions, offsets)
    assert beliefs.marginals() == pytest.approx(marginals)
    assert beliefs.transition_counts(non_final_positions(offsets)) == pytest.approx(
        counts
    )


def test_identifies_language_of_unseen_text(spark, model):
    rows = identify_languages(
        make_documents(spark, make_labelled_rows(range(100, 130))), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in rows)


def test_language_span_boundaries_are_accurate_to_one_word(spark, model):
    text = " ".join(
        [prose(20, 500, "fr"), "42", prose(50, 501, "de"), prose(30, 502, "en")]
    )
    [row] = identify_languages(make_documents(spark, [text]), model).collect()
    assert [span.lang for span in row.spans] == ["fr", "de", "en"]
    assert [span.end for span in row.spans] == pytest.approx([20, 71, 101], abs=1)
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.5, abs=0.03))


def test_model_favours_same_language_transitions(model):
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_long_text_is_not_truncated(spark, model):
    text = f"{prose(4000, 0, 'en')} {prose(6000, 0, 'fr')}"
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "fr"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_batch_without_words_is_undetermined(spark, model):
    rows = identify_languages(make_documents(spark, [None, "", "1"]), model).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3


def test_sampled_fit_is_independent_of_partitioning_and_row_order(spark):
    rows = make_labelled_rows(range(60))
    settings = LanguageSettings(excerpts=10, steps=5)
    first = fit_language_model(make_documents(spark, rows, partitions=1), settings)
    second = fit_language_model(
        make_documents(spark, rows[::-1], partitions=5), settings
    )
    assert first.weights == pytest.approx(second.weights, abs=1e-6)


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    untrained = fit_language_model(make_documents(spark, []))
    assert (
        identify_languages(make_documents(spark, ["some text"]), untrained)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_supplied_documents(spark, supplied_dir):
    docs = spark.read.parquet(f"{supplied_dir}/documents.parquet")
    held_out = queries.document_languages(spark, supplied_dir).filter("held_out")
    held_out = held_out.join(docs, "doc_id")
    accuracy, row_count = held_out.agg(
        avg(expr("int(lang = lang_pred)")), count("*")
    ).first()
    assert accuracy > 0.97 and row_count == pytest.approx(docs.count() / 3, rel=0.2)
