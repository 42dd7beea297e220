"""Word-level language identification with a linear-chain conditional random field (CRF).

The model combines per-language emission scores based on spelling with transition scores between
adjacent words. Each document has only one label, so transitions are learned from synthetic
sequences spliced together from labelled documents. A document's predicted language is the one with
the highest expected word count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from scrollgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)
from scrollgauge.llm.batches import lengths_of, list_array, iter_row_ranges
from scrollgauge.llm.chains import (
    non_final_positions,
    forward_backward,
    scores_to_potentials,
)
from scrollgauge.llm.descent import minimise
from scrollgauge.llm.frames import (
    BATCH_BYTES,
    Store,
    stored_steps,
    valid_text,
    with_arrow_columns,
)
from scrollgauge.llm.language_features import (
    NUM_FEATURES,
    extract_alphabetic_words,
    build_word_features,
)

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Lexicons are built from all labelled text rather than a sample."""

    # Maximum number of training excerpts per language, and the length of each.
    excerpts: int = 500
    excerpt_chars: int = 400
    # A language's lexicon contains words with a relative frequency of at least 1 / lexicon_size.
    lexicon_size: int = 5000
    # Mean number of words between possible language switches in a training sequence.
    run_words: int = 16
    steps: int = 40
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with (language, feature) weights and (language, next language) transitions."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> list:
        """Predict each text's language, its expected fraction of the words, and language spans."""
        words, positions = extract_alphabetic_words(texts)
        emissions = scores_to_potentials(
            build_word_features(words.vocabulary, self.lexicons).scores(self.weights)
        )
        emissions = emissions.take(words.codes, axis=0)
        posterior = forward_backward(emissions, np.exp(self.transitions), words.offsets)
        marginals = posterior.marginals()
        row_indices = offsets_to_row_indices(words.offsets)

        names = pa.array([*self.languages, UNDETERMINED])
        lengths = np.diff(words.offsets)
        expected_counts = np.stack(
            [np.bincount(row_indices, column, len(texts)) for column in marginals.T]
        )
        predictions = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1)

        labels = marginals.argmax(axis=1)
        span_offsets = run_offsets(row_indices * len(self.languages) + labels)
        spans = pa.StructArray.from_arrays(
            [
                positions[span_offsets[:-1]],
                positions[span_offsets[1:] - 1] + 1,
                names.take(labels[span_offsets[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        return [
            names.take(predictions),
            scores,
            list_array(spans, span_offsets.searchsorted(words.offsets)),
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``spans`` of words in each language.

    Spans are half-open ranges [``start``, ``end``) of zero-based word indices. Only the text column
    is read, and it is never truncated. Null text, text with no letters, and any text scored by an
    empty model yield ``und``, with score 0 and no spans. Ties are broken by language sort order.
    All rows are preserved, including duplicates, and empty input yields empty output. Existing
    columns with an output column's name are overwritten; other columns are unchanged.
    """
    spans_type = "array<struct<start: long, end: long, lang: string>>"
    if not model.languages:
        defaults = {"score": lit(0.0), "spans": array().cast(spans_type)}
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), **defaults})
    return with_arrow_columns(
        docs,
        model.label,
        [valid_text(text_column)],
        f"lang_pred string, score double, spans {spans_type}",
        batch_bytes=8 * BATCH_BYTES // max(len(model.languages), 4),
    )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. Training is deterministic."""
    label = col(label_column).cast("string")
    labelled_docs = docs.filter(label.isNotNull())
    labelled_docs = labelled_docs.select(
        label.alias("lang"), valid_text(text_column).alias("text")
    )
    with stored_steps(docs.sparkSession) as store:
        excerpts = _sample_excerpts(labelled_docs, settings, store)
        frequent_words = _build_lexicons(labelled_docs, settings.lexicon_size, store)
    languages = excerpts["lang"].unique()
    lexicons = [
        frequent_words.filter(pc.field("lang") == x)["word"].combine_chunks()
        for x in languages
    ]
    if not lexicons:
        return LanguageModel([], [], np.empty((0, NUM_FEATURES)), np.empty((0, 0)))
    labels = pc.index_in(excerpts["lang"], languages).to_numpy()
    fitted_params = _fit_weights(
        excerpts["text"].combine_chunks(), labels, lexicons, settings
    )
    return LanguageModel(languages.to_pylist(), lexicons, *fitted_params)


def _sample_excerpts(
    labelled_docs: DataFrame, settings: LanguageSettings, store: Store
) -> pa.Table:
    """Sample distinct (lang, text) excerpts at pseudorandom offsets, sorted by language."""
    excerpt_chars = settings.excerpt_chars
    max_excerpts = settings.excerpts
    valid_docs = labelled_docs.filter(col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.withColumn("draw", xxhash64("text", lit(settings.seed)))
    counts = store(
        valid_docs.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col(
        "texts"
    ) <= 2 * max_excerpts + 100
    start = (
        pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))).cast("int")
        + 1
    )
    excerpts = valid_docs.withColumn(
        "text", substring("text", start, lit(excerpt_chars))
    )
    candidates = excerpts.join(counts, "lang").filter(is_candidate).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = candidates.withColumn("place", row_number).filter(
        col("place") <= max_excerpts
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _build_lexicons(
    labelled_docs: DataFrame, lexicon_size: int, store: Store
) -> pa.Table:
    """Return frequent (lang, word) pairs. The threshold caps each lexicon at ``lexicon_size``."""
    counts = labelled_docs.mapInArrow(
        _count_words, "lang string, word string, uses long"
    )
    counts = store(counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses")))
    totals = store(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    frequent_words = counts.join(totals, "lang").filter(
        col("uses") * lexicon_size >= col("total")
    )
    return frequent_words.filter("uses > 1").select("lang", "word").toArrow()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in iter_row_ranges(lengths_of(batch["text"]), 4 * BATCH_BYTES):
            (vocabulary, codes, offsets), _ = extract_alphabetic_words(
                batch["text"][start:stop]
            )
            langs = batch["lang"][start:stop].dictionary_encode()
            lang_indices = (
                langs.indices.to_numpy().astype(np.int64).repeat(np.diff(offsets))
            )
            pairs, counts = np.unique(lang_indices << 32 | codes, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(pairs >> 32),
                    "word": vocabulary.take(pairs & 0xFFFFFFFF),
                    "uses": counts,
                }
            )


def _splice_excerpts(
    offsets: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of words into training sequences; return the word order and sequence offsets."""
    rng = np.random.default_rng(settings.seed)
    boundaries = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) * settings.run_words < 1)
    )
    run_order = rng.permutation(len(boundaries) - 1)
    sizes = np.diff(boundaries)[run_order]
    runs_per_sequence = 4
    return ranges(boundaries[run_order], sizes), np.append(
        sizes_to_offsets(sizes)[:-1:runs_per_sequence], offsets[-1]
    )


def _fit_weights(
    excerpts: pa.Array,
    labels: np.ndarray,
    lexicons: list[pa.Array],
    settings: LanguageSettings,
) -> list[np.ndarray]:
    """Maximise the label likelihood of the spliced sequences under a standard normal prior."""
    words, _ = extract_alphabetic_words(excerpts)
    features = build_word_features(words.vocabulary, lexicons)
    n_labels = len(lexicons)
    order, sequence_offsets = _splice_excerpts(words.offsets, settings)
    codes = words.codes[order]
    true_labels = labels[offsets_to_row_indices(words.offsets)][order]
    transition_starts = non_final_positions(sequence_offsets)
    true_transitions = np.zeros((n_labels, n_labels))
    np.add.at(
        true_transitions,
        (true_labels[transition_starts], true_labels[transition_starts + 1]),
        1,
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, transitions = np.hsplit(params, [NUM_FEATURES])
        emissions = scores_to_potentials(features.scores(weights)).take(codes, 0)
        posterior = forward_backward(emissions, np.exp(transitions), sequence_offsets)
        errors = posterior.marginals()
        errors[np.arange(len(true_labels)), true_labels] -= 1
        word_errors = np.stack(
            [np.bincount(codes, e, features.n_words) for e in errors.T], axis=1
        )
        transition_errors = (
            posterior.transition_counts(transition_starts) - true_transitions
        )
        return np.hstack([features.totals(word_errors), transition_errors]) + params

    fitted_params = minimise(
        compute_gradient,
        np.zeros((n_labels, NUM_FEATURES + n_labels)),
        settings.steps,
        0.25,
    )
    return np.hsplit(fitted_params, [NUM_FEATURES])
