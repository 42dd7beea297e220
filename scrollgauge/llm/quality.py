"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and the raw corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, first, lit, xxhash64

from scrollgauge.figures import log_metrics
from scrollgauge.llm.batches import list_array
from scrollgauge.llm.frames import (
    bounded_sample,
    temp_column_name,
    valid_text,
    with_arrow_columns,
)
from scrollgauge.llm.positive_unlabelled import fit_positive_unlabelled, sigmoid
from scrollgauge.llm.quality_signals import WORD_HASH_BUCKETS, compute_text_signals
from scrollgauge.llm.words import WORD_PATTERN
from scrollgauge.sources.scratch import materialized

# Documents scoring below this threshold are rejected.
THRESHOLD = 0.3

# L2 penalties on the weights. The many hashed word features would otherwise overfit a small sample.
SIGNAL_PENALTY = 0.001
WORD_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model over standardised signals, with an intercept and an estimated class prior.

    A model without weights is untrained and scores 0.5 for any text that contains words.
    """

    centres: np.ndarray | None = None
    spreads: np.ndarray | None = None
    weights: np.ndarray | None = None
    prior: float | None = None

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the quality score of each text as a single column."""
        signals = compute_text_signals(texts)
        logits = np.zeros(len(texts))
        if self.weights is not None:
            logits += (
                _build_features(signals, self.centres, self.spreads) * self.weights
            ).sum(axis=1)
        return [np.where(signals[:, 0] > 0, sigmoid(logits), 0)]


def _build_features(
    signals: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    standardised = np.clip((signals - means) / scales, -10, 10)
    return np.column_stack([standardised, np.ones(len(signals), np.float32)])


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_rows: int = 10_000,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a PU classifier with the ids in ``trusted`` as positives and all ``docs`` as unlabelled.

    Training uses at most ``sample_rows`` distinct texts from each set. Sampling is hash-based, so
    the same rows give the same model. ``prior`` is the fraction of good documents in the corpus,
    and is estimated if omitted. Texts without words are excluded, and a null id is never trusted.
    Returns an untrained model if there are no trusted texts.
    """
    texts = docs.select(
        col(id_column).alias("id"), valid_text(text_column).alias("text")
    )
    texts = texts.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "key", xxhash64("text")
    )
    with materialized(texts.select("id", "key"), docs.sparkSession) as keys:
        trusted_keys = keys.join(
            trusted.select(col(id_column).alias("id")).distinct(), "id", "left_semi"
        )
        positives = bounded_sample(
            trusted_keys.select("key", lit(True).alias("trusted")), sample_rows
        )
        unlabelled = bounded_sample(
            keys.select("key", lit(False).alias("trusted")), sample_rows
        )
        train_df = texts.join(broadcast(positives.union(unlabelled)), "key")
        sample = with_arrow_columns(
            train_df, _compute_signal_arrays, [col("text")], "signals array<float>"
        )
        sample = sample.groupBy("key", "trusted").agg(first("signals").alias("signals"))
        return _fit(sample.toArrow().sort_by("key"), prior)


def _compute_signal_arrays(texts: pa.Array) -> list[pa.Array]:
    signals = compute_text_signals(texts)
    return [list_array(signals.ravel(), np.arange(len(texts) + 1) * signals.shape[1])]


def _fit(sample: pa.Table, prior: float | None) -> QualityModel:
    is_trusted = sample["trusted"].to_numpy()
    if not is_trusted.any():
        return QualityModel()
    signals = np.stack(sample["signals"].to_numpy())
    means = signals[is_trusted].mean(axis=0)
    scales = signals[~is_trusted].std(axis=0) + 0.02
    features = _build_features(signals, means, scales)
    feature_counts = [signals.shape[1] - WORD_HASH_BUCKETS, WORD_HASH_BUCKETS, 1]
    penalties = np.float32([SIGNAL_PENALTY, WORD_PENALTY, 0]).repeat(feature_counts)
    fitted = fit_positive_unlabelled(
        features[is_trusted], features[~is_trusted], penalties, prior
    )
    model = QualityModel(means, scales, *fitted)
    log_metrics("quality model", trusted_texts=int(is_trusted.sum()), prior=model.prior)
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1, where higher means more likely to be a good document.

    The score depends only on the text, which is never truncated, so identical texts get the same
    score. Null texts and texts without words score 0. All rows are preserved, including duplicates,
    and empty input gives empty output. Other columns are preserved unless named ``output_column``.
    """
    return with_arrow_columns(
        docs, model.score, [valid_text(text_column)], f"`{output_column}` double"
    )


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, preserving the input schema."""
    score_column = temp_column_name()
    scored = score_quality(docs, model, text_column, score_column)
    return scored.filter(col(score_column) >= threshold).drop(score_column)
