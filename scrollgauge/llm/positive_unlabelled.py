"""Positive-unlabelled (PU) learning of a linear classifier, without labelled negatives.

The unlabelled examples are a mixture of positives and negatives with positive fraction ``prior``.
The negative risk is therefore the risk on unlabelled examples minus ``prior`` times the risk on
positives. An estimate below zero indicates overfitting and is corrected upward. See Kiryo, Niu,
du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator" (2017).
"""

from functools import partial

import numpy as np

from scrollgauge.llm.descent import minimise

ROUNDS = 6
STEPS_PER_ROUND = 80


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def risk_gradient(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the non-negative risk with sigmoid loss and an L2 penalty."""

    def mean_score_and_grad(examples: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(examples @ weights)
        return scores.mean(), scores * (1 - scores) @ examples / len(examples)

    positive_score, positive_grad = mean_score_and_grad(positives)
    unlabelled_score, unlabelled_grad = mean_score_and_grad(unlabelled)
    negative_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_score < prior * positive_score:
        return penalties * weights - negative_grad
    return penalties * weights + negative_grad - prior * positive_grad


def fit_positive_unlabelled(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    penalties: np.ndarray,
    prior: float | None = None,
) -> tuple[np.ndarray, float]:
    """Return fitted feature weights and the fraction of positives among the unlabelled examples.

    If ``prior`` is not given, it starts at 0.5 and is re-estimated after each training round as the
    predicted positive rate on unlabelled examples divided by the recall on known positives.
    """
    weights, prior_estimate = (
        np.zeros(positives.shape[1], positives.dtype),
        prior or 0.5,
    )
    for _ in range(ROUNDS):
        gradient = partial(
            risk_gradient,
            positives=positives,
            unlabelled=unlabelled,
            prior=prior_estimate,
            penalties=penalties,
        )
        weights = minimise(gradient, weights, STEPS_PER_ROUND, rate=0.05)
        positive_rate, recall = (
            (examples @ weights > 0).mean() for examples in (unlabelled, positives)
        )
        prior_estimate = prior or float(
            np.clip(positive_rate / max(recall, 0.01), 0.01, 0.99)
        )
    return weights, prior_estimate
