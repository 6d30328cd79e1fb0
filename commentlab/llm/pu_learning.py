"""Positive-unlabelled (PU) learning for linear classifiers (Kiryo et al., 2017).

Unlabelled data is a mixture of positives, in proportion ``prior``, and negatives. The negative risk
can therefore be estimated without negative labels: it is the risk of classifying all unlabelled
examples as negative, minus ``prior`` times the risk of classifying the positives as negative. A
flexible model can drive this estimate below zero by overfitting the positives. When that happens,
training takes a gradient ascent step on that term alone to keep the estimate non-negative.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A sparse feature matrix in coordinate (COO) format, with a mask of labelled positive rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    positive: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_non_negative_pu(
    examples: SparseExamples,
    prior: float,
    penalty: float,
    steps: int = 400,
    learning_rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative logistic risk with full-batch Adam; return weights and intercept.

    Weights are L1-regularised and non-negative: features only add evidence for the positive class,
    so padding an example cannot lower its score. Requires both positive and unlabelled examples.
    """
    is_positive = examples.positive
    positive_risk_weights = prior * is_positive / is_positive.sum()
    negative_risk_weights = ~is_positive / (~is_positive).sum() - positive_risk_weights
    parameters = np.append(np.zeros(examples.width), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        terms = parameters[examples.columns] * examples.values
        logits = np.bincount(examples.rows, terms, len(is_positive)) + parameters[-1]
        probabilities = sigmoid(logits)
        if negative_risk_weights @ np.logaddexp(0, logits) >= 0:
            logit_gradients = (
                negative_risk_weights * probabilities
                - positive_risk_weights * (1 - probabilities)
            )
        else:
            logit_gradients = -negative_risk_weights * probabilities
        terms = logit_gradients[examples.rows] * examples.values
        gradient = np.bincount(examples.columns, terms, examples.width) + penalty
        gradient = np.append(gradient, logit_gradients.sum())

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        parameters -= learning_rate * first_moment / (1 - 0.9**step) / denominator
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
