"""Brute-force reference implementations for checking the library's results."""

import math
import re

import numpy as np

PUNCTUATION = set("!.,?;:")


def clean(text):
    normalized = re.sub(r"\s+", " ", text.lower())
    end = normalized.rfind(")")
    start = normalized.rfind("](", 0, max(end, 0))
    if start > 0 and "[" in normalized[:start]:
        normalized = normalized[: start + 1] + normalized[end + 1 :]
    return re.sub(r"((https?://)?www.\S+)|(https?://\S+)", "", normalized)


def tokens(text):
    result = []
    for word in clean(text).split():
        core = re.search(r"[^\W_](.*[^\W_])?", word)
        start, end = core.span() if core else (0, 0)
        prefix, suffix = word[:start], word[end:]
        middle = "'" * prefix.count("'") + word[start:end] + "'" * suffix.count("'")
        result += [
            *(c for c in prefix if c in PUNCTUATION),
            middle,
            *(c for c in suffix if c in PUNCTUATION),
        ]
    return [token for token in result if token]


def ngrams(text, order):
    all_tokens = tokens(text)
    windows = zip(*(all_tokens[offset:] for offset in range(order)))
    return ["_".join(window) for window in windows if PUNCTUATION.isdisjoint(window)]


def terms(text):
    if text is None:
        return None
    return tokens(text) + [
        ngram for order in (1, 2, 3) for ngram in ngrams(text, order)
    ]


def probability(text, intercept, weights):
    margin = round(
        intercept + sum(weights.get(term, 0) for term in set(terms(text) or ())), 9
    )
    return 1 / (1 + math.exp(-margin))


def auc(margins, labels):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    margins = np.round(np.asarray(margins, float), 9)
    labels = np.asarray(labels)
    differences = margins[labels == 1][:, None] - margins[labels == 0]
    return float((np.sign(differences) + 1).mean() / 2) if differences.size else None


def objective(features, labels, intercept, weights, regularization=1.0):
    """Return the mean log loss plus the L2 penalty on the standardized weights."""
    margins = intercept + features @ weights
    penalty = np.sum((weights * features.std(axis=0, ddof=1)) ** 2) * regularization / 2
    return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty


def minimize(features, labels, regularization=1.0):
    """Return the intercept and weights that minimize ``objective``, using Newton's method."""
    variances = features.var(axis=0, ddof=1)
    has_variance = variances > 0
    design = np.column_stack([np.ones(len(labels)), features[:, has_variance]])
    penalty = regularization * np.concatenate([[0], variances[has_variance]])
    solution = np.zeros(design.shape[1])
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (probs - labels) / len(labels) + penalty * solution
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + np.diag(
            penalty
        )
        solution -= np.linalg.solve(hessian, gradient)
    weights = np.zeros(features.shape[1])
    weights[has_variance] = solution[1:]
    return solution[0], weights
