"""Scoring expressions based on a linear classifier's margin (log-odds)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, greatest, lit, log1p, when

MARGIN_DECIMALS = 9


def round_margin(log_odds: Column) -> Column:
    """Round off floating-point summation error so that equal margins compare as equal."""
    return F.round(log_odds, MARGIN_DECIMALS)


def margin(intercept: float, weights: Column) -> Column:
    """Return the rounded sum of the intercept and an array of weights."""
    return round_margin(
        aggregate(weights, lit(intercept), lambda acc, weight: acc + weight)
    )


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def apply_threshold(prob: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (prob > threshold).cast("int")


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of a binary label in a form that avoids overflow."""
    negated_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negated_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
