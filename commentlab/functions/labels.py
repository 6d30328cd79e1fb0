"""Parsing of crowdsourced labels from unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

MAIN_TARGET = "label"
TARGETS = (MAIN_TARGET, "label_b", "label_c")

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
INVALID = "invalid"
POLARITIES = (POSITIVE, NEGATIVE)
VALID_CLASSES = (POSITIVE, NEGATIVE, NEUTRAL)
LABEL_CLASSES = (*VALID_CLASSES, INVALID)

# Class abbreviations used in column names such as pos_docs.
SHORT_NAMES = {POSITIVE: "pos", NEGATIVE: "neg", NEUTRAL: "neutral", INVALID: "invalid"}


def label_class(raw_label: Column) -> Column:
    """Map 1 to ``positive``, -1 to ``negative``, other integers to ``neutral``, else ``invalid``.

    Uses a regex instead of a cast, so integers of any length are valid and ``1.0`` is not.
    """
    return (
        when(raw_label.rlike(r"\A\s*\+?0*1\s*\z"), POSITIVE)
        .when(raw_label.rlike(r"\A\s*-0*1\s*\z"), NEGATIVE)
        .when(raw_label.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), NEUTRAL)
        .otherwise(INVALID)
    )


def truth(label: Column, polarity: Column | str) -> Column:
    """Return the binary target for a polarity's classifier, or null (not 0) for an invalid label.

    The two polarities are independent: a neutral label is 0 for both.
    """
    return when(label != INVALID, (label == polarity).cast("int"))
