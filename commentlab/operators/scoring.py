"""Score a text column with linear classifiers.

Each text is tokenized once, regardless of the number of classifiers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from commentlab.functions import scores
from commentlab.functions.labels import POLARITIES, SHORT_NAMES
from commentlab.functions.ngrams import extract_distinct_terms, extract_lookup_terms
from commentlab.functions.rows import explode_rows
from commentlab.functions.text import tokens_of
from commentlab.operators.margins import compute_from_tokens
from commentlab.operators.partitioning import repartition_if_small
from commentlab.operators.vocabulary import Vocabulary, active_indices, lookup_weights
from commentlab.sources.models import Classifier, ModelSet
from commentlab.sources.tables import create_small_dataframe

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
SCORE_COLUMNS = ("pos_probability", "neg_probability", "pos", "neg")

_BYTES_PER_ENTRY = 64
_BYTES_PER_WEIGHT = 8


@dataclass(frozen=True, eq=False)
class _TermMatches:
    """Parallel arrays of keys and one classifier's weights for a text's distinct matched terms.

    Keys identify the terms and have the same sort order. Terms unknown to this classifier may be
    included with a weight of 0.
    """

    keys: Column
    weights: Column


class _BroadcastLookup:
    """Map-side weight lookup using a copy of the models on every executor."""

    key_type = "int"

    def __init__(self, models: ModelSet):
        table = models.weights.toArrow()
        terms, term_indices = np.unique(table["term"].to_numpy(), return_inverse=True)
        model_ids = table["model_id"].to_numpy()
        weights = table["weight"].to_numpy()
        self.vocabulary = Vocabulary(tuple(terms))
        self.vectors = []
        for classifier in models.classifiers:
            mask = model_ids == classifier.model_id
            vector = np.zeros(len(terms))
            vector[term_indices[mask]] = weights[mask]
            self.vectors.append(vector)

    def attach(self, df: DataFrame, text: str) -> tuple[DataFrame, list[_TermMatches]]:
        df = self.vocabulary.vectorize(
            repartition_if_small(df), extract_lookup_terms(col(text)), "_present"
        )
        matches = []
        for vector in self.vectors:
            df, weights = lookup_weights(df, "_present", vector)
            matches.append(_TermMatches(active_indices("_present"), weights))
        return df, matches

    def spell(self, df: DataFrame) -> DataFrame:
        indexed_terms = list(enumerate(self.vocabulary.terms))
        terms = create_small_dataframe(
            df.sparkSession, indexed_terms, "key int, term string"
        )
        return df.join(broadcast(terms), "key").drop("key")


class _JoinLookup:
    """Weight lookup using shuffle joins, for models of any size."""

    key_type = "string"

    def __init__(self, models: ModelSet):
        self.models = models

    def attach(self, df: DataFrame, text: str) -> tuple[DataFrame, list[_TermMatches]]:
        digest = unhex(sha2(text, 256)).alias("_digest")
        terms = explode(extract_distinct_terms(col(text))).alias("term")
        postings = repartition_if_small(df.select(text).distinct()).select(
            digest, terms
        )
        all_matches = sort_array(collect_set(struct("term", "model_id", "weight")))
        per_text = postings.join(self.models.weights, "term").groupBy("_digest")
        # Heavily duplicated texts skew the join. Spark only splits skewed partitions if both
        # sides come directly from a shuffle.
        per_text = per_text.agg(all_matches.alias("_found")).hint("rebalance")
        matches = [self._matches(classifier) for classifier in self.models.classifiers]
        return df.select("*", digest).join(per_text, "_digest", "left"), matches

    def spell(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("key", "term")

    @staticmethod
    def _matches(classifier: Classifier) -> _TermMatches:
        all_matches = coalesce("_found", array())
        model_matches = F.filter(
            all_matches, lambda match: match["model_id"] == classifier.model_id
        )
        return _TermMatches(model_matches["term"], model_matches["weight"])


class Scorer:
    """Scores texts with a set of classifiers.

    Models within ``max_broadcast_bytes`` are broadcast to the executors, making scoring map-only.
    Larger models are joined to the texts instead, with identical results.
    """

    def __init__(
        self, models: ModelSet, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.classifiers = models.classifiers
        can_broadcast = 0 < _estimate_broadcast_bytes(models) <= max_broadcast_bytes
        self._lookup = (
            _BroadcastLookup(models) if can_broadcast else _JoinLookup(models)
        )

    def with_margins(self, df: DataFrame, text: str = "body") -> DataFrame:
        """Add one margin column per classifier. Use ``margin_of`` to reference them."""
        matched, _ = self._match(df, text)
        return matched.select(*df.columns, *map(self.margin_of, self.classifiers))

    @staticmethod
    def margin_of(classifier: Classifier) -> Column:
        """Return a classifier's ``with_margins`` column: its intercept plus matched weights."""
        return col(_margin_column_name(classifier))

    def sentiment(self, df: DataFrame, text: str = "body") -> DataFrame:
        """Add ``SCORE_COLUMNS`` using the latest classifier for each polarity.

        A text can be flagged by both or by neither. A polarity without a classifier yields nulls.
        """
        latest = {classifier.polarity: classifier for classifier in self.classifiers}
        columns = {}
        for polarity in POLARITIES:
            probability = lit(None).cast("double")
            flagged = lit(None).cast("int")
            if polarity in latest:
                probability = scores.probability(self.margin_of(latest[polarity]))
                flagged = scores.apply_threshold(
                    probability, latest[polarity].threshold
                )
            columns[f"{SHORT_NAMES[polarity]}_probability"] = probability
            columns[SHORT_NAMES[polarity]] = flagged
        scored = self.with_margins(df, text).withColumns(columns)
        return scored.select(*df.columns, *SCORE_COLUMNS)

    def by_classifier(self, df: DataFrame, text: str = "body") -> DataFrame:
        """Return scores in long format, with one row per input row and classifier.

        Adds ``model_id``, ``polarity``, ``threshold``, ``margin``, ``probability`` and ``flagged``.
        """
        model_scores = [
            (lit(c.model_id), lit(c.polarity), lit(c.threshold), self.margin_of(c))
            for c in self.classifiers
        ]
        schema = "model_id bigint, polarity string, threshold double, margin double"
        return (
            self.with_margins(df, text)
            .select(*df.columns, explode_rows(model_scores, schema))
            .withColumn("probability", scores.probability(col("margin")))
            .withColumn(
                "flagged", scores.apply_threshold(col("probability"), col("threshold"))
            )
        )

    def strongest_terms(self, df: DataFrame, n: int, text: str = "body") -> DataFrame:
        """Return the top ``n`` contributing terms for each classifier that flags a row.

        Adds ``model_id``, ``polarity``, ``place``, ``term`` and ``weight``. Only positive weights
        are included, and ties are broken by term.
        """
        matched, matches = self._match(df, text)
        explanations = []
        for classifier, model_matches in zip(self.classifiers, matches):
            flagged = (
                scores.probability(self.margin_of(classifier)) > classifier.threshold
            )
            top_terms = when(
                flagged, F.slice(_sort_positive_weights_desc(model_matches), 1, n)
            )
            explanations.append(
                (lit(classifier.model_id), lit(classifier.polarity), top_terms)
            )
        element_type = f"struct<negated double, key {self._lookup.key_type}>"
        schema = f"model_id bigint, polarity string, strongest array<{element_type}>"
        return self._lookup.spell(
            matched.select(*df.columns, explode_rows(explanations, schema))
            .select("*", posexplode("strongest").alias("index", "reason"))
            .select(
                *df.columns,
                "model_id",
                "polarity",
                (col("index") + 1).alias("place"),
                "reason.key",
                (-col("reason.negated")).alias("weight"),
            )
        )

    def _match(self, df: DataFrame, text: str) -> tuple[DataFrame, list[_TermMatches]]:
        matched, matches = self._lookup.attach(df, text)
        margins = {
            _margin_column_name(classifier): scores.margin(
                classifier.intercept, model_matches.weights
            )
            for classifier, model_matches in zip(self.classifiers, matches)
        }
        return matched.withColumns(margins), matches


class BulkScorer(Scorer):
    """A ``Scorer`` for full archives, with identical results. Requires Python on the executors.

    With broadcast models, n-grams are built and looked up in vectorized batches, which avoids
    allocating several objects per n-gram.
    """

    def with_margins(self, df: DataFrame, text: str = "body") -> DataFrame:
        if not isinstance(self._lookup, _BroadcastLookup):
            return super().with_margins(df, text)
        models = [
            (c.intercept, weights)
            for c, weights in zip(self.classifiers, self._lookup.vectors)
        ]
        raw_margins = compute_from_tokens(
            tokens_of(col(text)), self._lookup.vocabulary.terms, models
        )
        margins = [
            scores.round_margin(col("_margins")[i]).alias(
                _margin_column_name(classifier)
            )
            for i, classifier in enumerate(self.classifiers)
        ]
        return (
            repartition_if_small(df)
            .withColumn("_margins", raw_margins)
            .select(*df.columns, *margins)
        )


def _margin_column_name(classifier: Classifier) -> str:
    return f"margin_{classifier.model_id}"


def _estimate_broadcast_bytes(models: ModelSet) -> int:
    """Estimate an upper bound on the models' size per executor, assuming no shared terms."""
    entry_bytes = (
        octet_length("term")
        + _BYTES_PER_ENTRY
        + _BYTES_PER_WEIGHT * len(models.classifiers)
    )
    return models.weights.select(F.sum(entry_bytes)).first()[0] or 0


def _sort_positive_weights_desc(matches: _TermMatches) -> Column:
    pairs = zip_with(
        matches.weights,
        matches.keys,
        lambda weight, key: struct((-weight).alias("negated"), key.alias("key")),
    )
    return sort_array(F.filter(pairs, lambda pair: pair["negated"] < 0))
