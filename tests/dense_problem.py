"""Exact reference solution to a dataset's training problem, computed without Spark."""

import numpy as np

from commentlab.functions.labels import POLARITIES
from commentlab.plans.features_sql import FIT_VOCABULARY
from commentlab.plans.shared_sql import LABELED_PAIRS, label_class_sql
from commentlab.sources.models import INTERCEPT
from tests import brute_force
from tests.support import duckdb_rows


class DenseProblem:
    """Holds the valid examples as dense arrays and the optimal classifier for each polarity."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.terms = [
            row[0] for row in duckdb_rows(data_dir, f"{FIT_VOCABULARY} ORDER BY idx")
        ]
        rows = duckdb_rows(
            data_dir,
            f"SELECT id, retrieved_on, body, {label_class_sql('label')} AS judged FROM {LABELED_PAIRS}"
            " WHERE judged <> 'invalid'",
        )
        self.by_fetch = {
            (id, retrieved_on): self.vector(body) for id, retrieved_on, body, _ in rows
        }
        self.features = np.array([self.by_fetch[row[:2]] for row in rows])
        self.truths = {
            p: np.array([row[3] == p for row in rows], float) for p in POLARITIES
        }
        self.best = {
            p: brute_force.minimize(self.features, self.truths[p]) for p in POLARITIES
        }

    def vector(self, body):
        body_terms = set(brute_force.terms(body) or ())
        return np.array([term in body_terms for term in self.terms], float)

    def objective(self, polarity, intercept, weights):
        return brute_force.objective(
            self.features, self.truths[polarity], intercept, weights
        )

    def minimum(self, polarity):
        return self.objective(polarity, *self.best[polarity])

    def assert_nearly_minimal(self, rows):
        assert len(rows) == len(POLARITIES) * (len(self.terms) + 1)
        for polarity in POLARITIES:
            weight_by_term = {
                row.term: row.weight for row in rows if row.polarity == polarity
            }
            weights = np.array([weight_by_term[term] for term in self.terms])
            loss = self.objective(polarity, weight_by_term[INTERCEPT], weights)
            assert loss <= 1.01 * self.minimum(polarity)
