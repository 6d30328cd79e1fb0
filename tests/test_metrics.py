"""Test evaluation metrics against their mathematical definitions."""

import random

import pytest

from commentlab.operators import metrics
from commentlab.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows

MARGIN_DISTRIBUTIONS = {
    "wide": lambda rng: rng.gauss(0, 3),
    "one band": lambda rng: rng.randrange(50) * 1e-9,
    "across zero": lambda rng: rng.randrange(-20, 20) * 2e-4,
    "mostly tied": lambda rng: rng.choice([0.5, 0.5, rng.random()]),
    "extreme": lambda rng: rng.choice([-1, 1]) * 10.0 ** rng.randrange(-9, 200),
    None: lambda rng: 0.0,
}


def scored(spark, rows):
    return create_small_dataframe(
        spark, rows, "part string, margin double, truth int, copies bigint"
    )


def generate_scored_rows(rows_per_group, most_copies):
    rng = random.Random(3)
    rows = []
    for group, sample_margin in MARGIN_DISTRIBUTIONS.items():
        for _ in range(rows_per_group):
            margin = round(sample_margin(rng), 9)
            label = int(rng.random() < (0.6 if margin > 0 else 0.1))
            rows.append((group, margin, label, rng.randint(1, most_copies)))
    return rows


def expand_examples(rows, group):
    return [
        (m, label)
        for name, m, label, copies in rows
        if name == group
        for _ in range(copies)
    ]


def test_auc_counts_ties_as_one_half(spark):
    rows = [("a", 1.0, 0, 1), ("a", 4.0, 0, 1), ("a", 4.0, 1, 1), ("a", 8.0, 1, 1)]
    assert_same_rows(
        metrics.area_under_roc(scored(spark, rows), ["part"]), [("a", 2, 2, 0.875)]
    )


@pytest.mark.parametrize(
    "measure", [metrics.area_under_roc, metrics.binned_area_under_roc]
)
def test_auc_is_null_without_both_classes(spark, measure):
    rows = [("true", 1.0, 1, 1), ("false", 1.0, 0, 1)]
    expected = [("true", 1, 0, None), ("false", 0, 1, None)]
    assert_same_rows(measure(scored(spark, rows), ["part"]), expected)


def test_auc_does_not_overflow_on_large_pair_counts(spark):
    copies = 10**12
    rows = [("a", 0.0, 0, copies), ("a", 0.0, 1, copies), ("a", 1.0, 1, copies)]
    result = metrics.area_under_roc(scored(spark, rows), ["part"])
    assert_same_rows(result, [("a", 2 * copies, copies, 0.75)])


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rows = generate_scored_rows(200, most_copies=3)
    expected = [
        (group, brute_force.auc(*zip(*expand_examples(rows, group))))
        for group in MARGIN_DISTRIBUTIONS
    ]
    result = metrics.area_under_roc(scored(spark, rows), ["part"])
    assert_same_rows(result.select("part", "auc"), expected)


def test_binned_auc_is_within_tolerance_with_exact_counts(spark):
    scored_df = scored(spark, generate_scored_rows(20_000, most_copies=1))
    exact = {
        row.part: row for row in metrics.area_under_roc(scored_df, ["part"]).collect()
    }
    binned = metrics.binned_area_under_roc(scored_df, ["part"]).collect()
    assert len(binned) == len(exact)
    for row in binned:
        assert row[:3] == exact[row.part][:3]
        assert row.auc == pytest.approx(exact[row.part].auc, abs=0.0025)


def test_roc_curve_and_best_threshold_match_exhaustive_search(spark):
    rows = generate_scored_rows(120, most_copies=3)
    expected_points, expected_thresholds = [], []
    for group in MARGIN_DISTRIBUTIONS:
        examples = expand_examples(rows, group)
        num_positives = sum(label for _, label in examples)
        candidates = []
        for point_no, threshold in enumerate(
            sorted({margin for margin, _ in examples}, reverse=True), 1
        ):
            flagged = [label for margin, label in examples if margin >= threshold]
            expected_points.append(
                (group, point_no, threshold, sum(flagged), len(flagged) - sum(flagged))
            )
            candidates.append(
                (2 * sum(flagged) / (len(flagged) + num_positives), threshold)
            )
        expected_thresholds.append((group, *max(candidates)))
    curve = metrics.compute_roc_points(scored(spark, rows), ["part"])
    assert_same_rows(
        curve.select("part", "point_no", "margin", "true_hits", "false_hits"),
        expected_points,
    )
    best = metrics.find_best_threshold(scored(spark, rows), ["part"])
    assert_same_rows(best.select("part", "f1", "cut_margin"), expected_thresholds)
