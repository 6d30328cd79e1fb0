"""Tests for mix targets against a reference budget allocation, and for systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest

from commentlab.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from commentlab.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, verbatim_words, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

SOURCE_SIZES = {
    "hot": 900,
    "Zed": 40,
    "a": 3,
    "é": 120,
    "😂": 60,
    "\uffff": 9,
    "": 25,
    None: 70,
}


def corpus(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )


def make_weights_df(spark, weights):
    return create_small_dataframe(spark, weights, "source string, weight double")


def redistribute_budget(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: budget_per_weight * weights.get(source, 0) for source in sizes
        } | capped
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in sizes
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    records = [("w " * int(rng.paretovariate(1.5) * 5), source) for source in sources]
    records += [(text, "Zed") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("w " * 90_000, "hot"),
    ]
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(records)]
    return [
        *indexed_rows,
        *[indexed_rows[0]] * 30,
        (None, "no id", "a"),
        (1, "a second text", "é"),
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, rows):
    expected_order = ["", "Zed", "a", "hot", "wordless", "é", "\uffff", "😂", None]
    weights = assign_cyclic_weights(corpus(spark, rows), (5, 2, 1))
    assert_same_rows(weights, zip(expected_order, [5.0, 2.0, 1.0] * 3))


@pytest.mark.parametrize(
    "recipe", [MixConfig(), MixConfig(0.1, 1.5, seed=1), MixConfig(5, 2)], ids=str
)
def test_sampled_source_sizes_are_within_one_document_of_target(spark, rows, recipe):
    weights = {"hot": 1.0, "Zed": 5.0, "a": 2.0, "é": 0.01, None: 3.0, "wordless": 4.0}
    weight_rows = [*weights.items(), ("😂", 0.0), ("", None), ("unknown", 9.0)]
    plan = plan_mix(
        corpus(spark, rows), make_weights_df(spark, weight_rows), recipe
    ).collect()
    doc_sizes = [
        (doc_id, source, len(verbatim_words(text))) for doc_id, text, source in rows
    ]
    assert Counter(row[:3] for row in plan) == Counter(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in redistribute_budget(
        sizes, weights, recipe.budget, recipe.max_epochs
    ).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row[3:5] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_mix_matches_plan_in_any_row_order_and_preserves_columns(spark, rows):
    weights = make_weights_df(spark, [(source, 1.0) for source in SOURCE_SIZES])
    plan = plan_mix(corpus(spark, rows), weights).filter("copies > 0")
    shuffled = with_conflicting_columns(corpus(spark, rows[::-1]).repartition(5))
    mixed = mix(shuffled, weights)
    assert mixed.columns == [*shuffled.columns, "copy_"]
    expected = collect_sorted_rows(plan.groupBy("doc_id").sum("copies"))
    assert_same_rows(mixed.groupBy("doc_id").count(), expected)
    assert (
        collect_sorted_rows(
            mix(shuffled, weights, MixConfig(seed=1)).groupBy("doc_id").count()
        )
        != expected
    )


def test_empty_input_produces_empty_mix(spark):
    empty_df = corpus(spark, [])
    assert mix(empty_df, assign_cyclic_weights(empty_df, (1,))).isEmpty()
