"""Test reports against hand-computed results on a small synthetic dataset."""

import math

import pytest

from commentlab.plans.catalog import get_named_queries
from tests import sample_site
from tests.sample_site import comment, label
from tests.support import assert_same_rows

QUERIES = get_named_queries()
LOG_THREE = math.log(3)

# Each current classifier predicts probability 3/4 if its term is present and 1/4 otherwise.
# The previous model version always predicts 1/2.
TABLES = {
    "saved_models": [
        {"model_id": 1, "polarity": "positive", "intercept": 0.0, "threshold": 0.5},
        {
            "model_id": 2,
            "polarity": "positive",
            "intercept": -LOG_THREE,
            "threshold": 0.6,
        },
        {
            "model_id": 3,
            "polarity": "negative",
            "intercept": -LOG_THREE,
            "threshold": 0.6,
        },
    ],
    "model_terms": [
        {"model_id": 2, "term": "good", "weight": 2 * LOG_THREE},
        {"model_id": 3, "term": "bad", "weight": 2 * LOG_THREE},
    ],
    "comments": [
        comment("a", "good", thread_id="t", author_flair="Port", score=1),
        comment(
            "b", "bad", thread_id="t", author_flair=" port", score=1, parent_id="a"
        ),
        comment("c", "good", thread_id="u", created_utc=86_400, parent_id="a"),
        comment(
            "d", "Good  [x](y) www.z.org", created_utc=86_400, parent_id="b", forum="f"
        ),
        comment("e", "good /s", thread_id="t", parent_id="a"),
        comment("f", "so bad", created_utc=31 * 86_400, parent_id="e"),
    ],
    "comment_labels": [
        *[label("a", "1")] * 9,
        label("a", "0"),
        *[label("b", "-1")] * 2,
    ],
    "submissions": [{"id": "t", "title": "Title", "retrieved_on": 1, "score": 7}],
}
FLAG_COUNT_COLUMNS = "comments, pos_comments, neg_comments"

# Maps each query name to (filter predicate, select expressions, expected rows).
CASES = {
    "cleaning_steps": (
        "id = 'd'",
        "lowered, evened, unlinked, cleaned, words",
        [
            (
                "good  [x](y) www.z.org",
                "good [x](y) www.z.org",
                "good [x] www.z.org",
                "good [x] ",
                ["good", "[x]"],
            )
        ],
    ),
    "cleaning_loss_report": (
        "true",
        "*",
        [("f", 1, 21, 1, 3, 1, 9, 0), (None, 5, 24, 0, 0, 0, 0, 0)],
    ),
    "label_join_audit": (
        "true",
        "*",
        [("a", "label_repeated", 10, 1, 10), ("b", "label_repeated", 2, 1, 2)],
    ),
    "label_conflicts": ("true", "*", [("a", "label", 9, 0, 1)]),
    "label_agreement": ("true", "*", [("label", 2, 12, 10 / 12, 74 / 132, 36 / 58)]),
    "label_balance": (
        "target = 'label'",
        "label_class, corpus_rows, distinct_comments, class_share, dropped_rows",
        [
            ("positive", 9, 1, 0.75, 0),
            ("neutral", 1, 1, 1 / 12, 0),
            ("negative", 2, 1, 1 / 6, 0),
        ],
    ),
    "vocabulary_coverage": (
        "true",
        "*",
        [("1970-01", 4, 6, 3, 0.5, 1), ("1970-02", 1, 3, 0, 0.0, 1)],
    ),
    "vocabulary_size_by_min_rows": (
        "min_rows IN (2, 10, 20)",
        "*",
        [(2, 2, 12, 0), (10, 1, 10, 2), (20, 0, 0, 12)],
    ),
    "confusion_matrix": (
        "true",
        "model_id, tp, fp, fn, tn, precision, f1",
        [
            (1, 0, 0, 9, 3, None, 0.0),
            (2, 9, 1, 0, 2, 0.9, 18 / 19),
            (3, 2, 0, 0, 10, 1.0, 1.0),
        ],
    ),
    "calibration_table": (
        "model_id = 2",
        "bin_no, examples, true_rows, true_share, round(mean_probability,6), round(brier,6)",
        [(7, 10, 9, 0.9, 0.75, 0.1125), (2, 2, 0, 0.0, 0.25, 0.0625)],
    ),
    "worst_errors": (
        "true",
        "model_id, kind, place, id, round(probability,6)",
        [(1, "miss", 1, "a", 0.5), (2, "false_alarm", 1, "a", 0.75)],
    ),
    "model_version_changes": (
        "true",
        "new_model_id, old_model_id, old_flag, new_flag, comments, round(max_shift,6)",
        [(2, 1, 0, 1, 3, 0.25), (2, 1, 0, 0, 2, 0.25)],
    ),
    "sentiment_by_day": (
        "true",
        f"string(created_day), {FLAG_COUNT_COLUMNS}, pos_share",
        [
            ("1970-01-01", 2, 1, 1, 0.5),
            ("1970-01-02", 2, 2, 0, 1.0),
            ("1970-02-01", 1, 0, 1, 0.0),
        ],
    ),
    "sentiment_by_flair": (
        "true",
        f"flair, {FLAG_COUNT_COLUMNS}, net_share",
        [("port", 2, 1, 1, 0.0), (None, 3, 2, 1, 1 / 3)],
    ),
    "sentiment_by_thread": (
        "true",
        f"thread_id, title, submission_score, {FLAG_COUNT_COLUMNS}",
        [("t", "Title", 7, 2, 1, 1), ("u", None, None, 1, 1, 0)],
    ),
    "sentiment_by_votes": (
        "votes IS NOT NULL",
        f"kind, votes, {FLAG_COUNT_COLUMNS}",
        [("comment", 1, 2, 1, 1), ("submission", 7, 2, 1, 1)],
    ),
    "sentiment_of_replies": (
        "true",
        f"parent_pos, parent_neg, {FLAG_COUNT_COLUMNS}",
        [(1, 0, 2, 1, 1), (0, 1, 1, 1, 0)],
    ),
    # Comment c is unlabeled but excluded because it has the same body as labeled comment a.
    "comments_to_label": (
        "true",
        "polarity, place, id",
        [
            ("positive", 1, "d"),
            ("positive", 2, "f"),
            ("negative", 1, "f"),
            ("negative", 2, "d"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_site(spark, tmp_path_factory):
    return sample_site.write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(spark, tiny_site, name):
    predicate, select_exprs, expected = CASES[name]
    report = QUERIES[name](spark, tiny_site)
    assert_same_rows(
        report.filter(predicate).selectExpr(*select_exprs.split(", ")), expected
    )
