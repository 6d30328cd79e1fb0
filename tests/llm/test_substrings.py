"""Check substring deduplication against a brute-force reference implementation."""

import pytest

from commentlab.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    verbatim_words,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows


def brute_force_dedup(rows, window_size):
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in sliding_windows(verbatim_words(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = verbatim_words(text), set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


@pytest.mark.parametrize(
    "length, layout",
    [(13, {}), (1, {}), (9, {"shard_bytes": 8_000, "fan_out": 3})],
    ids=["defaults", "single words", "three steps"],
)
def test_deduplication_matches_brute_force(spark, length, layout):
    passage = generate_text("passage", 20)
    texts = [
        generate_text(i, i, vocabulary=2) for i in range(150)
    ] + EDGE_CASE_TEXTS * 2
    texts += [f"{generate_text(i, 5)}\n{passage}\t{passage}" for i in range(80)]
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    rows += [
        (2**63 - 1, passage),
        (-(2**63), "z " * 40),
        (600, "z " * 14),
        (None, passage),
    ]
    rows += [
        (700, generate_text("twin")),
        (700, generate_text("twin")),
        (700, f"{passage} {generate_text('twin')}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = [
        (
            *row[:3],
            [i for span in row.removed for i in range(*span)],
            verbatim_words(row.kept_text),
        )
        for row in remove_repeated_passages(docs_df, length, **layout).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, length))


def test_merges_adjacent_spans_and_preserves_remaining_whitespace(spark):
    docs_df = documents(spark, ["a b c x d e f", "Hi,\n\na b  c d e f\tBye", None])
    assert_same_rows(
        remove_repeated_passages(docs_df, 3).select("doc_id", "removed", "kept_text"),
        [(0, [], "a b c x d e f"), (1, [(1, 7)], "Hi,\n\n\tBye"), (2, [], None)],
    )


def test_deduplicates_long_documents_without_truncation(spark):
    long_text = generate_text("book", 200_000)
    docs_df = documents(spark, [long_text[-500:], long_text, long_text])
    n_removed = dict(
        remove_repeated_passages(docs_df).select("doc_id", "n_removed").collect()
    )
    assert n_removed[0] == 0 and 60 < n_removed[1] < 90 and n_removed[2] == 200_000


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
