"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import math

import pytest

from commentlab.llm.decontamination import (
    SHARD_BYTES,
    LeakThresholds,
    find_leaks,
    remove_leaks,
)
from commentlab.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    normalised_words,
    generate_text,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def brute_force_contamination(text, items, limits):
    words = normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, normalised_words(item)) for item_id, item in items
    ):
        min_length = min(
            limits.span_words, math.ceil(limits.item_share * len(item_words))
        )
        for length in range(max(min_length, 1), len(item_words) + 1):
            item_ngrams = set(sliding_windows(item_words, length))
            for start in (
                i
                for i, ngram in enumerate(sliding_windows(words, length))
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
                longest_match = max(longest_match, length)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        hit_positions,
        longest_match,
    )


@pytest.mark.parametrize(
    "limits, shard_bytes",
    [
        (LeakThresholds(), SHARD_BYTES),
        (LeakThresholds(6, 0.75), SHARD_BYTES),
        (LeakThresholds(7), 250),
    ],
    ids=["defaults", "coverage", "shards"],
)
def test_leaks_match_a_brute_force_search(spark, limits, shard_bytes):
    items = [(i, generate_text(-i, 4 + i, vocabulary=3)) for i in range(1, 20)]
    items += [
        (3, "x"),
        (None, "É é"),
        (30, None),
        (31, "..."),
        items[0],
        (32, items[5][1].upper()),
    ]
    texts = [
        generate_text(i, i, vocabulary=3 + i % 2) for i in range(160)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{first}, {second}" for (_, first), (_, second) in zip(items[:18], items[1:])
    ]
    docs = documents(spark, texts)
    rows = find_leaks(docs, benchmark(spark, items), limits, shard_bytes).collect()
    assert (
        len(rows) == len(texts)
        and 30 < sum(row.n_hit > 0 for row in rows) < len(rows) - 20
    )
    for row in rows:
        *expected, hit_positions, longest_match = brute_force_contamination(
            texts[row.doc_id], items, limits
        )
        assert [row.n_words, row.n_hit, row.item_ids] == expected
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions
        assert (
            longest_match <= row.longest_match <= max(longest_match, limits.span_words)
        )
        words = normalised_words(texts[row.doc_id])
        clean_words = [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert normalised_words(row.clean_text) == clean_words


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["one two", "three four"]).coalesce(1)
    leaks = find_leaks(docs, benchmark(spark, [(1, "one two three four")]))
    assert [row.n_hit for row in leaks.collect()] == [0, 0]
    assert "Exchange" not in get_executed_plan(leaks)


def test_removes_only_leaked_spans_and_mostly_contaminated_documents(spark):
    item = generate_text("item", 12)
    filler = generate_text("filler", 30_000)
    texts = [
        (1, f"{filler}: {item}!"),
        (2, f"so {item}"),
        (None, None),
        (3, "fine"),
        (3, "fine"),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "-1L AS n_chars"
    )
    clean_docs = remove_leaks(docs, benchmark(spark, [(1, item)]))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text", "n_chars", "scan"),
        [
            (1, f"{filler}: !", len(filler) + 3, "scan"),
            *((*row, -1, "scan") for row in texts[2:]),
        ],
    )


def test_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert collect_sorted_rows(
        remove_leaks(docs, benchmark(spark, []))
    ) == collect_sorted_rows(docs)
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "item")])).isEmpty()
