"""Tests for the edit embedding and its near-duplicate classes, checked against exact edit distances."""

import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from commentlab.llm.edit_distance import bounded_edit_distance
from commentlab.llm.edit_embedding import EditEmbedding
from commentlab.llm.fingerprints import Fingerprinter, fingerprint_similarity
from commentlab.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SHORT_TEXTS = st.lists(
    st.sampled_from([*"ab😂\x00", "a" * 17, "ab" * 9]), max_size=8
).map("".join)


def edited(seed, text, num_edits):
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        insert, skip = rng.choice([("é", 0), ("", 1), ("😂", 1)])
        text = text[:pos] + insert + text[pos + skip :]
    return text


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    code_points = np.array(list(map(ord, right)))
    row = offsets
    for i, code_point in enumerate(map(ord, left), 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != code_point))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def are_near_duplicates(left, right):
    max_distance = int(0.02 * max(len(left), len(right)))
    has_similar_length = abs(len(left) - len(right)) <= max_distance
    return (
        left == right
        or has_similar_length
        and edit_distance(left, right) <= max_distance
    )


def agreement(left_texts, right_texts):
    embedding = EditEmbedding(walks=4, samples=96, seed=0)
    return (embedding.embed(left_texts) == embedding.embed(right_texts)).mean()


def test_embedding_is_independent_of_batch():
    texts = [generate_text(i, i * 3) for i in range(40)]
    batch_embeddings = EditEmbedding(2, 24, seed=1).embed(texts)
    for text, expected in zip(texts, batch_embeddings):
        assert (EditEmbedding(2, 24, seed=1).embed([text])[0] == expected).all()


def test_similarity_decreases_with_edit_count():
    texts = [generate_text(seed, 300) for seed in range(30)]
    scores = [
        agreement(
            texts, [edited(seed, text, num_edits) for seed, text in enumerate(texts)]
        )
        for num_edits in (0, 1, 10, 100)
    ]
    assert (
        scores == sorted(scores, reverse=True) and scores[0] == 1 and scores[1] > 0.93
    )
    assert agreement(texts, texts[::-1]) < 0.2 < scores[-1]


def test_samples_cover_a_long_text_evenly():
    prefix, suffix, other_suffix = (generate_text(seed, 10_000) for seed in range(3))
    assert agreement([prefix + suffix], [prefix + other_suffix]) == pytest.approx(
        0.57, abs=0.15
    )


def test_walks_resynchronize_after_a_shift():
    texts = [generate_text(seed, 2_000) for seed in range(50)]
    assert agreement(texts, [f"!{text}" for text in texts]) > 0.9


def test_similarity_is_fraction_of_matching_digits(spark):
    pairs = [
        (None, ""),
        ("a", "b"),
        (generate_text(1), generate_text(1)),
        (generate_text(1), edited(1, generate_text(1), 9)),
    ]
    fingerprinter = Fingerprinter()
    df = create_small_dataframe(spark, pairs, "a string, b string")
    df = df.select(
        fingerprinter.fingerprint("a").alias("a"),
        fingerprinter.fingerprint("b").alias("b"),
    )
    rows = df.withColumn("share", fingerprint_similarity(col("a"), col("b"))).collect()
    assert [row.a == row.b for row in rows] == [True, False, True, False]
    for left, right, similarity in rows:
        assert similarity == pytest.approx(
            sum(map(str.__eq__, left, right)) / len(left)
        )


@settings(max_examples=1_000, deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_bounded_edit_distance_is_exact_within_limit(left, right):
    exact = int(edit_distance(left, right))
    assert (
        bounded_edit_distance(left, right, exact)
        == bounded_edit_distance(left, right, 200)
        == exact
    )
    assert not exact or bounded_edit_distance(left, right, exact - 1) is None


def test_bounded_edit_distance_is_near_linear_on_long_texts():
    text = generate_text(1, 300_000)
    other = generate_text(2, 150_000)
    limit = len(text) // 50
    start_time = time.process_time()
    assert (
        bounded_edit_distance(text, text.replace(" ", "😂", 150) + "é" * 50, limit)
        == 200
    )
    assert bounded_edit_distance(text, text[: -len(other)] + other, limit) is None
    assert time.process_time() - start_time < 10


def test_edit_distance_is_limited_to_near_duplicates_and_treats_null_as_empty(spark):
    text = generate_text(1, 100)
    pairs = [(None, "", 0), ("", None, 0), ("a", None, None), (text, f"é{text}😂", 2)]
    pairs += [(text, generate_text(2, 100), None)]
    df = create_small_dataframe(spark, pairs, "a string, b string, distance int")
    distance = Fingerprinter().edit_distance(col("a"), col("b"))
    assert_same_rows(df.withColumn("distance", distance), pairs)


def test_classes_match_exact_edit_distance_clustering(spark):
    bases = [generate_text(seed, 40 + 10 * seed) for seed in range(8)]
    texts = [
        edited(num_edits, base, num_edits)
        for base in bases
        for num_edits in (0, 0, 1, 2, 3, 25)
    ]
    texts += [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1]]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if are_near_duplicates(texts[a] or "", texts[b] or "")
    ]
    expected = find_connected_components(range(len(texts)), edges)
    sizes = Counter(expected.values())
    assert_same_rows(
        Fingerprinter().classes(with_conflicting_columns(documents(spark, texts))),
        [(doc_id, class_id, sizes[class_id]) for doc_id, class_id in expected.items()],
    )


def test_empty_input_produces_no_fingerprints(spark):
    assert (
        documents(spark, []).select(Fingerprinter().fingerprint("text")).collect() == []
    )


def test_join_recall_is_at_least_90_percent_with_scattered_deletions(spark):
    originals = [generate_text(seed, 200) for seed in range(100)]
    near_duplicates = [
        "".join(c for pos, c in enumerate(text, 1) if pos % 100) for text in originals
    ]
    classes = Fingerprinter().classes(documents(spark, originals + near_duplicates))
    matches = classes.filter("class_id <> doc_id").collect()
    assert len(matches) >= 90
    assert all(row.class_id == row.doc_id - len(originals) for row in matches)
