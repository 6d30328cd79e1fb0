"""Tests for vocabulary fitting and feature vectorization."""

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import col

from commentlab.operators import partitioning
from commentlab.operators.corpus import (
    TERMS_COLUMN,
    labeled_corpus,
    build_weighted_corpus,
)
from commentlab.operators.vocabulary import (
    MAX_TERMS,
    EmptyVocabularyError,
    Vocabulary,
    VocabularyConfig,
    corpus_term_counts,
    active_indices,
)
from commentlab.plans.features import binary_features
from commentlab.sources.tables import read_labels_and_comments, create_small_dataframe
from tests import sample_site
from tests.support import assert_same_rows, collect_sorted_rows


def make_corpus_df(spark, rows):
    return create_small_dataframe(
        spark, rows, f"{TERMS_COLUMN} array<string>, copies bigint"
    )


def test_minimum_applies_to_document_frequency_not_term_frequency(spark):
    corpus = make_corpus_df(
        spark,
        [
            (["ten", "nine"], 9),
            (["ten", "ten"], 1),
            (["once"] * 50, 1),
            (None, 20),
            ([], 20),
        ],
    )
    assert_same_rows(
        VocabularyConfig().rank(corpus_term_counts(corpus)), [("ten", 0, 10, 11)]
    )


def test_terms_are_sorted_by_frequency_then_code_point(spark):
    corpus = make_corpus_df(spark, [(["𝒜", "ｚ", "b", "a", "z", "z"], 10)])
    assert VocabularyConfig().learn(corpus).terms == ("z", "a", "b", "ｚ", "𝒜")
    assert VocabularyConfig(max_terms=2).learn(corpus).terms == ("z", "a")


@pytest.mark.parametrize("max_terms", [1, 37, 500, 5_000])
def test_pruning_for_large_inputs_keeps_the_same_terms(spark, monkeypatch, max_terms):
    rows = [(f"t{n}", 5 + n % 20, 10 + 100_000 // (n + 1)) for n in range(2_000)]
    counts = create_small_dataframe(
        spark, rows, "term string, doc_freq bigint, term_freq bigint"
    )
    config = VocabularyConfig(max_terms=max_terms)
    unpruned = collect_sorted_rows(config.rank(counts))
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    assert collect_sorted_rows(config.rank(counts)) == unpruned
    assert len(unpruned) == min(max_terms, 1_500)


def test_vocabulary_matches_spark_ml_count_vectorizer(spark, small_tables):
    tables = read_labels_and_comments(spark, small_tables)
    corpus = labeled_corpus(*tables).filter(col(TERMS_COLUMN).isNotNull())
    reference_model = CountVectorizer(inputCol=TERMS_COLUMN, minDF=10, binary=True).fit(
        corpus
    )
    assert sorted(
        VocabularyConfig().learn(build_weighted_corpus(*tables)).terms
    ) == sorted(reference_model.vocabulary)


def test_vectorize_encodes_known_terms_as_binary_features(spark):
    corpus = make_corpus_df(
        spark, [(["c", "a", "c", "new", None], 1), (["new"], 2), (None, 3)]
    )
    vectors = (
        Vocabulary(("a", "b", "c"))
        .vectorize(corpus, col(TERMS_COLUMN))
        .orderBy("copies")
    )
    assert [list(row.features.toArray()) for row in vectors.collect()] == [
        [1, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_vectorize_supports_max_vocabulary_size(spark):
    vocabulary = Vocabulary(tuple(f"é{i}" for i in range(MAX_TERMS)))
    corpus = make_corpus_df(spark, [([vocabulary.terms[-1], "é0"], 1)])
    vectors = vocabulary.vectorize(corpus, col(TERMS_COLUMN))
    assert vectors.select(active_indices("features")).first()[0] == [0, MAX_TERMS - 1]


def test_empty_vocabulary_error_reports_min_document_frequency(spark, tmp_path):
    data_dir = sample_site.write_tables(
        tmp_path, **sample_site.make_separable_data(rows_per_class=3)
    )
    with pytest.raises(EmptyVocabularyError, match="minimum of 10 rows"):
        binary_features(spark, data_dir)
