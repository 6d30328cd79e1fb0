"""Tests for cleaning, tokenization and n-grams on synthetic, often deliberately malformed text."""

import itertools
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, element_at, explode, rand, regexp_replace, struct

from commentlab.functions import ngrams, text
from commentlab.functions.binding import bind
from commentlab.operators.term_counts import explode_ngram_lists, explode_ngrams
from commentlab.sources.tables import create_small_dataframe
from tests import brute_force
from tests.sample_site import EDGE_CASE_BODIES
from tests.support import assert_same_rows

# Each case is (input text, expected tokens, expected bigrams, expected trigrams).
EXAMPLES = [
    ("??Tea!!", "? ? tea ! !", "", ""),
    ("  one\ttwo \n three ", "one two three", "one_two two_three", "one_two_three"),
    ("**x>>y** ..a..b", "x>>y . . a..b", "", ""),
    (
        "We don't- know, it's late.",
        "we don't know , it's late .",
        "we_don't don't_know it's_late",
        "we_don't_know",
    ),
    ("ask (/u/Ann) now", "ask u/ann now", "ask_u/ann u/ann_now", "ask_u/ann_now"),
    ("[the post](https://example.com)!", "the post !", "the_post", ""),
    ("https://www.example.com", "", "", ""),
    ("[a](x) and [b](y)", "a](x and b", "a](x_and and_b", "a](x_and_b"),
    ("[a](x) keep me (aside) end", "a end", "a_end", ""),
    ("awww so cute", "a cute", "a_cute", ""),
    ("go to HTTP://example.com, now", "go to now", "go_to to_now", "go_to_now"),
    ("'hello' dogs'", "'hello' dogs'", "'hello'_dogs'", ""),
    ("'!a b!'", "! 'a b' !", "'a_b'", ""),
    ("!'", "' !", "", ""),
    ("dogs’ it’s", "dogs it’s", "dogs_it’s", ""),
    ("a - b", "a b", "a_b", ""),
    ("a,b c", "a,b c", "a,b_c", ""),
    ("_a_ b_c", "a b_c", "a_b_c", ""),
    ("$5 100% 3.14", "5 100 3.14", "5_100 100_3.14", "5_100_3.14"),
    ("nice :) ok", "nice : ok", "", ""),
    ("ÉTÉ\xa0Straße", "été straße", "été_straße", ""),
    ("ΟΔΟΣ İz", "οδος i̇z", "οδος_i̇z", ""),
    ("&gt; quoted &amp; more", "gt ; quoted amp ; more", "quoted_amp", ""),
    ("", "", "", ""),
]

TEXT_FRAGMENTS = [
    *"aB7 '!.,?;:[]()_-*/\n\t\x1f\x85\xa0 ​́É½😂𝒜",
    "](",
    "www",
    "https://",
]


def evaluate(spark, texts, column_fn):
    df = create_small_dataframe(
        spark, list(enumerate(texts)), "number int, text string"
    )
    return [
        value
        for _, value in sorted(df.select("number", column_fn(col("text"))).collect())
    ]


def all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("body, tokens, bigrams, trigrams", EXAMPLES)
def test_term_list_matches_examples(spark, body, tokens, bigrams, trigrams):
    unigrams = [
        token for token in tokens.split() if token not in brute_force.PUNCTUATION
    ]
    expected = tokens.split() + unigrams + bigrams.split() + trigrams.split()
    assert evaluate(spark, [body], ngrams.term_list) == [expected]


@pytest.mark.parametrize("function", [text.clean, text.tokens_of, ngrams.term_list])
def test_null_input_returns_null(spark, function):
    assert evaluate(spark, [None], function) == [None]


def test_cleaning_does_not_trim_and_preserves_spaces_around_removed_urls(spark):
    assert evaluate(spark, [" A\n\nwww.example.org b\t"], text.clean) == [" a  b "]


def test_whitespace_matches_unicode_definition(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    results = evaluate(spark, characters, text.collapse_whitespace)
    assert [result == " " for result in results] == [
        char.isspace() for char in characters
    ]


def test_strip_link_targets_matches_greedy_regex_on_all_short_texts(spark):
    texts = all_strings("[]()a", 7)
    expected = evaluate(
        spark, texts, lambda t: regexp_replace(t, r"(\[.*\])(\(.*\))", "$1")
    )
    assert evaluate(spark, texts, text.strip_link_targets) == expected


def test_tokens_match_brute_force_on_all_short_texts(spark):
    texts = all_strings("a'!* 𝒜", 6)
    expected = list(map(brute_force.tokens, texts))
    assert evaluate(spark, texts, text.tokenize) == expected
    assert evaluate(spark, texts, text.has_tokens) == list(map(bool, expected))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=40
    )
)
def test_terms_match_brute_force_on_random_texts(spark, texts):
    results = evaluate(
        spark,
        texts,
        lambda t: struct(ngrams.term_list(t), ngrams.extract_distinct_terms(t)),
    )
    for body, (terms, distinct_terms) in zip(texts, results):
        assert terms == brute_force.terms(body)
        assert sorted(distinct_terms) == sorted(set(terms))


def test_adversarial_inputs_tokenize_in_linear_time(spark):
    fragments = ["[", "](", "[](", "[a] ", "'", "!'", "*", "a*", " ", "w", "\n"]
    texts = [f"[) {fragment * 200_000} ' end" for fragment in fragments]
    start_time = time.monotonic()
    last_tokens = evaluate(spark, texts, lambda t: element_at(text.tokens_of(t), -1))
    assert last_tokens == ["end"] * len(fragments)
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    "max_order, phrases",
    [
        (1, []),
        (2, ["a_b", "b_c", "c_d"]),
        (4, ["a_b", "b_c", "c_d", "a_b_c", "b_c_d", "a_b_c_d"]),
    ],
)
def test_term_list_respects_max_order(spark, max_order, phrases):
    (terms,) = evaluate(spark, ["a b c d!"], lambda t: ngrams.term_list(t, max_order))
    assert terms == [*"abcd!", *"abcd", *phrases]


def test_explode_ngrams_and_ngram_lists_match_brute_force(spark):
    bodies = create_small_dataframe(
        spark, list(enumerate(EDGE_CASE_BODIES)), "number int, body string"
    )
    expected = [
        (index, order, ngram)
        for index, body in enumerate(EDGE_CASE_BODIES)
        for order in ngrams.ORDERS
        for ngram in brute_force.ngrams(body or "", order)
    ]
    assert_same_rows(explode_ngrams(bodies), expected)
    assert_same_rows(
        explode_ngram_lists(bodies).select("number", "n", explode("ngrams")), expected
    )


def test_bind_evaluates_expression_once(spark):
    assert (
        spark.range(1).select(bind(rand(), lambda value: value - value)).first()[0] == 0
    )
