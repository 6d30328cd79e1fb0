"""N-gram and term extraction.

An n-gram is a sequence of adjacent words joined by ``_``. It never spans a punctuation token.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    concat,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from commentlab.functions.binding import bind
from commentlab.functions.text import PUNCTUATION, tokens_of

ORDERS = (1, 2, 3)
MAX_ORDER = ORDERS[-1]


def word_or_null(token: Column) -> Column:
    """Return the token, or null if it is punctuation.

    Every other token contains a letter, number or apostrophe, so it cannot be a substring of
    ``PUNCTUATION``.
    """
    return when(~lit(PUNCTUATION).contains(token), token)


def extend(ngram: Column, word: Column) -> Column:
    """Append a word to an n-gram. Nulls propagate, which ends n-grams at punctuation."""
    return concat(ngram, lit("_"), word)


def ngrams_by_order(tokens: Column, max_order: int = MAX_ORDER) -> Column:
    """Return ``[unigrams, bigrams, ...]`` up to ``max_order``, in text order with duplicates."""
    return _build_from_positional_ngrams(
        tokens, max_order, lambda arrays: array(*map(array_compact, arrays))
    )


def term_list(text: Column, max_order: int = MAX_ORDER) -> Column:
    """Return the tokens of raw text followed by its n-grams, or null for null input.

    Each word appears twice and each punctuation token once, so punctuation is also a feature.
    """
    return bind(tokens_of(text), lambda tokens: terms_from_tokens(tokens, max_order))


def terms_from_tokens(tokens: Column, max_order: int = MAX_ORDER) -> Column:
    """Like ``term_list``, but for an already tokenized column."""
    ngrams = _build_from_positional_ngrams(
        tokens, max_order, lambda arrays: array_compact(concat(*arrays))
    )
    return concat(tokens, ngrams)


def extract_lookup_terms(text: Column) -> Column:
    """Extract terms from raw text cheaply, leaving in duplicates and nulls that lookups ignore."""

    def append_ngrams(tokens: Column) -> Column:
        return _build_from_positional_ngrams(
            tokens, MAX_ORDER, lambda arrays: concat(tokens, *arrays[1:])
        )

    return bind(tokens_of(text), append_ngrams)


def extract_distinct_terms(text: Column) -> Column:
    """Return the distinct terms in raw text, or an empty array for null input."""
    return coalesce(array_except(extract_lookup_terms(text), array(lit(None))), array())


def _build_from_positional_ngrams(
    tokens: Column, max_order: int, build: Callable[[list[Column]], Column]
) -> Column:
    """Call ``build`` with one array per order: the n-gram that starts at each token, or null."""
    if max_order < 1:
        raise ValueError(f"max_order must be at least 1, not {max_order}")

    def add_next_order(arrays: list[Column]) -> Column:
        if len(arrays) == max_order:
            return build(arrays)
        next_words = F.slice(arrays[0], len(arrays) + 1, size(arrays[0]))
        return bind(
            zip_with(arrays[-1], next_words, extend),
            lambda ngrams: add_next_order([*arrays, ngrams]),
        )

    return bind(transform(tokens, word_or_null), lambda words: add_next_order([words]))
