"""Text cleaning and tokenization for raw Markdown.

Saved classifiers depend on these rules, quirks included: changing a rule changes the extracted
terms. Every pattern runs in time linear in the input length, so text is never truncated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    collate,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from commentlab.functions.binding import bind

# Character sets and URL pattern that determine which terms are extracted.
PUNCTUATION = "!.,?;:"
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
ALNUM = r"\p{L}\p{N}"
URL_PATTERN = r"((https?://)?www.\S+)|(https?://\S+)"

# Matches any whitespace run except a single plain space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"

# Equivalent to the greedy (\[.*\])(\(.*\)), which takes up to cubic time on repeated brackets.
# Only the first "[" is tried, and each "](" scans for a ")" no further than the next "](".
_MARKDOWN_LINK_PATTERN = r"^([^\[]*+\[.*\])\((?>.*?(?:\)|\]\())(?<=\))(?:.*\))?"

_TOKEN_PATTERN = rf"[{ALNUM}'](?:[^ ]*[{ALNUM}'])?|[{PUNCTUATION}]"
_DETACHED_APOSTROPHES_PATTERN = rf"'(?<![{ALNUM}']')'*+(?![{ALNUM}])"


def lowercase(text: Column) -> Column:
    """Lowercase using full Unicode case mapping, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def strip_link_targets(text: Column) -> Column:
    """Replace ``[title](target)`` with ``[title]`` in single-line text.

    The match is greedy: it removes everything from the last link's ``(`` to the text's last ``)``.
    Earlier links keep their targets, and any text before a later ``)`` is lost.
    """
    return bind(
        text,
        lambda t: when(
            t.contains("]("), regexp_replace(t, _MARKDOWN_LINK_PATTERN, "$1")
        ).otherwise(t),
    )


def strip_urls(text: Column) -> Column:
    """Remove URLs. Any ``www`` starts a match, so ``awww so cute`` becomes ``a cute``."""

    def strip(t: Column) -> Column:
        may_contain_url = t.contains("www") | t.contains("://")
        return when(may_contain_url, regexp_replace(t, URL_PATTERN, "")).otherwise(t)

    return bind(text, strip)


def clean(text: Column) -> Column:
    """Lowercase, collapse whitespace, then strip link targets and URLs. Nulls are preserved."""
    return strip_urls(strip_link_targets(collapse_whitespace(lowercase(text))))


def split_words(cleaned: Column) -> Column:
    """Split cleaned text on spaces, dropping empty strings."""
    return array_remove(split(cleaned, " "), "")


def tokenize(cleaned: Column) -> Column:
    """Split cleaned text into word and punctuation tokens.

    A word's core, from its first to its last alphanumeric character, is left unchanged. Outside the
    core, each ``PUNCTUATION`` character becomes a separate token, apostrophes are attached to the
    core and all other characters are dropped.
    """
    return regexp_extract_all(
        bind(cleaned, _normalize_apostrophes), lit(_TOKEN_PATTERN), 0
    )


def has_tokens(cleaned: Column) -> Column:
    """Return whether ``tokenize`` would produce any tokens, without building them."""
    return cleaned.rlike(_TOKEN_PATTERN)


def tokens_of(text: Column) -> Column:
    """Clean and tokenize raw text."""
    return tokenize(clean(text))


def _normalize_apostrophes(cleaned: Column) -> Column:
    """Rewrite ``dogs!'`` as ``dogs'!`` so that every token is one contiguous match.

    Detached apostrophes are rare, so only text containing one is processed word by word.
    """
    rewritten = array_join(
        transform(split_words(cleaned), _reorder_word_apostrophes), " "
    )
    return when(cleaned.rlike(_DETACHED_APOSTROPHES_PATTERN), rewritten).otherwise(
        cleaned
    )


def _reorder_word_apostrophes(word: Column) -> Column:
    prefix = regexp_extract(word, rf"^([^{ALNUM}]*+)[{ALNUM}]", 1)
    core = regexp_extract(word, rf"[{ALNUM}](?:.*[{ALNUM}])?", 0)
    suffix = regexp_extract(word, rf"^(?:.*[{ALNUM}])?(.*)", 1)
    reordered = concat(
        translate(prefix, "'", ""),
        regexp_replace(prefix, "[^']", ""),
        core,
        regexp_replace(suffix, "[^']", ""),
        translate(suffix, "'", ""),
    )
    return when(word.contains("'"), reordered).otherwise(word)
