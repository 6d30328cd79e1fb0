"""Predicates on the raw comment body for filtering out sarcasm and quotes."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Literal, case-sensitive markers for sarcasm and a leading quote.
SARCASM_MARKER = "/s"
QUOTE_MARKER = "&gt"

_STANDALONE_SARCASM_PATTERN = (
    rf"{SARCASM_MARKER}(?<![^ \t\n\r]{SARCASM_MARKER})(?![A-Za-z0-9])"
)


def is_sarcastic(body: Column) -> Column:
    """Return whether the body contains the sarcasm marker, even inside a path or URL."""
    return body.contains(SARCASM_MARKER)


def is_quote(body: Column) -> Column:
    """Return whether the body starts with an escaped Markdown quote."""
    return body.startswith(QUOTE_MARKER)


def is_scorable(body: Column) -> Column:
    """Return whether the body is non-null and neither sarcasm nor a quote. Never returns null."""
    return body.isNotNull() & ~is_sarcastic(body) & ~is_quote(body)


def get_filter_reason(body: Column) -> Column:
    """Return the reason ``is_scorable`` rejects a body, or ``kept``.

    Standalone sarcasm tags are reported separately from incidental ``/s`` matches.
    """
    has_sarcasm_tag = body.rlike(_STANDALONE_SARCASM_PATTERN)
    return (
        when(body.isNull(), "null_body")
        .when(is_quote(body), "quote")
        .when(
            is_sarcastic(body),
            when(has_sarcasm_tag, "sarcasm_tag").otherwise("other_slash_s"),
        )
        .otherwise("kept")
    )
