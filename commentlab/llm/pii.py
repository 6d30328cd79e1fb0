"""PII detection and redaction using fixed rules and context patterns bootstrapped from their matches.

A single pass extracts each text's *mentions*: rule matches plus any other identifier-like tokens.
A mention's *patterns* are the words just before and after it, and its character shape. Rule matches
and any caller-supplied entities seed a bootstrap over all mentions. The resulting trusted patterns
detect PII that the rules miss, such as a local phone number after "call me on", or a card number
directly following another number. Only the mentions are shuffled, as hashes.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    signum,
    struct,
    transform,
)

from commentlab.llm import columns
from commentlab.llm.arrays import decode_texts, get_text_buffers
from commentlab.llm.pii_bootstrap import BootstrapConfig, expand_seeds
from commentlab.llm.pii_rules import Span, rule_spans
from commentlab.sources.files import materialize_scratch_table

# An identifier has at least six characters, including a digit or "@". Short digit groups and a
# parenthesised area code form one identifier; a long digit sequence is matched separately.
_PREFILTER_BYTES = b"0123456789@"
_AREA_CODE_PATTERN = r"\([0-9]{1,5}\)[ -]?(?=[0-9])"
_DIGIT_GROUP_SEPARATOR_PATTERN = r"(?<![0-9]{9}) (?=[0-9]{2,8}(?![0-9]))"
_IDENTIFIER_PATTERN = re.compile(
    rf"(?<![\w.+@/-])(?:{_AREA_CODE_PATTERN})?(?=[\w.+/-]*?[0-9@])[\w+@]"
    rf"(?:[.+/-]*+[\w@]|(?<=[0-9])(?: ?{_AREA_CODE_PATTERN}|{_DIGIT_GROUP_SEPARATOR_PATTERN}))*+"
)
_CHARACTER_CLASSES = str.maketrans(
    string.digits + string.ascii_letters, "9" * 10 + "a" * 52
)
_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_WORD_PATTERN = re.compile(r"\w+")
_CONTEXT_CHARS = 80
_CONTEXT_WORDS = 3

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_MENTION_TYPE = pa.struct(
    [*_SPAN_TYPE, ("instance", pa.int64()), ("patterns", pa.list_(pa.int64()))]
)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``rule_spans`` and ``learned_spans`` for every input row.

    ``entities`` (``text``, ``kind``) supplies extra seeds, such as a few employee IDs, and may
    introduce new kinds. Entities are matched case-insensitively; rows with a null are ignored.

    A span is a ``kind`` with a ``start`` and an exclusive ``end`` in code points. Learned spans are
    sorted by start and never overlap rule spans. A null or empty text yields two empty lists.
    Rows with a null or duplicate id get the spans of their own text. Without seeds, no spans are
    learned.
    """
    scanned = _scan_mentions(docs)
    rule_mentions = F.filter("mentions", lambda mention: mention.kind.isNotNull())
    spans = transform(
        rule_mentions, lambda mention: mention.dropFields("instance", "patterns")
    )
    return (
        scanned.select("row", spans.alias("rule_spans"))
        .join(_find_learned_spans(scanned, config, entities), "row", "left")
        .select(
            "row.doc_id",
            "rule_spans",
            coalesce("finding", array()).alias("learned_spans"),
        )
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder, and new rule matches exposed by redaction are replaced
    too. All rows and columns are preserved. Rows without spans, including null texts, are unchanged.
    """
    temp_col = columns.get_unique_column_name(docs, "personal_data")
    learned = materialize_scratch_table(
        _find_learned_spans(_scan_mentions(docs), config, entities).select(
            "row.*", "finding"
        )
    )
    redacted = columns.make_text_udf(_redact, pa.string())("text", temp_col)
    redacted_docs = columns.attach(docs, learned, temp_col).withColumn(
        temp_col, redacted
    )
    return columns.with_rewritten_text(redacted_docs, col(temp_col)).drop(temp_col)


def _scan_mentions(docs: DataFrame) -> DataFrame:
    row_key = struct("doc_id", columns.text_digest().alias("digest"))
    mentions = columns.make_text_udf(_extract_mentions, pa.list_(_MENTION_TYPE))("text")
    return materialize_scratch_table(
        docs.select(row_key.alias("row"), mentions.alias("mentions"))
    )


def _find_learned_spans(
    scanned: DataFrame, config: BootstrapConfig, entities: DataFrame | None
) -> DataFrame:
    mentions = scanned.select("row", inline("mentions"))
    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    seeds = mentions.filter(col("kind").isNotNull()).select("instance", "kind")
    if entities is not None:
        instance = columns.make_text_udf(_hash_mentions, pa.int64())("text")
        seeds = seeds.union(
            entities.select("text", "kind").dropna().select(instance, "kind")
        )
    labelled = expand_seeds(materialize_scratch_table(edges), seeds, config)
    learned = (
        mentions.filter(col("kind").isNull()).drop("kind").join(labelled, "instance")
    )
    spans = collect_set(struct("kind", "start", "end"))
    sorted_spans = array_sort(spans, lambda a, b: signum(a.start - b.start).cast("int"))
    return learned.groupBy("row").agg(sorted_spans.alias("finding"))


def _extract_mentions(texts: pa.Array) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    for row_index, text in _prefilter_texts(texts):
        spans = rule_spans(text)
        mentions[row_index] = [
            (
                kind,
                start,
                end,
                _hash_mention(text[start:end]),
                _extract_context_patterns(text, start, end),
            )
            for kind, start, end in [*spans, *_find_unmatched_identifiers(text, spans)]
        ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _hash_mentions(texts: pa.Array) -> pa.Array:
    return pa.array(map(_hash_mention, decode_texts(texts)), pa.int64())


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for texts with a digit or "@".

    Other texts cannot contain a mention, so they are not decoded.
    """
    offsets, data = get_text_buffers(texts)
    byte_mask = bytes(data).translate(
        bytes(code in _PREFILTER_BYTES for code in range(256))
    )
    match_offsets = np.flatnonzero(np.frombuffer(byte_mask, bool))
    row_indices = np.flatnonzero(np.diff(np.searchsorted(match_offsets, offsets)))
    return zip(row_indices.tolist(), decode_texts(texts.take(row_indices)))


def _find_unmatched_identifiers(
    text: str, spans: list[Span]
) -> Iterator[tuple[None, int, int]]:
    """Yield the identifiers found in the gaps between rule spans."""
    cursor = 0
    for start, end in [*sorted(span[1:] for span in spans), (len(text), len(text))]:
        for match in _IDENTIFIER_PATTERN.finditer(text, cursor, start):
            if len(match[0]) >= _MIN_IDENTIFIER_CHARS:
                yield None, *match.span()
        cursor = max(cursor, end)


def _extract_context_patterns(text: str, start: int, end: int) -> list[int]:
    """Hash a mention's patterns: 1-3 words before, 1-3 after, one on each side, and its shape."""
    before = _CONTEXT_WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARS].lower())
    lengths = range(1, _CONTEXT_WORDS + 1)
    contexts = [
        ([*before[-length:], "*"], ["*", *after[:length]]) for length in lengths
    ]
    patterns = {" ".join(words) for pair in contexts for words in pair}
    patterns.add(" ".join([*before[-1:], "*", *after[:1]]))
    patterns.add(_get_mention_shape(text[start:end]))
    return sorted(map(_hash, patterns - {"*"}))


def _get_mention_shape(mention: str) -> str:
    """Return the mention's character classes and the rules it fully matches.

    Including the rules stops valid card numbers from generalising to any 16-digit number.
    """
    matched_kinds = [
        kind for kind, start, end in rule_spans(mention) if end - start == len(mention)
    ]
    return f"{mention.translate(_CHARACTER_CLASSES)} {matched_kinds}"


def _hash_mention(mention: str) -> int:
    return _hash(mention.lower())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - 2**63


def _redact(texts: pa.Array, learned: pa.Array) -> pa.Array:
    redacted = [None] * len(texts)
    for row_index, text in _prefilter_texts(texts):
        spans = rule_spans(text) + [
            tuple(span.values()) for span in learned[row_index].as_py() or []
        ]
        while spans:
            redacted[row_index] = text = _replace_spans(text, spans)
            spans = rule_spans(text)
    return pa.array(redacted, pa.string())


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
