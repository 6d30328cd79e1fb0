"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string

from commentlab.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "x",
    "\x00 \u00a0 É é İ \u212a 😂",
    "a" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "scan identity node label bucket row size key lot copy copies weight score toxic variant cut"
    " repeats tokens places mentions personal_data finding digest tree n_words class_id"
).split()


def documents(spark, texts):
    """Create a documents DataFrame. IDs are zero-based indexes unless given as (id, text)."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def generate_words(seed, count, vocabulary=10**6):
    rng = random.Random(seed)
    digit_to_letter = str.maketrans(string.digits, "aeioubdklm")
    return [
        str(rng.randrange(vocabulary)).translate(digit_to_letter) for _ in range(count)
    ]


def generate_text(seed, count=60, vocabulary=10**6):
    return " ".join(generate_words(seed, count, vocabulary))


def normalised_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def verbatim_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
