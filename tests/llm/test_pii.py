"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commentlab.llm.pii import find_personal_data, redact_personal_data
from commentlab.llm.pii_bootstrap import BootstrapConfig
from commentlab.llm.pii_rules import rule_spans
from commentlab.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    products = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(number))
    )
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


def collect_learned_spans(texts, pii_df):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in pii_df.collect()
        for span in row.learned_spans
    }


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+-_ (é٣a0",
    "b.c",
    "a@b.c",
    "1.2",
    "256",
    "0.0.0",
    "4111111111111111",
    "+12025550",
]

# Seed phone numbers bootstrap the pattern "ring me on", whose local numbers then bootstrap "my line is".
CHAINED_TEXTS = [
    f"{generate_text(n, 3)} ring me on +1 202 555 01{n:02} {generate_text(-n, 3)}"
    for n in range(1, 31)
]
CHAINED_TEXTS += [
    f"{generate_text(n, 3)} Ring me on: 555-01{n} {generate_text(-n, 3)}"
    for n in range(40, 50)
]
CHAINED_TEXTS += [
    f"{generate_text(n + 99, 3)} my line is 555-01{n} {generate_text(-n - 99, 3)}"
    for n in range(40, 51)
]
CHAINED_TEXTS += [
    f"{generate_text(n, 3)} see order 2024-{n} on page 7" for n in range(200, 260)
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimized_rules_match_reference_patterns(text):
    assert rule_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "@", "a@", "+1", "1 ", "1" * 5_000 + "."]
)
def test_rules_run_in_linear_time(piece):
    start_time = time.process_time()
    rule_spans(piece * (300_000 // len(piece)) + "@")
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("iterations, last", [(1, 49), (3, 50)])
def test_each_bootstrap_iteration_learns_next_pattern(spark, iterations, last):
    pii_df = find_personal_data(
        documents(spark, CHAINED_TEXTS), BootstrapConfig(iterations)
    )
    assert collect_learned_spans(CHAINED_TEXTS, pii_df) == {
        ("phone", f"555-01{n}") for n in range(40, last + 1)
    }
    assert sum(len(row.rule_spans) for row in pii_df.collect()) == 30


def test_trusted_format_detects_adjacent_numbers_without_false_positives(spark):
    numbers = [str(number) for number in range(4111111111111000, 4111111111111200)]
    card, *seed_cards = filter(passes_luhn, numbers)
    invalid_card = next(n for n in numbers if not passes_luhn(n))
    phone = "+1 (202) 555-0199"
    seeds = [
        *seed_cards,
        *(f"+1 (202) 555-01{n} or 192.0.2.1{n}" for n in range(10, 30)),
    ]
    adjacent_numbers = [
        f"{invalid_card} {card}",
        f"{phone} {invalid_card}",
        f"{phone} 192.0.2.200",
    ]
    mentions = [*seeds, *adjacent_numbers, invalid_card, "392.0.2.110"]
    texts = [
        f"{generate_text(n, 3)} {text} {generate_text(-n, 3)}"
        for n, text in enumerate(mentions, 1)
    ]
    pii_df = find_personal_data(documents(spark, texts))
    assert collect_learned_spans(texts, pii_df) == {("card", card), ("phone", phone)}
    assert pii_df.filter("size(learned_spans) = 1").count() == len(adjacent_numbers)


def test_seed_entities_bootstrap_custom_pii_type(spark):
    texts = [
        f"{generate_text(n, 3)} staff number EMP-{n} {generate_text(-n, 3)}"
        for n in range(100, 125)
    ]
    texts += ["see order 2024-200"]
    seeds = [(f"emp-{n}", "staff") for n in (100, *range(100, 120))]
    seeds += [(None, "staff"), ("", "staff"), ("2024-200", None)]
    entities = create_small_dataframe(spark, seeds, "text string, kind string")
    redacted = redact_personal_data(documents(spark, texts), entities=entities)
    assert_same_rows(
        redacted, enumerate(re.sub("EMP-...", "<STAFF>", text) for text in texts)
    )


def test_edge_cases_get_per_row_spans_and_duplicates_count_once_as_evidence(spark):
    email_text = "😂 write to ann@example.org"
    long_texts = ["1-" * 100_000, "a." * 100_000 + " 1"]
    rows = [
        *[(1, email_text)] * 20,
        (1, "write to room101"),
        (None, email_text),
        (None, None),
    ]
    rows += enumerate(EDGE_CASE_TEXTS + long_texts, 2)
    pii_df = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, [("email", 11, 26)] * (text == email_text), [])
        for doc_id, text in rows
    ]
    assert_same_rows(pii_df, expected)


def test_redaction_replaces_all_spans_and_preserves_other_data(spark):
    cases = {
        "My line is 555-0150.": "My line is <PHONE>.",
        "é root@192.0.2.1, 4111-1111-1111-1111!": "é <EMAIL>, <CARD>!",
        "192.0.2.1 4111111111111111": "<IP> <CARD>",
        None: None,
    }
    docs = with_conflicting_columns(documents(spark, [*cases, *CHAINED_TEXTS]))
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    expected = [
        re.sub(r"\+1 202 555 01..|555-01..", "<PHONE>", text) for text in CHAINED_TEXTS
    ]
    assert_same_rows(
        redacted.select("doc_id", "text"), enumerate([*cases.values(), *expected])
    )


def test_empty_input_produces_empty_output(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()
