"""Tests for chat layouts and template round trips. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from commentlab.llm.chat_layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    Layout,
    TurnMapping,
    normalize_conversations,
    aggregate_turns,
)
from commentlab.llm.chat_template import ChatTemplate, extract_loss_texts
from commentlab.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = [
    ({"completion": "Hello", "prompt": "Hi"}, "completion", EXCHANGE),
    ({"prompt": "Hi", "completion": "Hello"}, "completion", EXCHANGE),
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"answer": [1]}},
        "completion",
        EXCHANGE,
    ),
    (
        {"prompt": "{}", "response": None},
        "response",
        [("user", "{}"), ("assistant", "")],
    ),
    (
        {"question": "Hi", "answer": 4, "system": ""},
        "question",
        [EXCHANGE[0], ("assistant", "4")],
    ),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": "3"},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "messages": [
                {"role": "tool", "content": "x", "name": "n"},
                {"role": "user"},
                None,
            ]
        },
        "messages",
        [("tool", "x"), ("user", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "from_value",
        EXCHANGE,
    ),
    (
        {"dialog": {"turns": [{"speaker": "bot", "text": "Hello"}]}},
        "dialog",
        EXCHANGE[1:],
    ),
    ({"prompt": "Hi"}, None, None),
    ({"messages": []}, None, None),
    ([{"prompt": "Hi", "completion": "Hello"}], None, None),
]
TEXT_FRAGMENTS = [
    "<|start|>",
    "<|message|>",
    "<|end|>",
    "</s>",
    "[INST]",
    *"\\<|\n$\ufeff😂",
    "end|>",
    "$1",
]


def make_records_df(spark, records):
    return create_small_dataframe(
        spark, list(enumerate(records)), "conv_id bigint, record string"
    )


def round_trip(template, conversations):
    formatted = col("formatted")
    turns = template.read_turns(formatted)
    masked = extract_loss_texts(formatted, col("loss_spans"))
    return template.format(conversations).withColumns(
        {"turns": turns, "masked": masked}
    )


def test_detects_layouts_from_json_paths_only(spark):
    records = make_records_df(
        spark, [*(json.dumps(case[0]) for case in RECORDS), None, '{"prom']
    )
    normalized = normalize_conversations(
        records.selectExpr("*", "1 AS layout", "2 AS paths", "3 AS parsed")
    )
    rows = sorted(normalized.collect())
    assert [row[2:] for row in rows] == [case[1:] for case in RECORDS] + [
        (None, None)
    ] * 2
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    plan = get_executed_plan(ChatTemplate().format(normalized))
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("from_json") == 1


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    nested = Layout(
        "nested",
        (TurnMapping("user", "data.ask.text"), TurnMapping("assistant", "data.reply")),
    )
    record = json.dumps({"data": {"ask": {"text": "Hi"}, "reply": "Hello"}})
    assert (
        normalize_conversations(make_records_df(spark, [record]), [nested])
        .first()
        .turns
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="both read"):
        normalize_conversations(
            make_records_df(spark, []), [*LAYOUTS, Layout("again", LAYOUTS[0].parts)]
        )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("<s>",))],
)
def test_round_trip_preserves_adversarial_turns(spark, template):
    rng = random.Random(2)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(length)
        ]
        for length in [*range(40), 5_000]
    ] + [[("assistant", "\\é" * 500_000)]]
    df = create_small_dataframe(
        spark, list(enumerate(chats)), f"conv_id bigint, turns {TURNS_SCHEMA}"
    )
    for row in round_trip(template, df).collect():
        turns = chats[row.conv_id]
        assert row.turns == turns
        assert row.masked == [content for role, content in turns if role == "assistant"]
        assert row.formatted.count(template.closing) == len(turns)
        assert not any(token in row.formatted for token in template.reserved)
        for start, end in row.loss_spans:
            assert row.formatted.endswith(f"assistant{template.separator}", 0, start)
            assert row.formatted.startswith(template.closing, end)


def test_rejects_forgeable_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opening="###")


def test_aggregates_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 10, "b", None),
        (1, 2, "b", "x"),
        (1, 2, None, "y"),
    ]
    rows += [rows[2], (None, 0, "a", "z")]
    df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    expected_turns = [("", "y"), ("b", "x"), ("b", "x"), ("b", ""), ("a", "last")]
    assert_same_rows(aggregate_turns(df), [(1, expected_turns), (None, [("a", "z")])])


def test_handles_malformed_records_and_empty_input(spark):
    template = ChatTemplate()
    assert_same_rows(
        template.format(normalize_conversations(make_records_df(spark, [""]))),
        [(0, None, None)],
    )
    assert template.format(
        normalize_conversations(make_records_df(spark, []))
    ).isEmpty()
