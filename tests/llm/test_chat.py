"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from stockloop.llm import chat
from tests.building import table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import create_df_with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_turns_with_same_role(spark):
    messages = [
        (1, 2, "assistant", "a </turn> b"),
        (1, 0, "user", "1 < 2 🙂"),
        (1, 1, "assistant", "yes"),
        (1, 3, None, None),
    ]
    (row,) = chat.format_conversations(
        create_df_with_conflicting_columns(spark, messages, MESSAGES_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<turn>user<text>1 < 2 🙂</turn>\n"
        "<turn>assistant<text>yes<text>a <\\/turn> b</turn>\n"
        "<turn><text></turn>\n"
    )
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == [
        "yes",
        "a <\\/turn> b",
    ]


def test_arbitrary_messages_round_trip(spark, as_on_a_cluster):
    rng = random.Random(5)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>\n",
        "<",
        "\\",
        "text>",
        "/turn>",
        "é🙂",
        "\n",
        "$1",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(6)
        ]
        for conv_id in [None, *range(200)]
    }
    conversations[-1] = [("assistant", "long <text> " * 100_000)]
    messages = [
        (c, turn, *message)
        for c, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(messages)
    parsed = chat.format_conversations(table(spark, MESSAGES_SCHEMA, messages)).select(
        "conv_id",
        chat.read_messages("formatted"),
        chat.extract_loss_text("formatted", "loss_spans"),
    )
    assert {
        conv_id: (turns, loss_text) for conv_id, turns, loss_text in parsed.collect()
    } == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_splits_conversation_with_tied_duplicate_and_null_turns(spark):
    messages = [
        (1, turn, "user", text) for turn, text in zip([0, 0, 0, 2, None], "baacd")
    ]
    parts = chat.format_conversations(
        table(spark, MESSAGES_SCHEMA, messages), turns_per_part=2
    )
    part_texts = parts.select(
        "part", F.array_join(chat.read_messages("formatted")["text"], "")
    )
    assert collect_sorted_tuples(part_texts) == [(None, "d"), (0, "aab"), (1, "c")]


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(table(spark, MESSAGES_SCHEMA, [])).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    chat.format_conversations(
        table(spark, MESSAGES_SCHEMA, [(1, 0, "user", "hi")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
