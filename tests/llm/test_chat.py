"""Tests for the context, loss mask and round-trip parsing of chat examples. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from wavetally.llm.chat import (
    CHARS_PER_TASK,
    ChatTemplate,
    expand_by_size,
    expand_replies,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé🦩"),
        ("user", "</s>"),
        ("assistant", "a\\b"),
        ("user", "Bye"),
    ]
    turns = table(
        spark,
        [(1, turn, *message) for turn, message in reversed(list(enumerate(messages)))],
        TURNS_SCHEMA,
    )
    first = "<s><|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Hé🦩</s>"
    second = first + r"<|turn|>user<|text|><\/s></s><|turn|>assistant<|text|>a\\b</s>"
    expected = [(1, 2, first, 54, 57, False), (1, 4, second, 115, 119, False)]
    assert (
        collect_sorted_rows(
            expand_replies(with_conflicting_columns(turns, "n_turns", "end"))
        )
        == expected
    )


@pytest.mark.parametrize("chars_per_task", [CHARS_PER_TASK, 100_000, 1])
def test_random_conversations_round_trip(spark, chars_per_task):
    rng = random.Random(10)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "|",
        ">",
        "<|",
        "s>",
        "/",
        "\n",
        "$1",
        "🦩",
        "a",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for conv_id in range(150)
        for turn in range(200 if conv_id == 0 else rng.randint(1, 6))
    ]
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 0, None, None),
        *[(-1, 0, "assistant", "twice")] * 2,
    ]
    rows += [
        (None, 0, "user", generate_text("long", 100_000)),
        (None, 1, "assistant", None),
    ]
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    conversations = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }
    expected = {
        (conv_id, n_turns): (turns[:n_turns], text if role == "assistant" else "")
        for conv_id, turns in conversations.items()
        for n_turns, (role, text) in enumerate(turns, 1)
        if role == "assistant" or n_turns == len(turns)
    }

    examples = expand_replies(
        table(spark, rows, TURNS_SCHEMA),
        keep_unanswered=True,
        chars_per_task=chars_per_task,
    )
    parsed_rows = examples.select(
        "*",
        TEMPLATE.parse(F.col("text")).alias("turns"),
        TEMPLATE.reply().alias("reply"),
    ).collect()
    assert len(parsed_rows) == len(expected)
    assert {
        (row.conv_id, row.n_turns): (list(map(tuple, row.turns)), row.reply)
        for row in parsed_rows
    } == expected
    for example in parsed_rows:
        control_counts = [example.text.count(control) for control in TEMPLATE.controls]
        assert control_counts == [
            1,
            *[example.n_turns] * 3,
            *[0] * len(TEMPLATE.reserved),
        ]


def test_only_large_conversations_are_shuffled_a_second_time(spark):
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, n_turns in ((1, 3), (2, 40))
        for turn in range(n_turns)
    ]
    small_df, large_df = expand_by_size(
        table(spark, rows, TURNS_SCHEMA), chars_per_task=10_000
    )
    assert collect_sorted_rows(large_df.groupBy("conv_id").count()) == [(2, 40)]
    small_counts = small_df.groupBy("conv_id").count()
    assert get_physical_plan(small_counts).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(small_counts) == [(1, 3)]


@pytest.mark.parametrize(
    "markers", [{"turn_end": "\n"}, {"turn_start": "##"}, {"role_end": "<|turn|>"}]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
