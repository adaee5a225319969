"""Tests that chat formatting round-trips and validates turn order. All conversations are synthetic."""

import itertools
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from carelake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TurnFormat,
    format_chats,
    formatted_text,
    trainable_text,
    parse_turns,
)
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import create_df, collect_ordered, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted_df) -> dict:
    """Map each conversation ID to its parsed turns and trainable text."""
    segments = F.col("segments")
    parts_df = formatted_df.orderBy("part").select(
        "conv_id", parse_turns(formatted_text(segments)), trainable_text(segments)
    )
    conversations = {}
    for conv_id, turns, trainable in parts_df.collect():
        previous_turns, previous_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            previous_turns + list(map(tuple, turns)),
            previous_text + trainable,
        )
    return conversations


def test_segments_match_template(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, 2, "assistant", "4</s>"),
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "2+2?"),
        ],
    )
    formatted_df = format_chats(turns_df)
    assert collect_ordered(formatted_df, "inline(segments)") == [
        ("<s>", False),
        ("<<SYS>>", False),
        ("Be brief.", False),
        ("<</SYS>>", False),
        ("[INST]", False),
        ("2+2?", False),
        ("[/INST]", False),
        ("[ANSWER]", False),
        ("4<\\/s>", True),
        ("</s>", False),
    ]
    assert_native_plan(formatted_df)

    stop_token_template = replace(
        INSTRUCTION_TEMPLATE,
        roles={"assistant": TurnFormat("<bot>", "<eot>", True, True)},
    )
    assert collect_ordered(
        format_chats(turns_df, stop_token_template).select(
            trainable_text(F.col("segments"))
        )
    ) == [("4</s><eot>",)]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_adversarial_texts_round_trip(spark, part_turns):
    rng = random.Random(15)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "<<",
        "[",
        "/",
        "s>",
        "\n",
        "\r",
        "$1",
        "é😀",
        "",
    ]
    roles = ["system", "user", "assistant", "tool", "[SAYS]\\", ""]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=5)))
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in range(150)
    }
    data = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        create_df(spark, TURNS_SCHEMA, rng.sample(data, len(data))),
        part_turns=part_turns,
    )
    assert parse_conversations(formatted_df) == {
        conv_id: (chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in chats.items()
    }


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_state_machine_validates_turn_order(spark, part_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in itertools.product(role_names, repeat=length)
    ]
    data = [
        (conv_id, turn - 3, role_names[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    actual = set(
        rows(
            format_chats(create_df(spark, TURNS_SCHEMA, data), part_turns=part_turns),
            "conv_id",
            "valid",
        )
    )
    assert actual == {
        (conv_id, bool(re.fullmatch("s?(ua)+", sequence)))
        for conv_id, sequence in enumerate(sequences)
    }


def test_splits_long_conversation_into_parts(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    formatted_df = format_chats(
        spark.range(20_480).selectExpr(
            "1 AS conv_id", "id AS turn", role_expr, "'hi' AS text"
        )
    )
    assert rows(formatted_df, "part", "parts", "valid", "size(segments)") == [
        (part, 20, True, 3 * 1024 + (part == 0)) for part in range(20)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word\n" * 300_000
    data = [
        (None, 0, "user", None),
        (None, 1, "assistant", long_text),
        (1, None, "user", "last"),
        (1, 0, None, "who"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, data), "segments", "parts"
    )
    formatted_df = format_chats(turns_df)
    assert parse_conversations(formatted_df) == {
        None: ([("user", ""), ("assistant", long_text)], long_text),
        1: (
            [
                ("", "who"),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("user", "last"),
            ],
            "",
        ),
    }
    assert set(rows(formatted_df, "conv_id", "final_state")) == {
        (None, "answered"),
        (1, "rejected"),
    }
    assert rows(format_chats(turns_df.limit(0))) == []


@pytest.mark.parametrize("begin", ["#", "a\\b", "[INST]!", "]]", "x["])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
