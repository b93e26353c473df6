"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm.chats import ChatTemplate, format_chats
from tests.llm.samples import to_multiset

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", "/")


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(2)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("use", "rhi")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 4))) for _ in range(300)]
    rows = [
        (i, i % 3 + 700 * turn, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    expected = Counter(
        (
            chats.index(chat),
            len(chat),
            chats.count(chat),
            "".join(f"[{role}]{text}/" for role, text in chat),
        )
        for chat in set(chats)
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    )
    result_df = format_chats(spark.createDataFrame(rows, CHAT_SCHEMA), SIMPLE_TEMPLATE)
    assert to_multiset(result_df, "conv_id", "n_turns", "n_copies", "text") == expected


def test_formats_edge_case_turns_and_marks_trained_spans(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 0, "user", "ask 🙂"),
        (1, 0, "user", "ask 🙂"),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
        (1, 1, "assistant", "tie"),
        (None, 0, "user", long_text),
    ]
    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA).withColumns(
        {name: F.rand() for name in ("position", "hash", "block")}
    )
    chats = {
        row.conv_id: row for row in format_chats(turns_df, SIMPLE_TEMPLATE).collect()
    }
    assert chats[1].text == "[user]ask 🙂/[assistant]tie/[unknown]/[assistant]last/"
    assert [chats[1].text[start:end] for start, end in chats[1].trained_spans] == [
        "tie/",
        "last/",
    ]
    assert (chats[None].text, chats[None].trained_spans) == (f"[user]{long_text}/", [])


def test_splits_long_conversation_and_drops_its_prefix_duplicate(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in ((1, 2100), (2, 2500))
        for turn in range(length)
    ]
    parts = sorted(
        format_chats(
            spark.createDataFrame(rows, CHAT_SCHEMA),
            SIMPLE_TEMPLATE,
            turns_per_row=1000,
        ).collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 500),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"[user]{turn}/" for turn in range(2500)
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], CHAT_SCHEMA)).collect() == []
