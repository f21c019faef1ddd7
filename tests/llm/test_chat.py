"""Conversations as token sequences with a mask."""

import random

import pytest

from cohortlens.llm import chat
from cohortlens.llm.queries import tokenizer_file

SCHEMA = "conv_id bigint, turn bigint, role string, text string, tokens int"


def made_up_turns() -> list:
    """Turns that are made up for this test, many with text that looks like control tokens."""
    rng = random.Random(2)
    bits = ["<|", "|>", "im_end", "im_start", "im_body", "<|im_end|>", "<|endoftext|>", "<\\|", "<\\\\|", "\\", "|", "<", "\n", " ", "  ", "é日", "🙂", "word", "assistant"]
    rows = []
    for conversation in range(60):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choices(bits, k=rng.randint(0, 12)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "assistant", "<|im_body|>"]), text, 1))
    return rows + [(60, 0, None, "no role", 1), (60, 1, "assistant", None, 1), (61, None, "assistant", "\n" * 20_000 + "x", 1), (None, 0, "assistant", "no id", 1)]


@pytest.mark.parametrize("learn_end", [False, True])
def test_turns_and_learned_texts_are_read_back(spark, learn_end):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    formatted = chat.format_conversations(turns, tokenizer_file(), learn_end=learn_end)
    found = {r["conv_id"]: r for r in chat.read_turns(formatted, tokenizer_file()).collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, row in found.items():
        said = [(role or "", text or "") for i, _, role, text, _ in rows if i == conversation]
        assert [(t["role"], t["text"]) for t in row["turns"]] == said
        end = chat.END if learn_end else ""
        assert row["learned_texts"] == [text + end for role, text in said if role == "assistant" and text + end]


def test_no_conversations(spark):
    nothing = chat.format_conversations(spark.createDataFrame([], SCHEMA), tokenizer_file())
    assert chat.read_turns(nothing, tokenizer_file()).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello", 1)] * 2, SCHEMA)
    (row,) = chat.read_turns(chat.format_conversations(turns, tokenizer_file()), tokenizer_file()).collect()
    assert [t["text"] for t in row["turns"]] == ["hello", "hello"] and row["learned_texts"] == []
