"""Conversations as training examples: one token sequence each, with a mask of what to learn from.

A conversation is rendered whole, each turn as ``<|im_start|>role<|im_body|>text<|im_end|>``, and encoded
once. The bytes of each token give its offsets in the rendered text, and a binary search among them finds the tokens of
every turn to learn. Control tokens enclose each text, so no token reaches across its ends.

Texts and roles can't forge control tokens: ``<|`` is written ``<\\|`` in them, and where backslashes stand
between the two characters already, one more is added. ``read_turns`` undoes this.

A conversation is one training example and is handled by one task. Turns are ordered by their number,
NULL first; turns with the same number are ordered by role, then text. Repeated rows are repeated turns. NULL roles and texts are
empty. Rows with a NULL conversation id form one conversation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokens import END_OF_TEXT, ByteTokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_OPENING = regex.compile(r"<(\\*)\|")
_ESCAPED = regex.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def chat_tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks, (END_OF_TEXT, START, BODY, END))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and from which byte to which each text to learn reaches in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        begin = at + len(head.encode())
        at = begin + len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((begin, at))
        parts += head, body, END
        at += len(END)
    return "".join(parts), spans


def mask_tokens(sizes: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given their sizes in bytes, lie within the spans."""
    ends = np.cumsum(sizes)
    begin, end = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    change = np.zeros(len(sizes) + 1, dtype=np.int8)
    np.add.at(change, np.searchsorted(ends - sizes, begin), 1)
    np.add.at(change, np.searchsorted(ends, end, "right"), -1)
    return np.cumsum(change[:-1], dtype=np.int8)


def format_conversations(
    turns: DataFrame, tokenizer_file: str, learn_end: bool = False,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``tokens`` (little-endian 32-bit ids) and ``learned`` (a byte per
    token: 1 where it belongs to a text of the assistant). With ``learn_end``, the control token after such a text counts too."""
    with open(tokenizer_file, "rb") as f:
        rank_file = turns.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(rank_file.value)
        sizes = np.array([len(t) for t in tokenizer.token_bytes()])
        for batch in batches:
            tokens, masks = [], []
            for rows in batch.column(1).to_pylist():
                text, spans = render([(r["role"] or "", r["text"] or "") for r in rows])
                if learn_end:
                    spans = [(begin, end + len(END)) for begin, end in spans]
                ids = np.array(tokenizer.encode(text), dtype="<u4")
                tokens.append(ids.tobytes())
                masks.append(mask_tokens(sizes[ids], spans).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, type=pa.binary()), pa.array(masks, type=pa.binary())], names=["id", "tokens", "learned"])

    turn = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    id_type = turns.schema[id_column].dataType.simpleString()
    return whole.mapInArrow(encode, f"id {id_type}, tokens binary, learned binary").withColumnRenamed("id", id_column)


def read_turns(formatted: DataFrame, tokenizer_file: str, id_column: str = "conv_id") -> DataFrame:
    """What formatted conversations say: id, ``turns`` (role and text), ``learned_texts`` (the text of
    each stretch of learned tokens) and ``n_chars`` of the rendered text."""
    with open(tokenizer_file, "rb") as f:
        rank_file = formatted.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = chat_tokenizer(rank_file.value).token_bytes()
        for batch in batches:
            turns, learned, sizes = [], [], []
            for tokens, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts = [names[i] for i in memoryview(tokens).cast("I")]
                text = b"".join(parts).decode()
                sizes.append(len(text))
                held = [turn.removesuffix(END).split(BODY) for turn in text.split(START)[1:]]
                turns.append([{"role": unescape(role), "text": unescape(said)} for role, said in held])
                edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + mask + b"\0", dtype=np.int8)))
                learned.append([unescape(b"".join(parts[a:b]).decode()) for a, b in edges.reshape(-1, 2)])
            turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column(0), pa.array(turns, type=turn_type), pa.array(learned, type=pa.list_(pa.string())), pa.array(sizes, type=pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "turns", "learned_texts", "n_chars"])

    id_type = formatted.schema[id_column].dataType.simpleString()
    read = formatted.select(id_column, "tokens", "learned").mapInArrow(
        decode, f"id {id_type}, turns array<struct<role: string, text: string>>, learned_texts array<string>, n_chars bigint"
    )
    return read.withColumnRenamed("id", id_column)
