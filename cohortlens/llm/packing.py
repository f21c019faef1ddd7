"""Packing tokenised documents into training sequences with little padding.

Best-fit packing needs only how many pieces there are of each length, not the pieces themselves. So
the plan is made from a length histogram (at most ``sequence length`` numbers): longest pieces
first, each into the fullest open sequence that still has room. Sequences with the same fill are
handled as one range, which keeps the plan at a few thousand rows for any number of documents.
Pieces then take the planned slots by their rank within their length. Ranks come from a count per
task and length, so no length's pieces meet in one task.

Tokenizers are given as rank files. ``<|endoftext|>`` in a text is its control token. A document's
tokens end with ``end_id``. Only documents longer than a sequence are cut, into full
sequences and one shorter first piece. NULL and empty texts are one piece holding just ``end_id``.
"""

from __future__ import annotations

import itertools
import sys
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ByteTokenizer
from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 1024
END_ID = 2
CACHED_WORDS = 400_000

# A blank between two other blanks belongs to a longer run, which must be tokenised in one go.
_LONG_BLANK = regex.compile(r"\s (?:\s|$)")


class WordCachedTokenizer:
    """Token ids of whole texts from a byte-level BPE tokenizer, remembering each word's ids.

    Such a tokenizer never merges across the start of a blank-led word, so a text's ids are those
    of its words. Texts with runs of blanks are encoded whole."""

    def __init__(self, ranks: bytes):
        """``ranks`` is the content of a rank file: per line a base64 token and its id."""
        self.tokenizer = ByteTokenizer(ranks)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", self.tokenizer.encode(t)).tobytes() for t in texts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as little-endian 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [None if _LONG_BLANK.search(t) else t.split(" ") for t in texts]
        known = self.known
        new = list(set(itertools.chain.from_iterable(s[1:] for s in split if s)).difference(known))
        known.update(zip(new, self._ids([" " + w for w in new])))
        whole = iter(self._ids([t if s is None else s[0] for t, s in zip(texts, split)]))
        return [next(whole) if s is None else b"".join([next(whole), *map(known.__getitem__, s[1:])]) for s in split]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``tokens`` (little-endian 32-bit ids), and ``task`` and ``task_rank``, which number
    the pieces of one length within the task that made them."""
    with open(tokenizer_file, "rb") as f:
        rank_file = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    names = [id_column, "piece", "start", "length", "tokens", "task", "task_rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachedTokenizer(rank_file.value)
        task, ranks = TaskContext.get().partitionId(), defaultdict(itertools.count)
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                rows, out = [], []
                for i, ids in enumerate(tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])):
                    ids += end
                    total, at = len(ids) // 4, 0
                    for piece in range(-(-total // length)):
                        size = (total - 1) % length + 1 if piece == 0 else length
                        rows.append(i)
                        out.append((piece, at, size, ids[4 * at : 4 * (at + size)], task, next(ranks[size])))
                        at += size
                columns = [pa.array(c, type=t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=names)

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {id_type}, piece int, start bigint, length bigint, tokens binary, task int, task_rank bigint"
    )


def plan_slots(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts. Returns runs (length, first rank, end rank, first sequence,
    pieces per sequence, first offset): the pieces of that length with ranks in the run go to
    consecutive sequences, that many to each, side by side from the offset on."""
    plan, made = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> ranges of sequences
    free: list[int] = []  # the keys of ``room``, sorted

    def leave(tokens: int, first: int, count: int) -> None:
        if tokens and count:
            if not room[tokens]:
                insort(free, tokens)
            room[tokens].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                tokens = free[at]
                first, count = room[tokens].pop()
                if not room[tokens]:
                    free.pop(at)
            else:
                tokens, first = capacity, made
                count = -(-left // (capacity // length))
                made += count
            each = tokens // length
            full = min(count, left // each)
            offset = capacity - tokens
            if full:
                plan.append((length, rank, rank + full * each, first, each, offset))
                leave(tokens - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                plan.append((length, rank, rank + left, first + full, left, offset))
                leave(tokens - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(tokens, first + full, count - full)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (a stored table with ``length``, ``task`` and ``task_rank``) with the columns
    ``sequence_id`` and ``offset`` in place of the latter two."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint",
    )
    rank = F.col("before") + F.col("task_rank")
    within = rank - F.col("first_rank")
    return (
        pieces.join(starts, ["task", "length"])
        .join(F.broadcast(plan), "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(within / F.col("each")))
        .withColumn("offset", F.col("first_offset") + within % F.col("each") * F.col("length"))
        .select(*[c for c in pieces.columns if c not in ("task", "task_rank")], "sequence_id", "offset")
    )


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents with their tokens and places: the training sequences, one row per
    piece. Ordering by ``sequence_id`` and ``offset`` gives the token stream."""
    return place_pieces(stored(tokenized_pieces(docs, tokenizer_file), "token-pieces"))
