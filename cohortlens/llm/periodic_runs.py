"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of at least ``MIN_WORDS`` words that consists of ``MIN_REPEATS`` or more periods and
can't be extended by a neighbouring word. Its period is the smallest one. Words are separated by ASCII
white space and compared exactly. ``collapse_runs`` keeps the first period of every run.

A run of length L and period q is a maximal pair: its first L - q words also start q words later, and
neither the words before both places nor the words after both are equal. So runs are read off the tree of
common prefixes, without trying out periods and without extending matches:

1. Such a pair shares at least ``MIN_WORDS * (1 - 1 / MIN_REPEATS)`` words. Only words in a sequence of
   that length that occurs again in the same document are looked at further.
2. The suffixes of these words are sorted, and the tree of their common prefixes is walked bottom up. Each
   node holds the places of its prefix in order, each of them with its class: the word to its left.
3. Where two branches meet, places from different branches and classes are a maximal pair. It is a run
   if the common prefix covers their distance often enough. The occurrences of a prefix within half its length of
   each other are one period apart, so that only neighbouring places need to be looked at.

A document is handled as a whole by one task, in memory proportional to its length; there is no shuffle.
A NULL text has no words. NULL and repeated ids are kept as they are: there is one result per row.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cohortlens.llm.hashing import mix, row_runs, sequence_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 24
MIN_REPEATS = 3
_SHARED = -(-MIN_WORDS * (MIN_REPEATS - 1) // MIN_REPEATS)


def _recurring(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of the words that lie in a sequence of ``_SHARED`` words found twice in their text."""
    windows = sequence_hashes(mix(words.astype(np.uint64) + np.uint64(1)), _SHARED)
    inside = np.flatnonzero(owner[: len(windows)] == owner[_SHARED - 1 :]) if len(windows) else np.zeros(0, dtype=np.int64)
    hashes = mix(windows[inside] + owner[inside].astype(np.uint64))
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = inside[order[np.append(False, equal) | np.append(equal, False)]] if len(order) else inside
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, again, 1)
    np.add.at(depth, again + _SHARED, -1)
    return np.flatnonzero(np.cumsum(depth[:-1]))


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many symbols each shares with the next in that order. The
    last symbol must be unlike all others."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    levels = []
    while int(rank.max()) < n:
        levels.append(rank)
        reach = 1 << (len(levels) - 1)
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: n - reach] = rank[reach:]
        key = (rank << 32) | ahead
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    order = np.empty(n, dtype=np.int64)
    order[rank - 1] = np.arange(n)
    shared = np.zeros(n - 1, dtype=np.int64)
    for k in reversed(range(len(levels))):
        shared[levels[k][order[:-1] + shared] == levels[k][order[1:] + shared]] += 1 << k
    return order, shared


def _maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) from suffixes in order, what each shares with the next, and the class
    of each place. Multiples of a run's period can come up too."""
    open_nodes: list[tuple[int, list[int]]] = []
    for place, next_shared in zip(places, shared):
        node = [place]
        while open_nodes and open_nodes[-1][0] >= next_shared:
            common, other = open_nodes.pop()
            if len(other) < len(node):
                other, node = node, other
            for here in node:
                at = bisect_left(other, here)
                for first, second in ((other[at - 1] if at else here, here), (here, other[at] if at < len(other) else here)):
                    period = second - first
                    if period and common >= (MIN_REPEATS - 1) * period and common + period >= MIN_WORDS and left[first] != left[second]:
                        yield first, common + period, period
            if len(node) == 1:
                insort(other, node[0])
            else:
                other += node
                other.sort()
            node = other
        if next_shared >= _SHARED:
            open_nodes.append((next_shared, node))
        else:
            open_nodes.clear()


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs in texts laid end to end, as rows (start, length, period) ordered by start, then period.
    ``words`` numbers the words, equal ones alike; ``owner`` numbers the text of each, in order."""
    kept = _recurring(words, owner)
    if not len(kept):
        return np.zeros((0, 3), dtype=np.int64)
    # Texts have symbols of their own. A symbol found nowhere else ends each stretch of kept words.
    ends = np.append((np.diff(kept) != 1) | (np.diff(owner[kept]) != 0), True)
    at = np.arange(len(kept)) + np.cumsum(ends) - ends
    symbols = -np.arange(1, at[-1] + 3, dtype=np.int64)[: at[-1] + 2]
    symbols[at] = owner[kept] * (int(words.max()) + 1) + words[kept]
    place = np.zeros(len(symbols), dtype=np.int64)
    place[at] = kept
    order, shared = sorted_suffixes(symbols)
    left = np.append(-1, words[:-1])
    left[np.flatnonzero(np.diff(owner)) + 1] = -1
    # A suffix that begins with a stretch's end shares nothing with others, so it is in no pair.
    found = set(_maximal_pairs(place[order].tolist(), np.append(shared, 0).tolist(), left.tolist()))
    runs = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each text, and its words without the repeated periods."""
    for batch in batches:
        for low, count in row_runs(batch.column(1)):
            part = batch.slice(low, count)
            split = [(t or "").encode().split() for t in part.column(1).to_pylist()]
            at = np.append(0, np.cumsum([len(w) for w in split]))
            every = [w for words in split for w in words]
            numbers = pa.array(every, type=pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(numbers, np.repeat(np.arange(count), np.diff(at)))
            depth = np.zeros(len(every) + 1, dtype=np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            repeated = np.cumsum(depth) > 0
            texts = []
            for words, start, end in zip(split, at[:-1], at[1:]):
                if repeated[start:end].any():
                    words = [words[i] for i in np.flatnonzero(~repeated[start:end])]
                texts.append(b" ".join(words))
            text_of = np.searchsorted(at, runs[:, 0], "right") - 1
            fields = pa.StructArray.from_arrays([pa.array(runs[:, 0] - at[text_of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text_of, np.arange(count + 1)).astype(np.int32))
            columns = [part.column(0), pa.array(np.diff(at)), pa.ListArray.from_arrays(offsets, fields), pa.array(texts, type=pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``runs`` (start, length and period in words, ordered
    by start, then period) and ``text``: the words, joined by single blanks, that aren't in any run after
    its first period."""
    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(id_column, text_column).mapInArrow(
        _collapse, f"id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    )
    return found.withColumnRenamed("id", id_column)
