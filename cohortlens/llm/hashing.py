"""Vectorised 64-bit hashing of words and word sequences in Arrow text columns.

A word's hash is a polynomial over its bytes. Prefix sums of the whole column give it for every
word at once, so the cost is a few numpy passes over the bytes however the text is cut up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship these helpers to the Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5

# ASCII whitespace separates words; A-Z count as a-z; all other bytes belong to words.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

_SLICE_BYTES = 1 << 20

# Texts hashed at once, so that a task's memory doesn't grow with its Arrow batches.
_RUN_BYTES = 1 << 22
_STEP = 0x5851F42D4C957F2D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers_cache: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    known = _powers_cache.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, _SLICE_BYTES + 4096), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers_cache[base] = np.multiply.accumulate(factors)
    return known[:n]


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and where each begins (n + 1 offsets).
    A NULL text is empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def row_runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows (first row, number of rows) of a few megabytes. A longer
    text is a run of its own."""
    at = text_bytes(column)[1]
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + _RUN_BYTES, "right")) - 1)
        yield low, high - low
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text. Returns the hashes in order, and at which word each text
    begins (n + 1 offsets). No word crosses from one text into the next."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    hashes, starts = [], []
    bounds = np.zeros(len(data) + 1, dtype=bool)
    bounds[offsets] = True
    low = 0
    while low < len(data):
        high = min(len(data), low + _SLICE_BYTES)
        while high < len(data) and not bounds[high] and in_word[data[high]]:
            high += 1
        part = data[low:high]
        inside = in_word[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | bounds[low + 1 : high]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | bounds[low + 1 : high]
        first, last = np.flatnonzero(begin), np.flatnonzero(end) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * _powers(_STEP, len(part)), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _powers(_STEP_INVERSE, len(part) + 1)[first]))
        starts.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = words[: len(words) - n + 1] + np.uint64(n)
    for k in range(1, n):
        total = total * np.uint64(_STEP) + words[k : len(words) - n + 1 + k]
    return mix(total)


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word shingles. A text of fewer words has
    its whole word sequence as one shingle; one without words has none."""
    for run in row_runs(column):
        words, at = word_hashes(*text_bytes(column.slice(*run)))
        shingles = sequence_hashes(words, n)
        for low, high in zip(at[:-1], at[1:]):
            count = int(high - low)
            if count >= n:
                yield np.unique(shingles[low : high - n + 1])
            else:
                yield sequence_hashes(words[low:high], count) if count else words[:0]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays of distinct values share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
