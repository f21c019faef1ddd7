"""Removal of long byte strings that repeat across or within documents.

Every byte covered by a string of ``MIN_BYTES`` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) is removed. Strings are judged on the input, not on what
is left of it, and never cross documents.

1. Every string of ``MIN_BYTES`` bytes has an anchor: the lowest hash of the ``ANCHOR_BYTES`` long
   strings in it. Equal strings have equal anchors, so only strings with a repeated anchor can
   repeat. Neighbouring strings mostly share their anchor, which leaves one row for many bytes.
2. Where the whole text around an anchor is the same as at an earlier place, it is removed at once.
3. If an anchor has different surroundings, the earliest copy of each goes to the task that handles this anchor. There a
   Burrows-Wheeler order of the texts is built, and backward extension by four bytes at a time splits
   its intervals breadth first, by increasing common prefix, until ``MIN_BYTES`` is reached. What is
   then still in one interval repeats; its earliest occurrence stays.
4. An anchor can have more different surroundings than a task should hold, as at the edges of a passage
   that very many documents share. There every string is grouped by its own hash instead, in narrow rows
   that are spread over tasks and can be spilled.

Ids must be integers. A NULL id comes before all others, rows that repeat an id keep the order in
which they were read, and a NULL text is empty. Texts shorter than ``MIN_BYTES`` are never changed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.hashing import _powers, _STEP, mix
from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BYTES = 100
ANCHOR_BYTES = 24
# Texts compared in one go; an anchor whose surroundings could take more is crowded.
BLOCK_BYTES = 2 << 20
_SYMBOL = 4
_NO_ID = -(1 << 63)
_PLACE = np.uint64((1 << 20) - 1)


def _over_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every ``width`` consecutive values, by doubling."""
    span, out = 1, values
    while 2 * span <= width:
        out = combine(out[:-span], out[span:])
        span *= 2
    return out if span == width else combine(out[: len(values) - width + 1], out[width - span : width - span + len(values) - width + 1])


def anchors(text: np.ndarray, width: int = MIN_BYTES, size: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """Content-selected anchors of a text: (hash, first start, last start). The strings of ``width``
    bytes with a start in that range are those with their lowest hash at the anchor's position."""
    if len(text) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, len(text)), out=sums[1:])
    hashes = mix((sums[size:] - sums[:-size]) * _powers(pow(_STEP, -1, 1 << 64), len(text) + 1)[: len(text) + 1 - size])
    # Of equal hashes the last counts: the low bits hold the position, counted down.
    places = np.arange(len(hashes), dtype=np.uint64) & _PLACE
    lowest = _over_windows((hashes & ~_PLACE) | (_PLACE - places), width - size + 1, np.minimum)
    change = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    return lowest[change] & ~_PLACE, change, np.append(change[1:], len(lowest)) - 1


def repeated_starts(data: np.ndarray, width: int = MIN_BYTES) -> np.ndarray:
    """For each position, a number that two positions share exactly when the ``width`` bytes from
    them on are equal (bytes past the end count as zero)."""
    n = len(data)
    padded = np.append(data, np.zeros(2 * width + 16, dtype=np.uint8)).astype(np.uint64)
    symbol = np.zeros(n + width, dtype=np.uint64)
    for k in range(_SYMBOL):
        symbol = (symbol << np.uint64(8)) | padded[k : k + n + width]
    # Order of the suffixes, by doubling the number of bytes compared.
    key, reach = (symbol[:n] << np.uint64(32)) | symbol[_SYMBOL : _SYMBOL + n], 2 * _SYMBOL
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]), dtype=np.uint64)
        if reach >= width or int(rank.max(initial=0)) == n:
            break
        ahead = np.zeros(n, dtype=np.uint64)
        if reach < n:
            ahead[: n - reach] = rank[reach:]
        key, reach = (rank << np.uint64(32)) | ahead, 2 * reach
    # Intervals of suffixes with a common prefix, split level by level. ``follow`` leads from each
    # suffix to the one that it extends by a symbol; suffixes past the end come first.
    place = np.zeros(n + _SYMBOL, dtype=np.int64)
    place[order] = np.arange(1, n + 1)
    follow = np.append(0, place[order + _SYMBOL])
    first = np.append(np.uint64(0), symbol[order])
    boundary = np.ones(n + 1, dtype=bool)
    boundary[1:] = first[1:] != first[:-1]
    for _ in range(_SYMBOL, width, _SYMBOL):
        interval = np.cumsum(boundary, dtype=np.int32)
        open_ = np.flatnonzero(~boundary)
        boundary[open_[interval[follow[open_]] != interval[follow[open_ - 1]]]] = True
    shared = np.empty(n, dtype=np.int64)
    shared[order] = np.cumsum(boundary)[1:]
    return shared


def _later(klass: np.ndarray, *earlier_first: np.ndarray) -> np.ndarray:
    """Which members of each class are not its first by the given keys (most important first)."""
    order = np.lexsort((*earlier_first[::-1], klass))
    later = np.zeros(len(klass), dtype=bool)
    later[order[1:]] = klass[order[1:]] == klass[order[:-1]]
    return later


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.append(0, breaks)], starts[np.append(breaks - 1, len(starts) - 1)]


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, type=pa.binary())


def _string_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each of the strings of a text from ``start`` to ``end``."""
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, len(text)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(pow(_STEP, -1, 1 << 64), len(text))[start] + (end - start - MIN_BYTES).astype(np.uint64))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor of every text, with a hash of the text around it."""
    for batch in batches:
        parts = []
        for row, place, text in zip(batch.column("row").to_pylist(), batch.column("place").to_pylist(), batch.column("data")):
            text = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            anchor, first, last = anchors(text)
            if len(anchor):
                around = _string_hashes(text, first, last + MIN_BYTES)
                parts.append((anchor.view(np.int64), around.view(np.int64), np.full(len(anchor), row), np.full(len(anchor), place), first, last))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["anchor", "around", "row", "place", "first", "last"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of ``MIN_BYTES`` bytes around the listed anchors, as a hash."""
    for batch in batches:
        for row, place, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "place", "data", "wanted"))):
            start = np.concatenate([np.arange(w["first"], w["last"] + 1) for w in wanted])
            anchor = np.repeat([w["anchor"] for w in wanted], [w["last"] + 1 - w["first"] for w in wanted])
            string = _string_hashes(np.frombuffer(text, dtype=np.uint8), start, start + MIN_BYTES).view(np.int64)
            columns = [anchor, string, np.full(len(start), place), np.full(len(start), row), start]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "string", "place", "row", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each of the listed anchors."""
    for batch in batches:
        found = []
        for row, place, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "place", "data", "wanted"))):
            found += [(w["anchor"], place, row, w["first"], text[w["first"] : w["last"] + MIN_BYTES]) for w in wanted]
        if found:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*found), types)], names=["anchor", "place", "row", "first", "part"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the texts that repeat an earlier one. Rows of one anchor arrive together."""

    def solve(block: list[tuple]) -> pa.RecordBatch:
        anchor, place, row, first, part = zip(*block)
        lengths = np.array([len(p) for p in part])
        begin = np.append(0, np.cumsum(lengths)[:-1])
        within = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
        owner = np.repeat(np.arange(len(part)), lengths)
        valid = np.flatnonzero(within <= lengths[owner] - MIN_BYTES)
        owner, within = owner[valid], within[valid]
        shared = repeated_starts(np.frombuffer(b"".join(part), dtype=np.uint8))[valid]
        again = np.flatnonzero(np.bincount(shared)[shared] > 1)
        owner, within, shared, valid = owner[again], within[again], shared[again], valid[again]
        place, row, first = (np.array(c, dtype=np.int64) for c in (place, row, first))
        later = _later(shared, place[owner], row[owner], first[owner] + within)
        low, high = _runs(valid[later]) if later.any() else (valid[:0], valid[:0])
        at = np.searchsorted(begin, low, "right") - 1
        start = first[at] + low - begin[at]
        return pa.RecordBatch.from_arrays([pa.array(row[at]), pa.array(start), pa.array(start + high - low + MIN_BYTES)], names=["row", "start", "end"])

    block, size, last = [], 0, None
    for batch in batches:
        for record in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= BLOCK_BYTES and record[0] != last:
                yield solve(block)
                block, size = [], 0
            block.append(record)
            size += len(record[4])
            last = record[0]
    if block:
        yield solve(block)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its removed ranges, and how much was removed."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column("data").to_pylist(), batch.column("ranges").to_pylist()):
            out, at, n = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                if start > at or not n:
                    out.append(text[at:start])
                    n += 1
                at = max(at, end)
            out.append(text[at:])
            kept.append(b"".join(out))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(k) + r for k, r in zip(kept, removed)], type=pa.int64()), pa.array(removed, type=pa.int64()), pa.array(spans, type=pa.int64()), _binary(kept)],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes. A cut may fall inside a character."""
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    place = F.coalesce(F.col(id_column).cast("bigint"), F.lit(_NO_ID))
    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"), place.alias("place"), text.alias("data")),
        "texts",
        by="row",
    )

    found = texts.select("row", "place", "data").mapInArrow(_anchor_rows, "anchor bigint, around bigint, row bigint, place bigint, first bigint, last bigint")
    # Of equal surroundings only the earliest is compared further, and only if the anchor has others;
    # the later ones repeat it in full. All this takes one shuffle by anchor.
    alike, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    n_surroundings = F.count_if("earliest").over(alike)
    repeated = stored(
        found.withColumn("n", F.count(F.lit(1)).over(alike)).where("n > 1")
        .withColumn("varied", F.min("around").over(alike) != F.max("around").over(alike))
        .withColumn("earliest", F.min(F.struct("place", "row", "first")).over(same) == F.struct("place", "row", "first"))
        .withColumn("crowded", n_surroundings * (2 * MIN_BYTES - ANCHOR_BYTES) > BLOCK_BYTES)
        .where("varied OR NOT earliest")
        .select(F.when(F.col("earliest"), F.col("anchor")).alias("anchor"), "row", "first", "last", "crowded"),
        "repeated-anchors",
    )
    copies = repeated.where("anchor IS NULL").select("row", F.col("first").alias("start"), (F.col("last") + MIN_BYTES).alias("end"))

    def around(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted"))
        return texts.join(wanted, "row").select("row", "place", "data", "wanted")

    parts = around(repeated.where("anchor IS NOT NULL AND NOT crowded")).mapInArrow(_cut, "anchor bigint, place bigint, row bigint, first bigint, part binary")
    compared = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "row bigint, start bigint, end bigint")

    strings = around(repeated.where("anchor IS NOT NULL AND crowded")).mapInArrow(_string_rows, "anchor bigint, string bigint, place bigint, row bigint, start bigint")
    here = F.struct("place", "row", "start")
    later = strings.withColumn("later", F.min(here).over(Window.partitionBy("anchor", "string")) != here).where("later")
    # Neighbouring strings become one range.
    run = F.col("start") - F.row_number().over(Window.partitionBy("row").orderBy("start"))
    crowded = later.select("row", "start", run.alias("run")).groupBy("row", "run").agg(F.min("start").alias("start"), (F.max("start") + MIN_BYTES).alias("end")).drop("run")

    ranges = copies.unionAll(compared).unionAll(crowded).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    kept = texts.join(ranges, "row", "left").select("id", "data", "ranges").mapInArrow(_keep, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return kept.withColumnRenamed("id", id_column)
