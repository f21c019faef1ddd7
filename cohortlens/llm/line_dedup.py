"""Removal of runs of lines that repeat across or within documents.

A line is removed when it belongs to a run of consecutive lines that also occurs earlier: in a document
with a smaller id, or further up in the same one. A run counts from ``RUN_LINES`` lines or from
``RUN_WORDS`` words; a whole document that is shorter counts if an earlier document has just the same
lines. Lines are compared without surrounding whitespace; blank lines are skipped in the comparison and
go with the line before them.

Lines are winnowed: of every ``RUN_LINES`` consecutive line hashes the smallest is selected as a
fingerprint. Equal runs select an equal fingerprint, so positions are joined on fingerprints only,
and all text without a repeated one is set aside. Around a repeated fingerprint, matches are extended
both ways over all runs that select it, and each run's earliest occurrence stays. Long runs of fewer lines,
and whole short documents, are fingerprints by themselves.

NULL and empty texts have no lines, a NULL id comes first, and repeated rows are copies of each
other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_LINES = 3
RUN_WORDS = 50


def solid_lines(text: str) -> tuple[list[str], list[int]]:
    """All lines of a text, and which of them are not blank."""
    lines = text.split("\n") if text else []
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def fingerprints(hashes: np.ndarray, run: int = RUN_LINES) -> Iterator[tuple[int, int, int]]:
    """(fingerprint, first run, last run) for each stretch of consecutive runs of lines that select
    the same line. Of equal hashes the last counts: the low bits hold the position, counted down."""
    if len(hashes) < run:
        return
    places = (1 << 20) - 1
    placed = (hashes & ~places) | (places - (np.arange(len(hashes)) & places))
    lowest = np.lib.stride_tricks.sliding_window_view(placed, run).min(axis=1)
    change = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    yield from zip((lowest[change] & ~places).tolist(), change.tolist(), (np.append(change[1:], len(lowest)) - 1).tolist())


def short_runs(lines: list[str], hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(fingerprint, first line, number of lines) for each run of fewer than ``RUN_LINES`` lines that
    has ``RUN_WORDS`` words or is the whole document. ``lines`` are those that are not blank."""
    words = np.array([len(line.split()) for line in lines])
    for n in range(1, min(RUN_LINES, len(lines) + 1)):
        long = sum(words[k : len(words) - n + 1 + k] for k in range(n)) >= RUN_WORDS
        for first in np.flatnonzero(long).tolist():
            yield _digest(b"run", hashes[first : first + n]), first, n
    if 0 < len(lines) < RUN_LINES and words.sum() < RUN_WORDS:
        yield _digest(b"document", hashes), 0, len(lines)


def _digest(kind: bytes, hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(kind + hashes.tobytes())).view(np.int64))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            lines, solid = solid_lines(text or "")
            hashes = np.array([xxhash.xxh3_64_intdigest(lines[i].strip().encode()) for i in solid], dtype=np.uint64).view(np.int64)
            for mark, first, last in fingerprints(hashes):
                found.append((mark, row, first, RUN_LINES, hashes[first : last + RUN_LINES]))
            for mark, first, n in short_runs([lines[i] for i in solid], hashes):
                found.append((mark, row, first, n, [mark] * n))
        if found:
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*found), types)], names=["mark", "row", "first", "n_lines", "around"])


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            lines, solid = solid_lines(text or "")
            keep = np.ones(len(lines) + 1, dtype=bool)
            for run in runs or []:
                end = run["line"] + run["n_lines"]
                keep[solid[run["line"]] : solid[end] if end < len(solid) else len(lines)] = False
            texts.append(text if keep.all() else "\n".join(line for line, k in zip(lines, keep) if k))
            totals.append(len(lines))
            removed.append(int((~keep).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, type=pa.string()), pa.array(totals, type=pa.int64()), pa.array(removed, type=pa.int64())],
            names=["id", "text", "n_lines", "n_removed"],
        )


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the text that is left, ``n_lines`` and ``n_removed``."""
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), "texts", by="row")
    found = texts.select("row", "text").mapInArrow(_fingerprint_rows, "mark bigint, row bigint, first int, n_lines int, around array<bigint>")
    repeated = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("mark"))).where("n > 1")
    # Each run of lines around a repeated fingerprint, with its place in the reading order.
    runs = stored(
        repeated.select("row", "first", "n_lines", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("around") - F.col("n_lines") + 1), lambda i: F.xxhash64(F.slice("around", i, F.col("n_lines")))
        )).alias("k", "run"))
        .join(texts.select("row", "id"), "row")
        .select("run", F.struct("id", "row", (F.col("first") + F.col("k")).alias("line"), "n_lines").alias("place")),
        "line-runs",
    )
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = runs.join(earliest, "run").where("NOT (place <=> earliest)").groupBy("place.row").agg(F.collect_list(F.struct("place.line", "place.n_lines")).alias("runs"))
    id_type = docs.schema[id_column].dataType.simpleString()
    left = texts.join(later, "row", "left").select("id", "text", "runs").mapInArrow(_without_runs, f"id {id_type}, text string, n_lines bigint, n_removed bigint")
    return left.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_lines", "n_removed")
