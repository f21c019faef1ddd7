"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one before kept.
``run`` writes each stage's result to the shared folder and reads it back for the next, so a lost
executor costs at most one stage. All stages but the last keep the columns of ``documents``.

Rows that share a ``doc_id`` are told apart by their text where a decision is about texts. A NULL
text counts as empty throughout, and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from cohortlens.llm.queries import table, tokenizer_file
from cohortlens.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the classifier finds toxic; it learns from the labelled ones."""
    weights = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    # Whole rows are carried along, so that a column of their own named like the score stays as it is.
    rows = docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"))
    return toxicity.score(rows, weights).where("toxicity < 0.5").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc"), "text")
    leaks = decontamination.contained_items(keyed, table(spark, tables_dir, "benchmark"), id_column="doc").select("doc.*").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokenised documents in training sequences."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file()).drop("tokens")
    return packing.place_pieces(stored(pieces, "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
