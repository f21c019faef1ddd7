"""The corpus operators applied to whole tables, each taking ``(spark, tables_dir)``.

They return identifiers, counts and digests, which can be compared and joined cheaply; the operators
themselves return texts, spans and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    chat,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    periodic_runs,
    personal_data,
    sharding,
    substring_dedup,
    toxicity,
    url_trust,
)
from cohortlens.workspace import stored

SHARDS = 40
TOKENIZER = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: which document of its group of equal texts stays."""
    return exact_dedup.mark_copies(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, fitting rule and verdict."""
    return url_trust.judge_pages(table(spark, tables_dir, "pages"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its component of near-duplicates and whether it stays."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and benchmark item that it contains: the overlap."""
    return decontamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data it holds, and where."""
    found = personal_data.personal_spans(table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(exact), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines repeat an earlier run, and a digest of what is left."""
    left = line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity by a model that never saw the labels of a fifth of all documents."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a tokenised document: its place in the training sequences."""
    pieces = packing.tokenized_pieces(table(spark, tables_dir, "documents"), tokenizer_file())
    digested = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.place_pieces(stored(digested, "token-pieces"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shard of 40 with equal row counts, and its place there."""
    shards = sharding.assign_shards(table(spark, tables_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many bytes repeat an earlier passage, and a digest of what is left."""
    left = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: its turns and the text to learn, read back from the formatted tokens."""
    read = chat.read_turns(chat.format_conversations(turns, tokenizer), tokenizer)
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned_texts")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with the most periods, and a digest of what is left."""
    found = periodic_runs.collapse_runs(docs)
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
