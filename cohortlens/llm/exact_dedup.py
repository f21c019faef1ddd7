"""Exact de-duplication that survives texts copied into a large share of all rows.

A Misra-Gries-type summary (Spark's ``approx_top_k``, a frequent-items sketch) names the texts
that may be frequent. Their exact counts and winning rows are computed with map-side partial
aggregation, and the winners, at most ``FREQUENT_TEXTS`` rows, are broadcast: copies of a frequent
text are settled where they are read and never shuffled. All other texts have few copies and are
grouped by an ordinary shuffle.

Two texts are equal when they are identical after lower-casing A-Z. NULL counts as empty. Of equal
texts, the row with the largest id stays; a NULL id is smaller than any other, and of repeated rows
exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.workspace import stored

FREQUENT_TEXTS = 1000
TRACKED_TEXTS = 10_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded_text(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters kept; NULL is empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _winners(digests: DataFrame) -> DataFrame:
    """Of the texts that the summary names as frequent: digest, exact count and winning row."""
    named = (
        digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT_TEXTS}, {TRACKED_TEXTS})").alias("top"))
        .select(F.explode("top.item").alias("digest"))
    )
    return (
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("frequent_size"), F.max(F.struct("id", "row")).alias("winner"))
        .where("frequent_size > 1")
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the folded text). Other columns are not read."""
    digests = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.sha2(folded_text(F.col(text_column)), 256).alias("digest"),
        ),
        "text-digests",
    )
    marked = digests.join(F.broadcast(stored(_winners(digests), "frequent-texts")), "digest", "left")
    settled = marked.where("winner IS NOT NULL").select(
        "id", "row", "digest", "winner", F.col("frequent_size").alias("group_size")
    )
    group = Window.partitionBy("digest")
    rest = marked.where("winner IS NULL").select(
        "id",
        "row",
        "digest",
        F.max(F.struct("id", "row")).over(group).alias("winner"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return settled.unionAll(rest).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Copies of frequent texts are removed
    as they are read; only what is left is shuffled."""
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")
    keyed = docs.select(
        row, F.col(id_column).alias("id"), F.sha2(folded_text(F.col(text_column)), 256).alias("digest")
    )
    digests = stored(keyed.select("id", F.lit(0).alias("row"), "digest"), "text-digests")
    winners = stored(_winners(digests), "frequent-texts")
    left = keyed.join(F.broadcast(winners), "digest", "left").where(
        "winner IS NULL OR id <=> winner.id"
    )
    newest = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(newest)).where("place = 1").select("doc.*")
