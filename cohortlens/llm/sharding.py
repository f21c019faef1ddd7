"""Even shards in which documents with like metadata lie together.

Several metadata dimensions are cut at their quantiles into ``2 ** BITS`` steps each. A Hilbert
curve through the resulting grid orders the documents, and the order is cut into runs of equal row
counts. Files written from such runs have narrow ranges in every dimension, so filters on any of
them skip most files.

The global rank comes from counts, not from a global sort: the grid has at most
``2 ** (BITS * dimensions)`` cells, each cell is split by a hash of the id into ``SPLITS`` pieces
(a hot cell thus spreads over many tasks), and a row's rank is the number of rows in earlier pieces
plus its place within its own.

NULL metadata falls into the lowest step, a NULL text has no bytes, and an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.workspace import stored

BITS = 4
SPLITS = 256
ROW_OVERHEAD = 16


def step_bounds(base: DataFrame, column: str, parts: int = 1 << BITS) -> list:
    """The values that cut a column into ``parts`` steps with about as many rows each, from all rows. Texts are ordered
    as a whole: their distinct values are dealt into ranges, and only the ranges that hold a cut are ordered inside."""
    if dict(base.dtypes)[column] != "string":
        return base.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    counts = base.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = stored(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-counts")
    sizes = sorted(ranges.groupBy("range").agg(F.sum("n")).collect())
    ends = list(accumulate(n for _, n in sizes))
    if not ends:
        return []
    cuts = []
    for i in range(1, parts):
        rank = ends[-1] * i // parts
        k = bisect_right(ends, rank)
        cuts.append((sizes[k][0], rank - (ends[k] - sizes[k][1])))
    end = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    placed = ranges.where(F.col("range").isin(*{r for r, _ in cuts})).withColumn("end", end)
    holds = [(F.col("range") == r) & (F.col("end") > at) & (F.col("end") - F.col("n") <= at) for r, at in cuts]
    found = placed.select("value", F.explode(F.array_compact(F.array(*[F.when(h, F.lit(i)) for i, h in enumerate(holds)]))).alias("cut")).collect()
    return [r["value"] for r in sorted(found, key=lambda r: r["cut"])]


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a grid point whose coordinates have ``bits`` bits each,
    by Skilling's transform."""
    n = len(axes)
    steps = F.array(*[
        F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i"))
        for b in range(bits - 1, 0, -1)
        for i in range(n)
    ])

    def undo(x: Column, step: Column) -> Column:
        own, low = F.get(x, step["i"]), step["q"] - 1
        is_set = own.bitwiseAND(step["q"]) != 0
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, j: F.when(is_set & (j == 0), v.bitwiseXOR(low))
            .when(~is_set & ((j == 0) | (j == step["i"])) & (step["i"] != 0), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def gray(x: Column) -> Column:
        return F.transform(
            x, lambda _, j: F.aggregate(F.slice(x, F.lit(1), j + 1), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
        )

    def interleave(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        flips = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        index = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for i in range(n):
                bit = F.shiftright(F.get(x, F.lit(i)).bitwiseXOR(flips), b).bitwiseAND(F.lit(1))
                index = index * 2 + bit
        return index

    start = F.array(*[a.cast("long") for a in axes])
    undone = F.aggregate(steps, start, undo)
    return F.get(F.transform(F.transform(F.array(undone), gray), interleave), F.lit(0))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: tuple[str, ...] = ("lang", "source", "size"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document: id, ``size`` (UTF-8 bytes of the text plus a fixed overhead), ``text_crc32``,
    ``shard`` (0 to ``n_shards - 1``, row counts at most one apart) and ``slot`` (its place in the
    shard, from 0 without gaps). ``size`` may be named as a dimension besides columns of ``docs``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = (F.octet_length(text) + ROW_OVERHEAD).cast("long")
    types = {**dict(docs.dtypes), "size": "bigint"}
    axes = [
        (size if d == "size" else F.col(f"`{d}`")).cast("string" if types[d] == "string" else "double").alias(f"axis{k}")
        for k, d in enumerate(dimensions)
    ]
    base = stored(
        docs.select(F.col(id_column).alias("id"), size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *axes),
        "shard-metadata",
    )

    parts = 1 << BITS
    step = [
        sum(((F.col(f"axis{k}") > F.lit(c)).cast("int") for c in step_bounds(base, f"axis{k}")), F.lit(0))
        for k in range(len(dimensions))
    ]
    step = [F.coalesce(s, F.lit(0)) for s in step]
    cell = sum((s * (parts**k) for k, s in enumerate(step)), F.lit(0))
    piece = F.pmod(F.xxhash64("id"), F.lit(SPLITS)).cast("int")
    placed = base.select("id", "size", "text_crc32", cell.alias("cell"), piece.alias("piece"))

    pieces = placed.groupBy("cell", "piece").agg(F.count(F.lit(1)).alias("n"))
    point = [F.pmod(F.floor(F.col("cell") / parts**k), F.lit(parts)) for k in range(len(dimensions))]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        pieces.groupBy("cell")
        .agg(F.sum("n").alias("cell_n"))
        .withColumn("curve", hilbert_index(point))
        .withColumn("cell_start", F.coalesce(F.sum("cell_n").over(before.orderBy("curve")), F.lit(0)))
        .withColumn("total", F.sum("cell_n").over(Window.partitionBy()))
        .select("cell", "cell_start", "total")
    )
    starts = (
        pieces.join(F.broadcast(cells), "cell")
        .withColumn("start", F.col("cell_start") + F.coalesce(F.sum("n").over(before.partitionBy("cell").orderBy("piece")), F.lit(0)))
        .select("cell", "piece", "start", "total")
    )
    own = Window.partitionBy("cell", "piece").orderBy("id", "text_crc32", "size")
    rank = F.col("start") + F.col("place") - 1
    return (
        placed.withColumn("place", F.row_number().over(own))
        .join(starts, ["cell", "piece"])
        .select(F.col("id").alias(id_column), "size", "text_crc32", F.expr(f"(start + place - 1) * {n_shards} div total").cast("int").alias("shard"), rank.alias("rank"), "total")
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}"))
        .select(id_column, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` as one folder per shard, each sorted along the curve and written by several tasks."""
    # Rows that share id and text are told apart by a number; which gets which place makes no difference.
    same = Window.partitionBy("_id", "_text").orderBy(F.lit(0))
    text = F.crc32(F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8"))
    rows = docs.withColumns({"_id": F.col(id_column), "_text": text}).withColumn("_number", F.row_number().over(same))
    places = shards.select(F.col(id_column).alias("_id"), F.col("text_crc32").alias("_text"), "shard", "slot")
    places = places.withColumn("_number", F.row_number().over(same)).withColumnsRenamed({"_id": "_own", "_text": "_own_text", "_number": "_own_number"})
    own = rows["_id"].eqNullSafe(places["_own"]) & (rows["_text"] == places["_own_text"]) & (rows["_number"] == places["_own_number"])
    placed = rows.join(places, own).select(*[rows[f"`{c}`"] for c in docs.columns], "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
