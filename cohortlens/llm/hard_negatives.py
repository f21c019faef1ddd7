"""Hard negatives for contrastive training: rows with another label that an anchor is nearly as close to
as to one of its positives.

An anchor's positives are its closest rows of the same label. Per positive, the closest rows of other labels whose score
lies in a band below the positive's are its negatives. Scores are inner products of whole numbers, so
they are exact; ties go to the smaller id.

Anchors are compared with all rows, in blocks of bounded size. Most inner products are never computed:

1. Each vector is cut into segments, and each segment is summed up by its mean and its deviation from it. The
   product of two means, plus or minus the product of the deviations, bounds the segments' inner product.
2. The lower bounds of an anchor's rows tell which score its best rows reach at least. Rows whose upper
   bound is below that are dropped. This is done with a few long segments first, then with more, shorter ones.
3. Rows that are left are scored exactly.

Rows with a NULL label, a NULL vector or a NULL component take no part. Shorter vectors count as filled up with
zeros. Rows that repeat an id count as rows of their own; a NULL id comes last among ties. Scores
must stay below 2**56.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Segments per vector, coarse to fine.
LEVELS = (4, 16)
BLOCK_BYTES = 4 << 20
_NONE = (1 << 63) - 1
_EXACT = float(1 << 53)


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of each vector, scaled so that their products add up to
    bounds of inner products. Deviations are a little too large, so that rounding loses no row."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(np.int64))
    sizes = np.diff(np.append(edges, vectors.shape[1]))
    means = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(sizes)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0) + 1e-12 * squares)


class Block:
    """Some rows of a packed table: leading columns, and vectors with their summaries."""

    def __init__(self, data: bytes, width: int, leading: int, dimensions: int):
        table = np.frombuffer(data, dtype=np.int64).reshape(-1, width)
        self.columns = table[:, :leading].T
        self.whole = np.zeros((len(table), dimensions), dtype=np.int64)
        self.whole[:, : width - leading] = table[:, leading:]
        self.vectors = self.whole.astype(np.float64)
        self.levels = [summaries(self.vectors, n) for n in LEVELS]
        self.norm = float(np.sqrt((self.vectors * self.vectors).sum(axis=1).max(initial=0)))


def best_rows(rows: Block, anchors: Block, a: int, wanted: np.ndarray, bands: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per band (lowest and highest score), positions and scores of the ``most`` best wanted rows."""
    left = np.flatnonzero(wanted)
    for (means, deviations), (mean, deviation) in zip(rows.levels, anchors.levels):
        centre, reach = means[left] @ mean[a], deviations[left] @ deviation[a]
        low, high = centre - reach, centre + reach
        needed = np.zeros(len(left), dtype=bool)
        for lowest, highest in bands:
            if lowest > highest:
                continue
            sure = low[(low >= lowest) & (high <= highest)]
            bar = np.partition(sure, -most)[-most] if len(sure) >= most else lowest
            needed |= (high >= bar) & (low <= highest)
        left = left[needed]
    exact = rows.norm * anchors.norm < _EXACT
    scores = (rows.vectors[left] @ anchors.vectors[a]).astype(np.int64) if exact else rows.whole[left] @ anchors.whole[a]
    found = []
    for lowest, highest in bands:
        inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
        if len(inside) > most:
            inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
        order = np.lexsort((rows.columns[0][left[inside]], rows.columns[1][left[inside]], -scores[inside]))[:most]
        found.append((left[inside[order]], scores[inside[order]]))
    return found


def _packed(vectors: DataFrame, *leading: Column) -> DataFrame:
    """Rows as blocks: matrices of 64-bit numbers, ``leading`` ones before each vector."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0)
            sizes = np.diff(numbers.offsets.to_numpy())
            table = np.zeros((len(sizes), int(sizes.max(initial=1))), dtype=np.int64)
            table[np.arange(table.shape[1]) < sizes[:, None]] = numbers.flatten().to_numpy()
            step = max(1, BLOCK_BYTES // (8 * table.shape[1]))
            parts = [table[low : low + step].tobytes() for low in range(0, len(table), step)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, type=pa.binary()), pa.array([table.shape[1]] * len(parts), type=pa.int64())], names=["data", "width"])

    return vectors.select(F.concat(F.array(*leading), "vector")).mapInArrow(pack, "data binary, width bigint")


def _compare(anchors: DataFrame, rows: DataFrame, n_blocks: int, leading: int, same_label: bool, most: int) -> DataFrame:
    """The best rows of every block of ``rows`` for every anchor and band: ``anchor``, ``band``,
    ``row``, ``id`` and ``score``. Bands are the anchors' leading columns after the first three."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, width, own, own_width in zip(*(c.to_pylist() for c in batch.columns)):
                dimensions = max(width - leading, own_width - 3, 1)
                anchors, rows = Block(data, width, leading, dimensions), Block(own, own_width, 3, dimensions)
                found = []
                for a, (number, _, label, *limits) in enumerate(anchors.columns.T.tolist()):
                    wanted = (rows.columns[2] == label) & (rows.columns[0] != number) if same_label else rows.columns[2] != label
                    bands = [(lowest, highest) for lowest, highest in zip(limits[::2], limits[1::2])] or [(-_NONE, _NONE)]
                    for band, (at, scores) in enumerate(best_rows(rows, anchors, a, wanted, bands, most)):
                        found.append((np.full(len(at), number), np.full(len(at), band), rows.columns[0][at], rows.columns[1][at], scores))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "band", "row", "id", "score"])

    # Every block of rows has a slot, and every block of anchors goes to every slot.
    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = anchors.select("data", "width", every.alias("slot")).repartition(n_blocks, "slot")
    pairs = left.join(rows.repartition(n_blocks, "slot"), "slot").select("data", "width", "own", "own_width")
    return pairs.mapInArrow(compare, "anchor bigint, band bigint, row bigint, id bigint, score bigint")


def _percent(score: Column, percent: int) -> Column:
    """``percent`` percent of a whole number, rounded down."""
    product = score * percent
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("bigint")


def _first(found: DataFrame, most: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Per anchor, positive and negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Vectors hold whole numbers. ``band`` gives the least and the
    greatest score of a negative in percent of the positive's."""
    vector = F.col(vector_column).cast("array<bigint>")
    usable = F.col(label_column).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    numbered = stored(
        vectors.where(usable).select(
            F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_column).cast("bigint"), F.lit(_NONE)).alias("id"),
            F.xxhash64(label_column).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "vectors",
    )
    names = ("row", "id", "label")
    rows = stored(_packed(numbered, *names).select(F.col("data").alias("own"), F.col("width").alias("own_width")), "vector-blocks")
    n_blocks = max(1, rows.count())
    rows = rows.withColumn("slot", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).cast("int"))

    anchors = numbered.where("is_anchor")
    best = _compare(_packed(anchors, *names), rows, n_blocks, 3, True, positives)
    chosen = _first(best, positives, "anchor").join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    chosen = stored(chosen.select("anchor", "anchor_id", "rank", F.col("id").alias("positive"), "score"), "positives")

    # The bands in which the negatives of each positive lie, in whole numbers. An empty one stands for a missing positive.
    bands = [
        F.coalesce(F.max(F.when(F.col("rank") == k, limit)), F.lit(none)).alias(f"{name}_{k}")
        for k in range(1, positives + 1)
        for name, limit, none in (("lowest", -_percent(-F.col("score"), band[0]), 1), ("highest", _percent(F.col("score"), band[1]), 0))
    ]
    limited = anchors.join(chosen.groupBy(F.col("anchor").alias("row")).agg(*bands), "row")
    leading = [*names, *(f"{name}_{k}" for k in range(1, positives + 1) for name in ("lowest", "highest"))]
    near = _compare(_packed(limited, *leading), rows, n_blocks, len(leading), False, negatives)
    mined = _first(near.withColumn("positive_rank", F.col("band") + 1), negatives, "anchor", "positive_rank")

    def known(column: str) -> Column:
        return F.when(F.col(column) != _NONE, F.col(column))

    return (
        mined.select("anchor", "positive_rank", "rank", F.col("id").alias("negative"), F.col("score").alias("negative_score"))
        .join(chosen.withColumnsRenamed({"rank": "positive_rank", "score": "positive_score"}), ["anchor", "positive_rank"])
        .select(known("anchor_id").alias("anchor_id"), known("positive").alias("positive_id"), "rank", known("negative").alias("negative_id"), "positive_score", "negative_score")
    )
