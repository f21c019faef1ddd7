"""Finding benchmark items inside training documents.

A benchmark item is short and a document may be very long, so their Jaccard similarity says little.
What counts is containment: the share of the item's word shingles that the document holds. The
search is a containment MinHash:

1. Items are partitioned by size. A larger item is searched by the shingles that are smallest under
   each of ``N_HASHES`` hash functions. Each such minimum lies in a document with a probability equal
   to the containment, so a document holding 75 % of an item misses all of them about once in 10^19
   cases. An item of up to ``SMALL_ITEM`` shingles needs no luck: a document that holds enough of it can
   lack only a few, so one shingle more than these is searched, the rarest in the benchmark first.
2. Documents are read once, whole. Only shingles that some item may have leave the task, and only from
   documents with a shingle that is searched for. Joined on the shingle, they give candidate items.
3. Candidates are verified on exact shingle sets, by joins.

Items are shingled in tasks. All that passes through Spark's driver is two bit maps of a fixed size that
tell which shingles may belong to an item. A benchmark with many more shingles than ``FILTER_BITS`` has
positions makes them less selective, but loses nothing.

An item with fewer than five words is one shingle of that length. NULL, empty or whitespace-only
texts and items match nothing. Repeated items are searched once and reported once each by their ids;
repeated documents are reported once each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.hashing import SHINGLE_WORDS, mix, row_runs, sequence_hashes, shingle_sets, text_bytes, word_hashes
from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_CONTAINMENT = 0.75
SMALL_ITEM = 32
N_HASHES = 32
FILTER_BITS = 26


def minima(shingles: np.ndarray) -> np.ndarray:
    """The shingles that are smallest under each hash function."""
    seeds = mix(np.arange(1, N_HASHES + 1, dtype=np.uint64))
    return np.unique([shingles[np.argmin(mix(shingles ^ seed))] for seed in seeds])


def lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column with one list of 64-bit integers per array."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate([*values, np.zeros(0, dtype=np.uint64)]).astype(np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item with words: words per shingle, its shingle set and, for larger items, its minima."""
    for batch in batches:
        for low, n in row_runs(batch.column(1)):
            ids, texts = batch.column(0).slice(low, n), batch.column(1).slice(low, n)
            n_words = np.diff(word_hashes(*text_bytes(texts))[1])
            sets = list(shingle_sets(texts))
            searched = [minima(s) if len(s) > SMALL_ITEM else s[:0] for s in sets]
            rows = [ids, pa.array(np.minimum(n_words, SHINGLE_WORDS)), lists(sets), lists(searched)]
            yield pa.RecordBatch.from_arrays(rows, names=["id", "width", "shingles", "searched"]).filter(pa.array(n_words > 0))


def searched_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """(item, shingle): what each item is searched by."""
    large = items.select("item", F.explode("searched").alias("shingle"))
    links = items.select("item", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    uses = links.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    small = links.where(F.col("n") <= SMALL_ITEM).join(uses, "shingle").groupBy("item", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("rarest"))
    may_lack = F.col("n") - F.ceil(F.lit(threshold) * F.col("n"))
    return large.unionAll(small.select("item", F.explode(F.slice("rarest", F.lit(1), (may_lack + 1).cast("int"))).alias("s")).select("item", "s.shingle"))


def bit_map(shingles: DataFrame) -> np.ndarray:
    """A map of ``2 ** FILTER_BITS`` bits with one set for each value of the column ``shingle``."""
    at = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = shingles.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, CAST(shiftrightunsigned(shingle, {}) & 63 AS INT))".format(64 - FILTER_BITS)).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def marked(bits: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Which shingles have their bit set."""
    at = shingles >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def possible_shingles(texts: pa.Array, widths: list[int], known: np.ndarray, searched: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, distinct shingles that items may have) for texts with one that is searched for."""
    for low, n in row_runs(texts):
        words, at = word_hashes(*text_bytes(texts.slice(low, n)))
        owners, found = [], []
        for width in widths:
            shingles = sequence_hashes(words, width)
            hits = np.flatnonzero(marked(known, shingles))
            text = np.searchsorted(at, hits, "right") - 1
            whole = hits + width <= at[text + 1]
            owners.append(text[whole])
            found.append(shingles[hits[whole]])
        owner, shingle = np.concatenate(owners), np.concatenate(found)
        order = np.argsort(owner, kind="stable")
        owner, shingle = owner[order], shingle[order]
        for text in np.unique(owner[marked(searched, shingle)]).tolist():
            first, last = np.searchsorted(owner, [text, text + 1])
            yield low + text, np.unique(shingle[first:last])


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item that it contains: the ids, ``shared_shingles``,
    ``item_shingles`` and ``containment``."""
    spark = docs.sparkSession
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = f"id {item_type}, width bigint, shingles array<bigint>, searched array<bigint>"
    named = stored(benchmark.select(item_column, "text").mapInArrow(shingle_items, schema).withColumn("item", F.xxhash64("shingles")), "benchmark-items")
    items = named.dropDuplicates(["item"])
    searched = stored(searched_shingles(items, threshold), "searched-shingles")
    widths = sorted(r[0] for r in named.select("width").distinct().collect())
    maps = spark.sparkContext.broadcast((bit_map(items.select(F.explode("shingles").alias("shingle"))), bit_map(searched)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = list(possible_shingles(batch.column(1), widths, *maps.value)) if widths else []
            if found:
                texts, shingles = zip(*found)
                rows = pa.array(np.array(texts, dtype=np.int64) + row)
                yield pa.RecordBatch.from_arrays([rows, batch.column(0).take(pa.array(texts)), lists(shingles)], names=["row", "id", "shingles"])
            row += len(batch)

    schema = f"row bigint, id {docs.schema[id_column].dataType.simpleString()}, shingles array<bigint>"
    found = stored(docs.select(id_column, text_column).mapInArrow(search, schema), "possible-shingles")
    held = found.select("row", F.explode("shingles").alias("shingle"))
    candidates = held.join(searched, "shingle").select("row", "item").distinct()
    wanted = candidates.join(items.select("item", "shingles"), "item").select("row", "item", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = wanted.join(held, ["row", "shingle"]).groupBy("row", "item", "n").agg(F.count(F.lit(1)).alias("shared"))
    contained = shared.where(F.col("shared") >= F.lit(threshold) * F.col("n"))
    return (
        contained.join(found.select("row", F.col("id").alias("doc")), "row")
        .join(named.select("item", F.col("id").alias("name")), "item")
        .select(F.col("doc").alias(id_column), F.col("name").alias(item_column), F.col("shared").alias("shared_shingles"), F.col("n").alias("item_shingles"), (F.col("shared") / F.col("n")).alias("containment"))
    )
