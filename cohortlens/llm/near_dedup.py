"""Near-duplicate documents by word shingles, found with tensored MinHash tables.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at least
``MIN_PERCENT`` %. Documents that reach each other over links form a component.

1. Documents with equal sets form a class. From here on, one document stands for each class.
2. Each set gets ``SINGLES + 2 * DOUBLES`` minhashes: ``SINGLES`` on their own and ``DOUBLES`` in
   twos. Every combination of a single and a double is the key of one table, so ``SINGLES *
   DOUBLES`` tables of three minhashes cost little more than a square root of the hashing. Two
   sets at the threshold share no key once in about 10,000 cases, and closer ones far more rarely.
3. In each bucket, every document is first compared with one centre. Links found this way join most
   copies into components, while the pairs within a large group of copies are never formed.
4. Then all remaining pairs of a bucket that lie in different components are compared, so no link
   that could join components is missed. Large buckets are cut into blocks, and each pair of blocks
   is compared inside a task, which puts out only links that join components. So a large group whose
   similarities lie around the threshold costs comparisons, but no shuffled or stored pairs.
5. Every link is confirmed on the two full shingle sets.

A text with fewer than five words has its whole word sequence as one shingle; one without words
(NULL, empty, blank) is linked with nothing. Repeated rows are copies of each other. Rows with a
NULL id take part, but a component is named by its smallest id that is not NULL. In a component
without any id, no row can stand for the others by its id, so all are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.llm.hashing import mix, overlap, shingle_sets
from cohortlens.operators.components import connected_components
from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PERCENT = 75
SINGLES = 7
DOUBLES = 12

# Documents and shingles that a block of a large bucket holds on average.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000


def minhashes(shingles: np.ndarray, n: int = SINGLES + 2 * DOUBLES) -> np.ndarray:
    """The smallest value of the set under each of ``n`` hash functions, as 32-bit integers."""
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))[:, None]
    lowest = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    for low in range(0, len(shingles), 50_000):
        part = (shingles[None, low : low + 50_000] ^ seeds) * (seeds | np.uint64(1))
        lowest = np.minimum(lowest, part.min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, a key of the text, the size and a digest of its shingle set, and minhashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lowest = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                sums = [np.add.reduce(mix(shingles + np.uint64(k))) for k in (1, 2)]
                digests.append(np.array(sums, dtype=np.uint64).tobytes())
                lowest.append(minhashes(shingles))
            n = SINGLES + 2 * DOUBLES
            offsets = pa.array(np.arange(0, n * len(lowest) + 1, n), type=pa.int32())
            values = pa.array(np.concatenate(lowest) if lowest else [], type=pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, type=pa.int64()), pa.array(digests, type=pa.binary()), pa.ListArray.from_arrays(offsets, values)],
                names=["id", "text_key", "n_shingles", "digest", "minhashes"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, text_key bigint, n_shingles bigint, digest binary, minhashes array<int>"
    return _keyed(docs, id_column, text_column).mapInArrow(sign, schema)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column)
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _table_keys() -> Column:
    """One key per table: a single minhash combined with a double one."""
    at = lambda i: F.get("minhashes", F.lit(i))
    return F.array(*[
        F.xxhash64(F.lit(s * DOUBLES + d), at(s), at(SINGLES + 2 * d), at(SINGLES + 2 * d + 1))
        for s in range(SINGLES)
        for d in range(DOUBLES)
    ])


def _like_sizes(a: str, b: str) -> Column:
    """Sets of too different sizes can't be linked."""
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are linked, judged on their full sets."""
    full = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"s{side}"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("sa"), batch.column("sb")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                shared = overlap(a, b)
                linked.append(100 * shared >= MIN_PERCENT * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))

    compared = pairs.join(full("a"), "a").join(full("b"), "b").select("a", "b", "sa", "sb")
    return compared.mapInArrow(confirm, "a bigint, b bigint")


def _pairs_with_centres(shared: DataFrame) -> DataFrame:
    """Each document of a bucket with the bucket's centre: the first in one random order of all
    documents, so that a group has few centres over all its buckets."""
    centres = shared.groupBy("key").agg(F.min(F.struct(F.xxhash64("node").alias("order"), "node", "n")).alias("c"))
    both = shared.join(centres, "key").where((F.col("node") != F.col("c.node")) & _like_sizes("n", "c.n"))
    return both.select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct()


def _mixed_buckets(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The buckets that hold documents of several components, and how many blocks each needs."""
    member = shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    totals = member.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"),
    )
    return member.join(totals.where("low != high").select("key", "blocks"), "key")


def _in_blocks(member: DataFrame) -> DataFrame:
    """Deal each bucket's documents into blocks. Each two blocks form a ``meeting``, and so does each
    block with itself; a document goes to all meetings of its block."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = member.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meeting = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(meeting.alias("meeting"), "block", "other", "table", "node", "n", "component", "minhashes")


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches sorted by ``meeting`` anew so that none ends within a meeting."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        meetings = batch.column("meeting").to_numpy()
        cut = int(np.searchsorted(meetings, meetings[-1]))
        if held and (cut or last != meetings[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
        last = meetings[-1]
    if held:
        yield pa.Table.from_batches(held)


def _likely_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs within meetings that may be linked: from different components and of like
    sizes. A pair that shares several tables counts in the first."""
    meeting, block, other, table, n, component = (
        rows.column(c).to_numpy() for c in ("meeting", "block", "other", "table", "n", "component")
    )
    lowest = rows.column("minhashes").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    a, lag = np.arange(len(rows)), 0
    while len(a):
        # Compare each row with the one ``lag`` places on, over all meetings at once.
        lag += 1
        a = a[a + lag < len(rows)]
        a = a[meeting[a] == meeting[a + lag]]
        b = a + lag
        fit = (component[a] != component[b]) & ((block[a] != block[b]) | (block[a] == other[a]))
        fit &= 100 * np.minimum(n[a], n[b]) >= MIN_PERCENT * np.maximum(n[a], n[b])
        one, two = a[fit], b[fit]
        same = lowest[one] == lowest[two]
        single = same[:, :SINGLES].argmax(axis=1)
        double = (same[:, SINGLES::2] & same[:, SINGLES + 1 :: 2]).argmax(axis=1)
        likely = single * DOUBLES + double == table[one]
        yield one[likely], two[likely]


def _with_likely_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are in any likely pair; only these need their shingle sets."""
    for rows in _whole_meetings(batches):
        found = np.zeros(len(rows), dtype=bool)
        for a, b in _likely_pairs(rows):
            found[a] = found[b] = True
        yield from rows.filter(pa.array(found)).to_batches()


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components. Components joined within a meeting count as one there, so
    a meeting yields fewer links than it has documents."""
    for rows in _whole_meetings(batches):
        meeting, node, component = (rows.column(c).to_numpy() for c in ("meeting", "node", "component"))
        component = component.copy()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows.column("shingles").combine_chunks()]
        linked = []
        for a, b in (pair for pairs in _likely_pairs(rows) for pair in zip(*pairs)):
            if component[a] == component[b]:
                continue
            shared = overlap(sets[a], sets[b])
            if 100 * shared >= MIN_PERCENT * (len(sets[a]) + len(sets[b]) - shared):
                linked.append((node[a], node[b]))
                present = component[np.searchsorted(meeting, meeting[a]) : np.searchsorted(meeting, meeting[a], "right")]
                present[present == component[b]] = component[a]
        ends = np.array(linked, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _links_between_components(member: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the components of the mixed buckets ``member``."""
    met = _in_blocks(member.join(nodes.select("node", "minhashes"), "node"))
    together = lambda rows: rows.repartition("meeting").sortWithinPartitions("meeting")
    likely = together(met).mapInArrow(_with_likely_partner, met.schema)
    return together(likely.join(sets, "node")).mapInArrow(_joining_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``text_key`` (hash of the text), ``n_shingles``,
    ``component_id`` (smallest id of its component) and ``kept`` (the row has that id)."""
    signed = stored(_signatures(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id()), "signatures")

    classes = stored(
        signed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("row").alias("node"), F.min("id").alias("first_id")),
        "shingle-classes",
    )
    nodes = signed.join(classes.select("node"), F.col("row") == F.col("node")).select("node", "id", "text_key", "n_shingles", "minhashes")

    bucket = Window.partitionBy("key")
    entries = nodes.select("node", F.col("n_shingles").alias("n"), F.posexplode(_table_keys()).alias("table", "key"))
    shared = stored(
        entries.withColumn("size", F.count(F.lit(1)).over(bucket)).where("size > 1").select("key", "table", "node", "n"), "shared-buckets"
    )

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], type=pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], names=["node", "shingles"])

    involved = nodes.join(shared.select("node").distinct(), "node").select("node", F.col("id").alias("own_id"), F.col("text_key").alias("own_key"))
    texts = _keyed(docs, id_column, text_column).join(involved, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")))
    # Repeated rows match alike; one of them is enough.
    sets = stored(texts.select("node", "text").dropDuplicates(["node"]).mapInArrow(to_sets, "node bigint, shingles binary"), "shingle-sets")

    links = stored(_confirmed(_pairs_with_centres(shared), sets), "links")
    member = _mixed_buckets(shared, connected_components(links))
    links = links.unionAll(stored(_links_between_components(member, nodes, sets), "joining-links"))
    joined = connected_components(links)

    groups = classes.join(joined, "node", "left").select("digest", "n_shingles", "first_id", F.coalesce("component", "node").alias("component"))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(named, "component").select("digest", "n_shingles", "component_id")
    found = signed.join(groups, ["digest", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_column), "text_key", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
