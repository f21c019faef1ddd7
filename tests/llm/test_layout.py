"""Packing into sequences and sharding."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import packing, sharding
from cohortlens.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    """The same vocabulary in another library, to compare with."""
    return Tokenizer.from_file(tokenizer_file().replace(".tiktoken", ".json"))


def test_tokens_and_places(tokenizer, documents, corpus, repeated_rows, no_documents):
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in corpus}
    found, places = defaultdict(dict), defaultdict(list)
    for r in packing.pack(documents, tokenizer_file()).collect():
        ids = memoryview(bytes(r["tokens"])).cast("I").tolist()
        assert len(ids) == r["length"]
        found[r["doc_id"]][r["start"]] = ids
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: list(itertools.chain(*(p[k] for k in sorted(p)))) for i, p in found.items()} == expected
    for held in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(places) <= -(-sum(map(len, expected.values())) // 1024) + 1
    assert packing.pack(no_documents, tokenizer_file()).count() == 0
    assert packing.pack(repeated_rows, tokenizer_file()).count() >= repeated_rows.count()


@pytest.mark.parametrize("text", ["a  b", "a   b", " a", "a ", "a  ", "\n a", "a \n b", "a\n  b", "it's 5 o'clock  ", "x <|endoftext|> y", "日本 語 é", "\u00a0 a \u2003 b", " ", "   ", "<|endoftext|>", "a  <|endoftext|>  b", "a" + "\n" * 2_000_000, " " * 30_000 + "b c", "\u3000" * 20_000 + "<|endoftext|>"])
def test_words_give_the_same_ids_as_whole_texts(tokenizer, text):
    with open(tokenizer_file(), "rb") as f:
        cached = packing.WordCachedTokenizer(f.read())
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert memoryview(cached.encode([text])[0]).cast("I").tolist() == whole


def test_plan_uses_each_rank_once_and_fills_sequences():
    rng = random.Random(1)
    histogram = Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(20_000))
    taken = defaultdict(list)
    for length, low, high, sequence, each, offset in packing.plan_slots(histogram):
        for k in range(high - low):
            taken[sequence + k // each].append((offset + k % each * length, length, low + k))
    assert Counter((n, rank) for held in taken.values() for _, n, rank in held) == Counter((n, r) for n, count in histogram.items() for r in range(count))
    for held in taken.values():
        held.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(held, held[1:])) and held[0][0] == 0 and held[-1][0] + held[-1][1] <= 1024
    assert len(taken) <= 1.002 * sum(n * c for n, c in histogram.items()) / 1024 + 1


def test_hilbert_curve_visits_neighbours(spark):
    grid = spark.range(4096).select(*[F.shiftright("id", 4 * k).bitwiseAND(F.lit(15)).alias(f"x{k}") for k in range(3)])
    points = grid.withColumn("at", sharding.hilbert_index([F.col(f"x{k}") for k in range(3)])).orderBy("at").collect()
    assert [p["at"] for p in points] == list(range(4096))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(points, points[1:]))


def test_shards(documents, corpus, no_documents, repeated_rows, tmp_path):
    shards = sharding.assign_shards(documents, 7)
    found = shards.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, *_ in corpus)
    assert {r["doc_id"]: r["size"] for r in found} == {i: len((t or "").encode()) + 16 for i, t, *_ in corpus}
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert set(by_shard) == set(range(7)) and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sharding.assign_shards(no_documents, 7).count() == 0
    assert sharding.assign_shards(repeated_rows, 7).select("shard", "slot").distinct().count() == repeated_rows.count()
    sharding.write_shards(documents, shards, str(tmp_path / "out"))
    assert documents.sparkSession.read.parquet(str(tmp_path / "out")).count() == documents.count()


def test_texts_with_a_common_start_are_told_apart(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a' AS text", "concat('crawl-', id % 4) AS source")
    shards = sharding.assign_shards(docs, 4, ("source",)).join(docs, "doc_id")
    assert shards.select("shard", "source").distinct().count() == 4


def test_cuts_of_texts_come_from_all_rows(spark):
    rows = spark.range(30_000).selectExpr("id", "id AS text_crc32", "concat(if(id % 3 = 0, 'é', 'z'), id * 7919 % 30000) AS value")
    values = sorted((r["value"] for r in rows.collect()), key=str.encode)
    assert sharding.step_bounds(rows, "value") == [values[30_000 * i // 16] for i in range(1, 16)]
    few = spark.range(1000).selectExpr("if(id < 900, 'a', if(id < 990, 'b', NULL)) AS value")
    assert sharding.step_bounds(few, "value") == ["a"] * 14 + ["b"]
    assert sharding.step_bounds(few.where("value IS NULL"), "value") == []


def test_rows_that_share_an_id_are_written_once_each(spark, tmp_path):
    rows = [(1, "a", "x"), (1, "b", "y"), (1, "b", "y"), (None, "c", "z"), (None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard_name string").repartition(3)
    sharding.write_shards(docs, sharding.assign_shards(docs, 2, ("size",)), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out")).select(docs.columns)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(rows, key=repr)
