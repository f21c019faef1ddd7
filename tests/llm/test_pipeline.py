"""Stages of the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.workspace import stored


def test_leaking_documents_are_told_apart_by_their_text(spark, tmp_path):
    """Without an id, or with one that a clean document has too. The texts are made up."""
    item = "which of these seven rivers flows north through the old town"
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak, clean = f"Question: {item} and why?", "a page about gardens and the birds that live in them"
    rows = [(None, leak), (None, clean), (5, leak), (5, clean), (6, clean), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([r for r in rows if r[1] != leak], key=str)


def test_a_column_named_like_the_score_is_kept(spark, tmp_path):
    """Made-up texts, every third one toxic."""
    rows = [(i, f"word{i % 7} word{i % 11} word{i % 13}" + " vile" * (i % 3 == 0), f"own {i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity string")
    docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [r for r in rows if r[0] % 3]


def test_all_stages(spark, sf0001, monkeypatch):
    """Packed pieces come from documents that every stage kept."""
    docs = corpus_pipeline.table(spark, sf0001, "documents")
    results = [docs]

    def kept(df, label):
        results.append(stored(df, label))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", kept)
    pieces = corpus_pipeline.run(spark, sf0001)
    stages = results[: len(corpus_pipeline.STAGES)]
    for before, after in zip(stages, stages[1:]):
        assert after.columns == docs.columns and after.exceptAll(before).count() == 0
    assert 0 < stages[-1].count() < docs.count()
    assert {r[0] for r in pieces.select("doc_id").collect()} == {r[0] for r in stages[-1].select("doc_id").collect()}
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n != end OR end > 1024").count() == 0
