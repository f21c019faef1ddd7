"""The acquisition model: one score per company id, holdout labels unused, useful ranking."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortlens.plans import forecasts, mining


def test_scores_every_id_and_ranks_holdout(spark, sf001):
    scored = mining.acquisition_model(spark, sf001).cache()
    ids = mining.company_features(spark, sf001).select("id")
    assert scored.count() == ids.count() == scored.select("id").distinct().count()
    assert scored.where((F.col("p_acquired") < 0) | (F.col("p_acquired") > 1)).count() == 0
    assert scored.where(F.col("in_holdout") != (F.pmod("id", F.lit(5)) == 0)).count() == 0
    holdout = scored.where("in_holdout").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_acquired", labelCol="label").evaluate(holdout)
    # The holdout here has fewer than 100 acquired ids, too few for a firm AUC bound.
    assert auc >= 0.65


def test_training_rows_exclude_the_holdout(spark, sf001):
    features = mining.company_features(spark, sf001)
    train = features.where(~F.col("in_holdout"))
    assert train.where(F.pmod("id", F.lit(5)) == 0).count() == 0
    assert "status" not in features.columns


def test_holdout_statuses_change_no_score(spark, sf0001, tmp_path):
    for table in os.listdir(sf0001):
        (tmp_path / table).symlink_to(os.path.join(sf0001, table))
    companies = spark.read.parquet(f"{sf0001}/companies.parquet")
    (tmp_path / "companies.parquet").unlink()
    held_out = F.pmod("id", F.lit(mining.HOLDOUT_MODULUS)) == 0
    changed = companies.withColumn("status", F.when(held_out, "Acquired").otherwise(F.col("status")))
    changed.write.parquet(str(tmp_path / "companies.parquet"))
    scores = [
        {r["id"]: round(r["p_acquired"], 4) for r in mining.acquisition_model(spark, str(d)).collect()} for d in (sf0001, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_ranks_a_larger_holdout_well(spark, sf01):
    holdout = mining.acquisition_model(spark, sf01).where("in_holdout").withColumn("label", F.col("label").cast("double")).cache()
    assert holdout.where("label = 1").count() >= 100
    assert BinaryClassificationEvaluator(rawPredictionCol="p_acquired", labelCol="label").evaluate(holdout) >= 0.70


def test_rare_tokens_share_features(spark):
    links = [(i, f"often{i % 3}") for i in range(30)] + [(i, f"rare{i}") for i in range(30)]
    limited = mining.limit_vocabulary(spark.createDataFrame(links, "id int, token string"), size=3, others=4).collect()
    assert len(limited) == 60
    assert {r["token"] for r in limited} == {f"often{k}" for k in range(3)} | {f"other={k}" for k in range(4)}


def test_rare_tokens_are_replaced_within_lists(spark):
    rows = [(i, [f"often{i % 3}", "always"] + ([f"rare{i}", f"odd{i}"] if i < 5 else [])) for i in range(30)] + [(30, [])]
    limited = mining.with_limited_vocabulary(spark.createDataFrame(rows, "id int, tokens array<string>"), size=4, others=1).collect()
    expected = {i: sorted([f"often{i % 3}", "always"] + (["other=0"] if i < 5 else [])) for i in range(30)} | {30: []}
    assert len(limited) == 31 and {r["id"]: sorted(r["tokens"]) for r in limited} == expected


def test_scores_are_read_from_stored_vectors(spark, sf0001):
    files = mining.acquisition_model(spark, sf0001).inputFiles()
    assert files and all("company-vectors" in f for f in files)


def test_industries_are_predicted_better_than_by_the_largest(spark, sf01):
    rows = forecasts.predicted_industries(spark, sf01).cache()
    assert rows.count() == rows.select("id").distinct().count() and rows.where("predicted_industry IS NULL").count() == 0
    holdout = rows.where("in_holdout AND listed_industry IS NOT NULL")
    largest = holdout.groupBy("listed_industry").count().orderBy(F.desc("count")).first()["count"]
    assert holdout.count() >= 1000
    assert holdout.where("predicted_industry = listed_industry").count() >= largest + 0.10 * holdout.count()


def test_held_out_industries_change_no_prediction(spark, sf0001, tmp_path):
    for table in os.listdir(sf0001):
        if table != "industries.parquet":
            (tmp_path / table).symlink_to(os.path.join(sf0001, table))
    industries = spark.read.parquet(f"{sf0001}/industries.parquet")
    held_out = F.pmod("id", F.lit(mining.HOLDOUT_MODULUS)) == 0
    industries.withColumn("industry", F.when(held_out, "Made up").otherwise(F.col("industry"))).write.parquet(str(tmp_path / "industries.parquet"))
    found = [{r["id"]: r["predicted_industry"] for r in forecasts.predicted_industries(spark, str(d)).collect()} for d in (sf0001, tmp_path)]
    assert found[0] == found[1]


def test_industries_are_read_from_stored_vectors(spark, sf0001):
    files = forecasts.predicted_industries(spark, sf0001).inputFiles()
    assert files and all("industry-vectors" in f for f in files)
