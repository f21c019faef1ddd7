"""Data and models for judging companies by what is known about them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, UnivariateFeatureSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import top_industry
from cohortlens.plans.common import prepared
from cohortlens.plans.mining import company_features
from cohortlens.plans.updates import UPDATES_SQL, read_updates
from cohortlens.workspace import stored

FIRST_YEAR, LAST_YEAR = 2006, 2025

# Tokens that the industry model uses: those that differ most between industries.
TELLING_TOKENS = 300


def yearly_company_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and running company: what was known at the year's start, and whether it was acquired by its end.

    An update is known in a year if it took effect and came in before. Updates are first reduced to one row per company,
    year they are known from and year they took effect, so that a company with very many of them stays small."""
    updates = read_updates(spark, tables_dir).where("id IS NOT NULL AND updated_at IS NOT NULL AND received_at IS NOT NULL")

    def latest(column: str):
        return F.max(F.when(F.col(column).isNotNull(), F.struct(F.col("updated_at").alias("at"), F.col(column).alias("value"))))

    reduced = updates.groupBy("id", (F.year(F.greatest("updated_at", "received_at")) + 1).alias("known"), F.year("updated_at").alias("changed")).agg(
        F.min("updated_at").alias("first"), latest("status").alias("status"), latest("teamSize").alias("size"),
        F.coalesce(F.bool_or(F.col("status").isin("Acquired", "Inactive")), F.lit(False)).alias("ended"),
        F.coalesce(F.bool_or(F.col("status") == "Acquired"), F.lit(False)).alias("sold"),
    )
    reduced = stored(reduced, "yearly-updates")
    sold = reduced.where("sold").groupBy("id").agg(F.min("changed").alias("sold_in"))
    years = F.explode(F.sequence(F.greatest("known", F.lit(FIRST_YEAR)), F.lit(LAST_YEAR)))
    known = reduced.where(F.col("known") <= LAST_YEAR).withColumn("year", years).groupBy("id", "year").agg(
        F.min("first").alias("first"), F.max("status").alias("status"), F.max("size").alias("size"),
        F.max(F.when(F.col("changed") < F.col("year") - 1, F.col("size"))).alias("size_before"), F.bool_or("ended").alias("ended"),
    )
    start = "make_timestamp_ntz(year, 1, 1, 0, 0, 0)"
    return known.where("NOT ended").join(sold, "id", "left").select(
        "year", "id", F.expr(f"({start} - first) DIV INTERVAL '1' DAY").alias("days_listed"),
        F.col("status.value").alias("status"), F.col("size.value").alias("team_size"), F.col("size_before.value").alias("size_before"),
        F.coalesce(F.col("sold_in") <= F.col("year"), F.lit(False)).alias("acquired"),
    )


def predicted_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's top-level industry as its tags, texts and other traits suggest it.

    Learned from companies that list one, without every fifth id, which is held out for testing."""
    features = company_features(spark, tables_dir, "industry").select("id", "in_holdout", "tokens")
    top = F.lower(top_industry("industry"))
    listed = prepared(spark, tables_dir, "industries").where(F.col("id").isNotNull() & (top != "")).groupBy("id").agg(F.min(top).alias("listed_industry"))
    rows = features.join(listed, "id", "left")
    learned_from = "NOT in_holdout AND listed_industry IS NOT NULL"
    counted = CountVectorizer(inputCol="tokens", outputCol="counted", binary=True).fit(rows.where(learned_from))
    # Selecting, fitting and predicting all read the stored vectors, so each token is looked up only once.
    vectors = stored(counted.transform(rows).drop("tokens"), "industry-vectors")
    train = vectors.where(learned_from)
    names = StringIndexer(inputCol="listed_industry", outputCol="label").fit(train)
    # Most tokens say nothing about the industry and would only add noise.
    telling = UnivariateFeatureSelector(featuresCol="counted", labelCol="label", outputCol="features", selectionMode="numTopFeatures")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TELLING_TOKENS)
    model = Pipeline(stages=[telling, NaiveBayes()]).fit(names.transform(train))
    named = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=names.labels)
    return named.transform(model.transform(vectors)).select("id", "listed_industry", "in_holdout", "predicted_industry")


# Reference SQL (DuckDB, over the raw tables as views).

YEARLY_COMPANY_PANEL_SQL = f"""
WITH {UPDATES_SQL},
v AS (SELECT * FROM u WHERE id IS NOT NULL AND updated_at IS NOT NULL AND received_at IS NOT NULL),
y AS (SELECT CAST(range AS INTEGER) AS year, make_timestamp(range, 1, 1, 0, 0, 0.0) AS start FROM range({FIRST_YEAR}, {LAST_YEAR + 1})),
k AS (SELECT year, start, v.* FROM y JOIN v ON updated_at < start AND received_at < start)
SELECT year, id, date_diff('microsecond', min(updated_at), start) // 86400000000 AS days_listed,
       (max({{'at': updated_at, 'v': status}}) FILTER (WHERE status IS NOT NULL)).v AS status,
       (max({{'at': updated_at, 'v': teamSize}}) FILTER (WHERE teamSize IS NOT NULL)).v AS team_size,
       (max({{'at': updated_at, 'v': teamSize}}) FILTER (WHERE teamSize IS NOT NULL AND updated_at < start - INTERVAL 1 YEAR)).v AS size_before,
       EXISTS (SELECT 1 FROM v WHERE v.id = k.id AND status = 'Acquired' AND updated_at < k.start + INTERVAL 1 YEAR) AS acquired
FROM k GROUP BY year, start, id
HAVING NOT coalesce(bool_or(status IN ('Acquired', 'Inactive')), FALSE)
"""
