"""Industry, tag and region views of the directory.

Industries are written as a top-level industry optionally followed by ``' -> '`` and a
sub-industry; queries by top-level industry cut at the first ``' -> '``. Membership queries are
semi-joins, so a company listed several times under one industry is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import employer_key, top_industry
from cohortlens.operators.tables import top_k_per_group
from cohortlens.plans.common import company_outcomes, handle_company_ids, prepared
from cohortlens.plans.ingest import cleaned_dataset
from cohortlens.plans.reference_sql import (
    TOP_INDUSTRY_SQL,
    cleaned_cte,
    employer_key_sql,
    prepared_cte,
)


def companies_in_industry(companies: DataFrame, industries: DataFrame, industry: str) -> DataFrame:
    """Company rows whose id is listed under ``industry`` (exact, whole value)."""
    listed = industries.where(F.col("industry") == F.lit(industry)).select("id")
    return companies.join(listed, "id", "left_semi")


def companies_by_industry(spark: SparkSession, tables_dir: str, industry: str = "Health") -> DataFrame:
    """Cleaned company rows listed under one industry, each row once."""
    return companies_in_industry(
        cleaned_dataset(spark, tables_dir, "companies"),
        cleaned_dataset(spark, tables_dir, "industries"),
        industry,
    )


def companies_by_tag(spark: SparkSession, tables_dir: str, tag: str = "Marketplace") -> DataFrame:
    """Distinct prepared company rows carrying a tag, matched in full Unicode lower case."""
    companies = prepared(spark, tables_dir, "companies").where(F.col("id").isNotNull()).distinct()
    tagged = (
        prepared(spark, tables_dir, "tags")
        .where(F.lower(F.col("tag")) == F.lower(F.lit(tag)))
        .select("id")
    )
    return companies.join(tagged, "id", "left_semi")


def _industry_ids(spark: SparkSession, tables_dir: str, top_level: bool) -> DataFrame:
    i = prepared(spark, tables_dir, "industries").where(
        F.col("id").isNotNull() & F.col("industry").isNotNull()
    )
    value = top_industry("industry") if top_level else F.col("industry")
    name = "top_industry" if top_level else "industry"
    return i.select("id", value.alias(name)).distinct()


def industry_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of industries listed on a common company: companies listing both, acquired ones."""
    listed = _industry_ids(spark, tables_dir, top_level=False)
    a = listed.select("id", F.col("industry").alias("industry_a"))
    b = listed.select(F.col("id").alias("_id"), F.col("industry").alias("industry_b"))
    pairs = a.join(b, (F.col("id") == F.col("_id")) & (F.col("industry_a") < F.col("industry_b")))
    outcomes = company_outcomes(prepared(spark, tables_dir, "companies"))
    return (
        pairs.select("id", "industry_a", "industry_b")
        .join(outcomes, "id", "left")
        .groupBy("industry_a", "industry_b")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.coalesce(F.sum(F.col("acquired").cast("int")), F.lit(0)).cast("bigint").alias("n_acquired"),
        )
    )


def industry_by_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company counts by region and top-level industry."""
    tops = _industry_ids(spark, tables_dir, top_level=True)
    regions = (
        prepared(spark, tables_dir, "regions")
        .where(F.col("id").isNotNull() & F.col("region").isNotNull())
        .select("id", "region")
        .distinct()
    )
    return (
        regions.join(tops, "id")
        .groupBy("region", "top_industry")
        .agg(F.count(F.lit(1)).alias("n_companies"))
    )


def industry_share_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and top-level industry: the industry's share of the batch's companies."""
    batches = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("id").isNotNull() & F.col("batch").isNotNull())
        .select("batch", "id")
        .distinct()
    )
    sizes = batches.groupBy("batch").agg(F.count(F.lit(1)).alias("batch_companies"))
    tops = _industry_ids(spark, tables_dir, top_level=True)
    return (
        batches.join(tops, "id")
        .groupBy("batch", "top_industry")
        .agg(F.count(F.lit(1)).alias("n_companies"))
        .join(sizes, "batch")
        .select(
            "batch", "top_industry", "n_companies", "batch_companies",
            (F.col("n_companies") / F.col("batch_companies")).alias("share"),
        )
    )


def top_companies_per_industry(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each top-level industry, its ``k`` largest companies by team size (ties by id)."""
    rows = prepared(spark, tables_dir, "companies").where(
        F.col("id").isNotNull() & F.col("teamSize").isNotNull()
    )
    per_size = rows.groupBy("id", "teamSize").agg(F.min("name").alias("name"))
    per_id = per_size.groupBy("id").agg(F.max(F.struct("teamSize", "name")).alias("best")).select(
        "id", F.col("best.name").alias("name"), F.col("best.teamSize").alias("team_size")
    )
    listed = _industry_ids(spark, tables_dir, top_level=True).join(per_id, "id")
    ranked = top_k_per_group(
        listed, ["top_industry"], [F.col("team_size").desc(), F.col("id").asc()], k,
        salt_column="id",
    )
    return ranked.select(
        "top_industry", F.col("rank").cast("int").alias("rank"), "id", "name", "team_size"
    )


def employer_industry_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (prior employer, top-level industry): founders and companies linking the two.

    Employer rows are by far the most, so they are shuffled once, to the handles' companies and industries. What
    repeats among them is collapsed with what repeats after the join.
    """
    employers = (
        prepared(spark, tables_dir, "prior_companies")
        .where(F.col("hnid").isNotNull())
        .select("hnid", employer_key("company").alias("employer"))
        # This drops NULL too; a condition of its own for it would work out the key again for each row.
        .where(F.col("employer") != F.lit(""))
    )
    handle_ids = handle_company_ids(
        prepared(spark, tables_dir, "founders"), prepared(spark, tables_dir, "companies")
    )
    tops = _industry_ids(spark, tables_dir, top_level=True)
    reached = employers.join(handle_ids.join(tops, "id"), "hnid")
    founders = (
        reached.select("employer", "top_industry", "hnid").distinct()
        .groupBy("employer", "top_industry").agg(F.count(F.lit(1)).alias("n_founders"))
    )
    companies = (
        reached.select("employer", "top_industry", "id").distinct()
        .groupBy("employer", "top_industry").agg(F.count(F.lit(1)).alias("n_companies"))
    )
    return founders.join(companies, ["employer", "top_industry"])


# Reference SQL (DuckDB, over the raw tables as views).

_TOP = TOP_INDUSTRY_SQL

COMPANIES_BY_INDUSTRY_SQL = f"""
WITH {cleaned_cte("companies", "c")}, {cleaned_cte("industries", "i")}
SELECT * FROM c WHERE id IN (SELECT id FROM i WHERE industry = 'Health')
"""

COMPANIES_BY_TAG_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("tags", "t")}
SELECT DISTINCT * FROM c
WHERE id IS NOT NULL AND id IN (SELECT id FROM t WHERE lower(tag) = lower('Marketplace'))
"""

INDUSTRY_PAIRS_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("industries", "i")},
o AS (SELECT id, bool_or(coalesce(status = 'Acquired', false)) AS acq FROM c
      WHERE id IS NOT NULL GROUP BY id),
l AS (SELECT DISTINCT id, industry FROM i WHERE id IS NOT NULL AND industry IS NOT NULL)
SELECT x.industry AS industry_a, y.industry AS industry_b, count(DISTINCT x.id) AS n_companies,
       count(DISTINCT CASE WHEN o.acq THEN x.id END) AS n_acquired
FROM l x JOIN l y ON x.id = y.id AND x.industry < y.industry LEFT JOIN o ON o.id = x.id
GROUP BY 1, 2
"""

INDUSTRY_BY_REGION_COUNTS_SQL = f"""
WITH {prepared_cte("industries", "i")}, {prepared_cte("regions", "r")}
SELECT r.region, {_TOP} AS top_industry, count(DISTINCT r.id) AS n_companies
FROM r JOIN i ON r.id = i.id
WHERE r.id IS NOT NULL AND r.region IS NOT NULL AND i.industry IS NOT NULL
GROUP BY 1, 2
"""

INDUSTRY_SHARE_BY_BATCH_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("industries", "i")},
b AS (SELECT DISTINCT batch, id FROM c WHERE id IS NOT NULL AND batch IS NOT NULL),
s AS (SELECT batch, count(*) AS batch_companies FROM b GROUP BY batch),
t AS (SELECT DISTINCT id, {_TOP} AS top_industry FROM i
      WHERE id IS NOT NULL AND industry IS NOT NULL)
SELECT b.batch, t.top_industry, count(*) AS n_companies, any_value(s.batch_companies) AS batch_companies,
       count(*) / any_value(s.batch_companies) AS share
FROM b JOIN t USING (id) JOIN s USING (batch)
GROUP BY 1, 2
"""

TOP_COMPANIES_PER_INDUSTRY_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("industries", "i")},
sized AS (SELECT * FROM c WHERE id IS NOT NULL AND teamSize IS NOT NULL),
best AS (SELECT id, max(teamSize) AS team_size FROM sized GROUP BY id),
named AS (SELECT b.id, b.team_size, min(s.name) AS name FROM best b
          JOIN sized s ON s.id = b.id AND s.teamSize = b.team_size GROUP BY 1, 2),
t AS (SELECT DISTINCT id, {_TOP} AS top_industry FROM i
      WHERE id IS NOT NULL AND industry IS NOT NULL),
r AS (SELECT t.top_industry, CAST(row_number() OVER (PARTITION BY t.top_industry
             ORDER BY n.team_size DESC, n.id) AS INTEGER) AS rank, n.id, n.name, n.team_size
      FROM t JOIN named n USING (id))
SELECT * FROM r WHERE rank <= 3
"""

EMPLOYER_INDUSTRY_FLOWS_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("founders", "f")},
{prepared_cte("industries", "i")}, {prepared_cte("prior_companies", "p")},
e AS (SELECT DISTINCT hnid, {employer_key_sql("company")} AS employer FROM p
      WHERE hnid IS NOT NULL AND company IS NOT NULL),
h AS (SELECT DISTINCT f.hnid, c.id FROM f JOIN c ON f.company_slug = c.slug
      WHERE f.hnid IS NOT NULL AND c.id IS NOT NULL),
t AS (SELECT DISTINCT id, {_TOP} AS top_industry FROM i
      WHERE id IS NOT NULL AND industry IS NOT NULL)
SELECT employer, top_industry, count(DISTINCT hnid) AS n_founders, count(DISTINCT id) AS n_companies
FROM e JOIN h USING (hnid) JOIN t USING (id)
WHERE employer <> ''
GROUP BY 1, 2
"""
