"""Founders, their schools and prior employers, and denormalized company and founder records.

Profile lists are built per key with ``collect_set`` after the (key, value) pairs are made
distinct, so a list holds each value once however often the source repeats it, and its size is
bounded by the distinct values of one company or person, not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import employer_key
from cohortlens.operators.tables import ranked_top_n
from cohortlens.plans.common import acquired_handles, prepared
from cohortlens.plans.reference_sql import employer_key_sql, prepared_cte


def top_schools_of_acquired_founders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` schools attended by the most founders of acquired companies."""
    acquired = acquired_handles(
        prepared(spark, tables_dir, "founders"), prepared(spark, tables_dir, "companies")
    ).withColumn("_a", F.lit(1))
    attended = (
        prepared(spark, tables_dir, "schools")
        .where(F.col("hnid").isNotNull() & F.col("school").isNotNull())
        .select("school", "hnid")
        .distinct()
    )
    counts = (
        attended.join(acquired, "hnid", "left")
        .groupBy("school")
        .agg(F.count("_a").alias("n_founders"), F.count(F.lit(1)).alias("n_all"))
    )
    return ranked_top_n(counts, n, F.col("n_founders").desc(), F.col("school").asc()).select(
        F.col("rank").cast("int").alias("rank"), "school", "n_founders", "n_all"
    )


def employer_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (employer normal form, hnid) with a known handle and a non-empty form."""
    return (
        prepared(spark, tables_dir, "prior_companies")
        .where(F.col("hnid").isNotNull())
        .select(employer_key("company").alias("employer"), "hnid")
        .where(F.col("employer").isNotNull() & (F.col("employer") != F.lit("")))
        .distinct()
    )


def top_prior_employers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` prior employers (normal form) with the most distinct founders."""
    counts = employer_handles(spark, tables_dir).groupBy("employer").agg(
        F.count(F.lit(1)).alias("n_founders")
    )
    return ranked_top_n(counts, n, F.col("n_founders").desc(), F.col("employer").asc()).select(
        F.col("rank").cast("int").alias("rank"), "employer", "n_founders"
    )


def _sorted_set(c: str) -> F.Column:
    return F.sort_array(F.collect_set(c))


def _or_empty(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct company row: main fields plus sorted lists of its industries,
    tags, badges, countries and founder handles (empty lists, never NULL)."""
    companies = prepared(spark, tables_dir, "companies").where(F.col("id").isNotNull()).distinct()
    traits = None
    for table, kind, column in (
        ("industries", "industries", "industry"),
        ("tags", "tags", "tag"),
        ("badges", "badges", "badge"),
        ("regions", "countries", "country"),
    ):
        part = (
            prepared(spark, tables_dir, table)
            .where(F.col("id").isNotNull() & F.col(column).isNotNull())
            .select(F.col("id").alias("_id"), F.lit(kind).alias("kind"), F.col(column).alias("value"))
        )
        traits = part if traits is None else traits.unionByName(part)
    lists = traits.distinct().groupBy("_id").agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(k)
            for k in ("industries", "tags", "badges", "countries")
        ]
    )
    founders = (
        prepared(spark, tables_dir, "founders")
        .where(F.col("company_slug").isNotNull() & F.col("hnid").isNotNull())
        .select(F.col("company_slug").alias("_slug"), "hnid")
        .distinct()
        .groupBy("_slug")
        .agg(F.sort_array(F.collect_list("hnid")).alias("founders"))
    )
    out = companies.select("id", "name", "slug", "batch", "status", "teamSize")
    out = out.join(lists, F.col("id") == F.col("_id"), "left").join(
        founders, F.col("slug") == F.col("_slug"), "left"
    )
    return out.select(
        "id", "name", "slug", "batch", "status", "teamSize",
        *[_or_empty(k) for k in ("industries", "tags", "badges", "countries", "founders")],
    )


def founder_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per founder handle: names, founded slugs, schools and prior employers."""
    founders = prepared(spark, tables_dir, "founders").where(F.col("hnid").isNotNull())
    people = founders.groupBy("hnid").agg(
        F.min("first_name").alias("first_name"),
        F.min("last_name").alias("last_name"),
        _sorted_set("company_slug").alias("companies"),
    )
    schools = (
        prepared(spark, tables_dir, "schools")
        .where(F.col("hnid").isNotNull())
        .groupBy(F.col("hnid").alias("_s_hnid"))
        .agg(_sorted_set("school").alias("schools"))
    )
    employers = (
        prepared(spark, tables_dir, "prior_companies")
        .where(F.col("hnid").isNotNull())
        .groupBy(F.col("hnid").alias("_p_hnid"))
        .agg(_sorted_set("company").alias("employers"), F.count(F.lit(1)).alias("n_prior_rows"))
    )
    out = people.join(schools, F.col("hnid") == F.col("_s_hnid"), "left").join(
        employers, F.col("hnid") == F.col("_p_hnid"), "left"
    )
    return out.select(
        "hnid", "first_name", "last_name", "companies", _or_empty("schools"), _or_empty("employers"),
        F.coalesce(F.col("n_prior_rows"), F.lit(0)).alias("n_prior_rows"),
    )


# Reference SQL (DuckDB, over the raw tables as views).

_EMPLOYERS = f"""{prepared_cte("prior_companies", "p")},
e AS (SELECT DISTINCT {employer_key_sql("company")} AS employer, hnid FROM p
      WHERE hnid IS NOT NULL AND company IS NOT NULL)"""

TOP_PRIOR_EMPLOYERS_SQL = f"""
WITH {_EMPLOYERS},
n AS (SELECT employer, count(*) AS n_founders FROM e WHERE employer <> '' GROUP BY employer)
SELECT CAST(row_number() OVER (ORDER BY n_founders DESC, employer) AS INTEGER) AS rank,
       employer, n_founders
FROM n ORDER BY rank LIMIT 20
"""

TOP_SCHOOLS_OF_ACQUIRED_FOUNDERS_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("founders", "f")},
{prepared_cte("schools", "s")},
a AS (SELECT DISTINCT f.hnid FROM f JOIN c ON f.company_slug = c.slug
      WHERE c.status = 'Acquired' AND f.hnid IS NOT NULL),
d AS (SELECT DISTINCT school, hnid FROM s WHERE hnid IS NOT NULL AND school IS NOT NULL),
n AS (SELECT school, count(a.hnid) AS n_founders, count(*) AS n_all
      FROM d LEFT JOIN a USING (hnid) GROUP BY school)
SELECT CAST(row_number() OVER (ORDER BY n_founders DESC, school) AS INTEGER) AS rank,
       school, n_founders, n_all
FROM n ORDER BY rank LIMIT 20
"""

COMPANY_PROFILES_SQL = f"""
WITH {prepared_cte("companies", "c")}, {prepared_cte("founders", "f")},
{prepared_cte("industries", "i")}, {prepared_cte("tags", "t")}, {prepared_cte("badges", "b")},
{prepared_cte("regions", "r")},
d AS (SELECT DISTINCT * FROM c WHERE id IS NOT NULL),
li AS (SELECT id, list_sort(list(DISTINCT industry)) AS v FROM i WHERE industry IS NOT NULL GROUP BY id),
lt AS (SELECT id, list_sort(list(DISTINCT tag)) AS v FROM t WHERE tag IS NOT NULL GROUP BY id),
lb AS (SELECT id, list_sort(list(DISTINCT badge)) AS v FROM b WHERE badge IS NOT NULL GROUP BY id),
lr AS (SELECT id, list_sort(list(DISTINCT country)) AS v FROM r WHERE country IS NOT NULL GROUP BY id),
lf AS (SELECT company_slug, list_sort(list(DISTINCT hnid)) AS v FROM f
       WHERE hnid IS NOT NULL GROUP BY company_slug)
SELECT d.id, d.name, d.slug, d.batch, d.status, d.teamSize,
       coalesce(li.v, []) AS industries, coalesce(lt.v, []) AS tags, coalesce(lb.v, []) AS badges,
       coalesce(lr.v, []) AS countries, coalesce(lf.v, []) AS founders
FROM d LEFT JOIN li ON li.id = d.id LEFT JOIN lt ON lt.id = d.id LEFT JOIN lb ON lb.id = d.id
LEFT JOIN lr ON lr.id = d.id LEFT JOIN lf ON lf.company_slug = d.slug
"""

FOUNDER_PROFILES_SQL = f"""
WITH {prepared_cte("founders", "f")}, {prepared_cte("schools", "s")},
{prepared_cte("prior_companies", "p")},
h AS (SELECT hnid, min(first_name) AS first_name, min(last_name) AS last_name,
             coalesce(list_sort(list(DISTINCT company_slug) FILTER (WHERE company_slug IS NOT NULL)), [])
               AS companies
      FROM f WHERE hnid IS NOT NULL GROUP BY hnid),
ls AS (SELECT hnid, list_sort(list(DISTINCT school) FILTER (WHERE school IS NOT NULL)) AS v
       FROM s WHERE hnid IS NOT NULL GROUP BY hnid),
lp AS (SELECT hnid, list_sort(list(DISTINCT company) FILTER (WHERE company IS NOT NULL)) AS v,
              count(*) AS n FROM p WHERE hnid IS NOT NULL GROUP BY hnid)
SELECT h.hnid, h.first_name, h.last_name, h.companies, coalesce(ls.v, []) AS schools,
       coalesce(lp.v, []) AS employers, coalesce(lp.n, 0) AS n_prior_rows
FROM h LEFT JOIN ls USING (hnid) LEFT JOIN lp USING (hnid)
"""
