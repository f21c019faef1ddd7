"""Links between founders and companies by slug: pairs, broken links, serial founders, teams.

``founders.company_slug`` names ``companies.slug``; ``founders.top_company`` usually holds the
company's name. These queries trust the slug, and ``join_key_agreement`` measures how far the two
keys agree. Every join is an equi-join that the planner may broadcast (when AQE measures a side as
small) or sort-merge; lookups are reduced to one row per key before joining, so no join multiplies
rows unless the result asks for pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.tables import add_column
from cohortlens.plans.common import acquired_slugs, prepared
from cohortlens.plans.reference_sql import prepared_cte
from cohortlens.sources.tables import read_table


def company_founders_by_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct company row with each distinct founder row whose company_slug is its slug."""
    companies = prepared(spark, tables_dir, "companies").distinct()
    founders = prepared(spark, tables_dir, "founders").distinct()
    c = companies.select("id", "name", "slug", "status")
    f = founders.select("first_name", "last_name", "hnid", F.col("company_slug").alias("_slug"))
    return c.join(f, F.col("slug") == F.col("_slug"), "inner").select(
        "id", "name", "slug", "status", "first_name", "last_name", "hnid"
    )


def orphan_founders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct founder rows whose company_slug names no company (exact, case-sensitive)."""
    founders = prepared(spark, tables_dir, "founders").distinct()
    slugs = prepared(spark, tables_dir, "companies").where(F.col("slug").isNotNull()).select(
        F.col("slug").alias("_slug")
    )
    return founders.where(F.col("company_slug").isNotNull()).join(
        slugs.distinct(), F.col("company_slug") == F.col("_slug"), "left_anti"
    )


def companies_lacking_founders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct company rows that no founder row points to by slug (a NULL slug never matches)."""
    companies = prepared(spark, tables_dir, "companies").distinct()
    pointed = (
        prepared(spark, tables_dir, "founders")
        .where(F.col("company_slug").isNotNull())
        .select(F.col("company_slug").alias("_slug"))
        .distinct()
    )
    return companies.join(pointed, F.col("slug") == F.col("_slug"), "left_anti")


TRAIT_TABLES = ("industries", "tags", "regions", "badges")


def orphan_trait_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trait table and id naming no company: the number of rows (NULL ids grouped as one)."""
    company_ids = read_table(spark, tables_dir, "companies").where(F.col("id").isNotNull()).select(
        F.col("id").alias("_id")
    ).distinct()
    parts = []
    for name in TRAIT_TABLES:
        counts = (
            read_table(spark, tables_dir, name)
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(company_ids, F.col("id") == F.col("_id"), "left_anti")
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _handle_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        prepared(spark, tables_dir, "founders")
        .where(F.col("hnid").isNotNull() & F.col("company_slug").isNotNull())
        .select("hnid", F.col("company_slug").alias("slug"))
        .distinct()
    )


def serial_founders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People listed with two or more distinct company slugs, and how many were acquired."""
    links = _handle_slugs(spark, tables_dir)
    acquired = acquired_slugs(prepared(spark, tables_dir, "companies")).withColumn(
        "_acq", F.lit(1)
    )
    flagged = links.join(acquired, "slug", "left")
    return (
        flagged.groupBy("hnid")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sort_array(F.collect_list("slug")).alias("slugs"),
            F.coalesce(F.sum("_acq"), F.lit(0)).cast("bigint").alias("n_acquired"),
        )
        .where(F.col("n_companies") >= 2)
    )


def founder_repeat_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether founders' later companies are acquired more often when an earlier one of theirs was.

    Companies are ordered by their earliest valid batch: the year, then winter, X, summer and fall.
    One row per value of ``earlier_acquired``, over pairs of a founder and a company for which the
    founder has another one in a strictly earlier batch."""
    batch = F.upper("batch")
    place = F.substring(batch, 2, 2).try_cast("int") * 4 + F.instr(F.lit("WXSF"), F.left(batch, F.lit(1)))
    companies = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(
            F.min(F.when(batch.rlike("^[WXSF][0-9]{2}$"), place)).alias("place"),
            F.max(F.coalesce((F.col("status") == F.lit("Acquired")).cast("int"), F.lit(0))).alias("acquired"),
        )
        .where(F.col("place").isNotNull())
    )
    earlier = Window.partitionBy("hnid").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    later = (
        _handle_slugs(spark, tables_dir)
        .join(companies, "slug")
        .withColumn("before", F.max("acquired").over(earlier))
        .where(F.col("before").isNotNull())
    )
    per_founder = later.groupBy("before", "hnid").agg(F.count(F.lit(1)).alias("n"), F.sum("acquired").alias("a"))
    totals = per_founder.groupBy("before").agg(
        F.count(F.lit(1)).alias("n_founders"), F.sum("n").alias("n_companies"), F.sum("a").alias("n_acquired")
    )
    return totals.select(
        (F.col("before") == 1).alias("earlier_acquired"), "n_founders", "n_companies", "n_acquired",
        (F.col("n_acquired") / F.col("n_companies")).alias("acquired_rate"),
    )


def cofounder_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of handles listed on a common company slug, with the number shared.

    The output is the pairs themselves, so a slug with k founders yields k*(k-1)/2 rows; the
    (hnid, slug) links are made distinct first so repeated rows add nothing.
    """
    links = _handle_slugs(spark, tables_dir)
    a = links.select(F.col("hnid").alias("hnid_a"), F.col("slug").alias("_slug_a"))
    b = links.select(F.col("hnid").alias("hnid_b"), F.col("slug").alias("_slug_b"))
    pairs = a.join(
        b, (F.col("_slug_a") == F.col("_slug_b")) & (F.col("hnid_a") < F.col("hnid_b")), "inner"
    )
    return pairs.groupBy("hnid_a", "hnid_b").agg(F.count(F.lit(1)).alias("n_shared"))


def join_key_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of comparing each distinct founder row's top_company with the names of the
    companies its slug points to: no_slug, unknown_slug, null_top, agree, case_only, differ."""
    founders = prepared(spark, tables_dir, "founders").distinct()
    companies = prepared(spark, tables_dir, "companies").where(F.col("slug").isNotNull())
    known = companies.select(F.col("slug").alias("_k_slug")).distinct().withColumn("_known", F.lit(True))
    names = (
        companies.where(F.col("name").isNotNull())
        .select(F.col("slug").alias("_n_slug"), F.col("name").alias("_n_name"))
        .distinct()
        .withColumn("_agree", F.lit(True))
    )
    lowered = (
        companies.where(F.col("name").isNotNull())
        .select(F.col("slug").alias("_l_slug"), F.lower("name").alias("_l_name"))
        .distinct()
        .withColumn("_case", F.lit(True))
    )
    f = (
        founders.join(known, F.col("company_slug") == F.col("_k_slug"), "left")
        .join(
            names,
            (F.col("company_slug") == F.col("_n_slug")) & (F.col("top_company") == F.col("_n_name")),
            "left",
        )
        .join(
            lowered,
            (F.col("company_slug") == F.col("_l_slug"))
            & (F.lower("top_company") == F.col("_l_name")),
            "left",
        )
    )
    outcome = (
        F.when(F.col("company_slug").isNull(), "no_slug")
        .when(F.col("_known").isNull(), "unknown_slug")
        .when(F.col("top_company").isNull(), "null_top")
        .when(F.col("_agree").isNotNull(), "agree")
        .when(F.col("_case").isNotNull(), "case_only")
        .otherwise("differ")
    )
    return f.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"))


def add_founder_count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared company row plus ``n_founders``: distinct non-null handles listing its
    slug; NULL when the slug is NULL or no founder row lists it."""
    companies = prepared(spark, tables_dir, "companies")
    counts = (
        prepared(spark, tables_dir, "founders")
        .where(F.col("company_slug").isNotNull())
        .groupBy(F.col("company_slug").alias("slug"))
        .agg(F.count_distinct("hnid").alias("n_founders"))
    )
    return add_column(companies, "n_founders", counts, key="slug")


# Reference SQL (DuckDB, over the raw tables as views).

_CF = f"{prepared_cte('companies', 'c')}, {prepared_cte('founders', 'f')}"

COMPANY_FOUNDERS_BY_SLUG_SQL = f"""
WITH {_CF}, cd AS (SELECT DISTINCT * FROM c), fd AS (SELECT DISTINCT * FROM f)
SELECT cd.id, cd.name, cd.slug, cd.status, fd.first_name, fd.last_name, fd.hnid
FROM cd JOIN fd ON cd.slug = fd.company_slug
"""

ORPHAN_FOUNDERS_SQL = f"""
WITH {_CF}
SELECT DISTINCT * FROM f
WHERE company_slug IS NOT NULL
  AND company_slug NOT IN (SELECT slug FROM c WHERE slug IS NOT NULL)
"""

COMPANIES_LACKING_FOUNDERS_SQL = f"""
WITH {_CF}
SELECT DISTINCT * FROM c
WHERE slug IS NULL
   OR slug NOT IN (SELECT company_slug FROM f WHERE company_slug IS NOT NULL)
"""

ORPHAN_TRAIT_ROWS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM companies WHERE id IS NOT NULL),
t AS (
  SELECT 'industries' AS table_name, id FROM industries
  UNION ALL SELECT 'tags', id FROM tags
  UNION ALL SELECT 'regions', id FROM regions
  UNION ALL SELECT 'badges', id FROM badges)
SELECT table_name, CAST(id AS BIGINT) AS id, count(*) AS n_rows
FROM t WHERE id IS NULL OR id NOT IN (SELECT id FROM ids)
GROUP BY 1, 2
"""

SERIAL_FOUNDERS_SQL = f"""
WITH {_CF},
l AS (SELECT DISTINCT hnid, company_slug AS slug FROM f
      WHERE hnid IS NOT NULL AND company_slug IS NOT NULL),
a AS (SELECT DISTINCT slug FROM c WHERE status = 'Acquired' AND slug IS NOT NULL)
SELECT hnid, count(*) AS n_companies, list_sort(list(l.slug)) AS slugs,
       count(a.slug) AS n_acquired
FROM l LEFT JOIN a ON l.slug = a.slug
GROUP BY hnid HAVING count(*) >= 2
"""

FOUNDER_REPEAT_OUTCOMES_SQL = f"""
WITH {_CF},
k AS (SELECT slug, bool_or(coalesce(status = 'Acquired', false)) AS acquired,
             min(CASE WHEN regexp_full_match(upper(batch), '[WXSF][0-9][0-9]')
                 THEN substr(batch, 2, 2) || CAST(instr('WXSF', upper(substr(batch, 1, 1))) AS VARCHAR) END) AS place
      FROM c WHERE slug IS NOT NULL GROUP BY slug),
l AS (SELECT DISTINCT hnid, slug, place, acquired FROM f JOIN k ON company_slug = slug
      WHERE hnid IS NOT NULL AND place IS NOT NULL),
p AS (SELECT x.hnid, x.slug, x.acquired, bool_or(y.acquired) AS earlier_acquired
      FROM l x JOIN l y ON x.hnid = y.hnid AND y.place < x.place GROUP BY ALL)
SELECT earlier_acquired, count(DISTINCT hnid) AS n_founders, count(*) AS n_companies,
       count_if(acquired) AS n_acquired, count_if(acquired) / count(*) AS acquired_rate
FROM p GROUP BY 1
"""

COFOUNDER_PAIRS_SQL = f"""
WITH {prepared_cte('founders', 'f')},
l AS (SELECT DISTINCT hnid, company_slug AS slug FROM f
      WHERE hnid IS NOT NULL AND company_slug IS NOT NULL)
SELECT x.hnid AS hnid_a, y.hnid AS hnid_b, count(DISTINCT x.slug) AS n_shared
FROM l x JOIN l y ON x.slug = y.slug AND x.hnid < y.hnid
GROUP BY 1, 2
"""

JOIN_KEY_AGREEMENT_SQL = f"""
WITH {_CF}, fd AS (SELECT DISTINCT * FROM f)
SELECT CASE
         WHEN company_slug IS NULL THEN 'no_slug'
         WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.slug = fd.company_slug) THEN 'unknown_slug'
         WHEN top_company IS NULL THEN 'null_top'
         WHEN EXISTS (SELECT 1 FROM c WHERE c.slug = fd.company_slug AND c.name = fd.top_company)
           THEN 'agree'
         WHEN EXISTS (SELECT 1 FROM c WHERE c.slug = fd.company_slug
                      AND lower(c.name) = lower(fd.top_company)) THEN 'case_only'
         ELSE 'differ' END AS outcome,
       count(*) AS n_rows
FROM fd GROUP BY 1
"""

ADD_FOUNDER_COUNT_COLUMN_SQL = f"""
WITH {_CF},
n AS (SELECT company_slug, count(DISTINCT hnid) AS n_founders FROM f
      WHERE company_slug IS NOT NULL GROUP BY 1)
SELECT c.*, n.n_founders FROM c LEFT JOIN n ON c.slug = n.company_slug
"""

