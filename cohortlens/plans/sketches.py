"""Approximate aggregates: distinct counts by HLL sketch, quantiles by percentile sketch, and
heavy hitters.

Sketch aggregates merge partial sketches across tasks, so a hot group costs one fixed-size sketch
per task instead of a set of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import employer_key
from cohortlens.plans.common import prepared
from cohortlens.plans.reference_sql import employer_key_sql, prepared_cte
from cohortlens.workspace import ensure_checkpoint_dir

# HLL sketch sizes (log2 of the number of buckets). 2^14 buckets keep the relative standard
# error near 0.8%; 2^16 near 0.4%. Small cardinalities are counted exactly by the sketch.
GROUP_LG_K = 14
GLOBAL_LG_K = 16

QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10000


def _approx_distinct(c: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_top_prior_employers(
    spark: SparkSession, tables_dir: str, share: float = 0.01
) -> DataFrame:
    """Prior employers holding at least ``share`` of all rows with a known employer.

    Counts are exact: a per-employer count aggregates partially before its shuffle, so even the
    hot employer costs one row per task, and an exact count meets any error bound.
    """
    ensure_checkpoint_dir(spark)
    rows = prepared(spark, tables_dir, "prior_companies").where(F.col("company").isNotNull())
    # One scan of the table: the per-employer counts are checkpointed, and the total is their sum.
    counts = rows.groupBy("company").agg(F.count(F.lit(1)).alias("est_rows")).checkpoint()
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def approx_founders_per_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct founder handles per school."""
    rows = prepared(spark, tables_dir, "schools").where(
        F.col("hnid").isNotNull() & F.col("school").isNotNull()
    )
    return rows.groupBy("school").agg(_approx_distinct("hnid", GROUP_LG_K).alias("est_founders"))


def approx_distinct_companies_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct company ids per tag (exact tag values)."""
    rows = prepared(spark, tables_dir, "tags").where(
        F.col("id").isNotNull() & F.col("tag").isNotNull()
    )
    return rows.groupBy("tag").agg(_approx_distinct("id", GROUP_LG_K).alias("est_companies"))


def approx_team_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: sized rows and approximate quartiles and 90th percentile of team size."""
    rows = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("teamSize").isNotNull())
        .distinct()
    )
    q = F.percentile_approx("teamSize", list(QUANTILES), QUANTILE_ACCURACY)
    per = rows.groupBy("status").agg(F.count(F.lit(1)).alias("n_sized"), q.alias("q"))
    return per.select(
        "status", "n_sized",
        *[F.col("q")[i].cast("float").alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)],
    )


def approx_distinct_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: estimated distinct employer normal forms and distinct founders with one."""
    rows = prepared(spark, tables_dir, "prior_companies").where(F.col("company").isNotNull())
    keyed = rows.select(
        F.when(employer_key("company") != F.lit(""), employer_key("company")).alias("employer"),
        "hnid",
    )
    return keyed.agg(
        _approx_distinct("employer", GLOBAL_LG_K).alias("est_employers"),
        _approx_distinct("hnid", GLOBAL_LG_K).alias("est_founders"),
    )


# Reference SQL (DuckDB, over the raw tables as views): the exact values the estimates approach.

APPROX_TOP_PRIOR_EMPLOYERS_SQL = f"""
WITH {prepared_cte("prior_companies", "p")},
r AS (SELECT company FROM p WHERE company IS NOT NULL)
SELECT company, count(*) AS est_rows FROM r GROUP BY company
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""

APPROX_FOUNDERS_PER_SCHOOL_SQL = f"""
WITH {prepared_cte("schools", "s")}
SELECT school, count(DISTINCT hnid) AS est_founders FROM s
WHERE hnid IS NOT NULL AND school IS NOT NULL GROUP BY school
"""

APPROX_DISTINCT_COMPANIES_PER_TAG_SQL = f"""
WITH {prepared_cte("tags", "t")}
SELECT tag, count(DISTINCT id) AS est_companies FROM t
WHERE id IS NOT NULL AND tag IS NOT NULL GROUP BY tag
"""

APPROX_DISTINCT_EMPLOYERS_SQL = f"""
WITH {prepared_cte("prior_companies", "p")},
r AS (SELECT {employer_key_sql("company")} AS employer, hnid FROM p WHERE company IS NOT NULL)
SELECT count(DISTINCT CASE WHEN employer <> '' THEN employer END) AS est_employers,
       count(DISTINCT hnid) AS est_founders FROM r
"""
