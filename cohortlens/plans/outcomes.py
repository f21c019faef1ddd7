"""What successful companies have in common: acquired shares by cohort, place, size and trait.

"Acquired" means some row of the company id has status exactly 'Acquired'. Counts of distinct
companies are computed in two aggregation steps, first one row per (group, id) with its flags and
then one per group, instead of several COUNT(DISTINCT ...) at once: each step aggregates partially
before its shuffle, so a hot group (the ~10% cohort, the largest industry) never reaches one task
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.statistics import two_sided_normal
from cohortlens.functions.text import country_key
from cohortlens.operators.tables import ranked_top_n
from cohortlens.plans.common import (
    ACQUIRED,
    acquired_handles,
    company_outcomes,
    handle_company_ids,
    prepared,
    rate,
)
from cohortlens.plans.reference_sql import prepared_cte
from cohortlens.workspace import stored


def _flag(status: str) -> F.Column:
    return F.max((F.col("status") == F.lit(status)).cast("int"))


def batch_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: companies, acquired, inactive and public ones, acquired share, median size."""
    c = prepared(spark, tables_dir, "companies").where(
        F.col("id").isNotNull() & F.col("batch").isNotNull()
    )
    per_id = c.groupBy("batch", "id").agg(
        _flag(ACQUIRED).alias("a"), _flag("Inactive").alias("i"), _flag("Public").alias("p")
    )
    counts = per_id.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_acquired"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("n_inactive"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("n_public"),
    )
    sizes = (
        c.where(F.col("teamSize").isNotNull())
        .select("batch", "id", "teamSize")
        .distinct()
        .groupBy("batch")
        .agg(F.median(F.col("teamSize").cast("double")).alias("median_team_size"))
    )
    return counts.join(sizes, "batch", "left").select(
        "batch", "n_companies", "n_acquired", "n_inactive", "n_public",
        rate("n_acquired", "n_companies").alias("acquired_rate"), "median_team_size",
    )


def country_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country (United States spellings unified): companies located there and acquired."""
    located = (
        prepared(spark, tables_dir, "regions")
        .where(F.col("id").isNotNull() & F.col("country").isNotNull())
        .select(country_key("country").alias("country"), "id")
        .distinct()
    )
    outcomes = company_outcomes(prepared(spark, tables_dir, "companies"))
    return (
        located.join(outcomes, "id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum(F.col("acquired").cast("int")).cast("bigint").alias("n_acquired"),
        )
        .withColumn("acquired_rate", rate("n_acquired", "n_companies"))
    )


def country_by_batch_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and country (United States spellings unified): companies of the batch located
    there, the batch's companies, and the share, to follow where cohorts come from over time.
    A company in two countries counts in both, so shares in one batch may sum above 1."""
    batches = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("id").isNotNull() & F.col("batch").isNotNull())
        .select("batch", "id")
        .distinct()
    )
    sizes = batches.groupBy("batch").agg(F.count(F.lit(1)).alias("batch_companies"))
    located = (
        prepared(spark, tables_dir, "regions")
        .where(F.col("id").isNotNull() & F.col("country").isNotNull())
        .select("id", country_key("country").alias("country"))
        .distinct()
    )
    return (
        batches.join(located, "id")
        .groupBy("batch", "country")
        .agg(F.count(F.lit(1)).alias("n_companies"))
        .join(sizes, "batch")
        .select(
            "batch", "country", "n_companies", "batch_companies",
            (F.col("n_companies") / F.col("batch_companies")).alias("share"),
        )
    )


def team_size_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status value (NULL its own group): rows, ids, sized rows, min/max/mean team size."""
    rows = prepared(spark, tables_dir, "companies").where(F.col("id").isNotNull()).distinct()
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count("teamSize").alias("n_sized"),
        F.min("teamSize").alias("min_team_size"),
        F.max("teamSize").alias("max_team_size"),
        F.avg(F.col("teamSize").cast("double")).alias("mean_team_size"),
    )


def team_size_band(c: F.Column) -> F.Column:
    return (
        F.when(c < 1, "under_1")
        .when(c < 10, "1-9")
        .when(c < 50, "10-49")
        .when(c < 250, "50-249")
        .otherwise("250+")
    )


def team_size_band_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired share per team-size band; an id whose versions fall in two bands counts twice."""
    rows = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("id").isNotNull() & F.col("teamSize").isNotNull())
        .distinct()
    )
    per_id = rows.groupBy(team_size_band(F.col("teamSize")).alias("band"), "id").agg(
        _flag(ACQUIRED).alias("a")
    )
    return (
        per_id.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_acquired"),
        )
        .withColumn("acquired_rate", rate("n_acquired", "n_companies"))
    )


def founder_count_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired share by number of founders (distinct handles listing any slug of the id)."""
    companies = prepared(spark, tables_dir, "companies")
    id_slugs = (
        companies.where(F.col("id").isNotNull() & F.col("slug").isNotNull())
        .select("id", "slug")
        .distinct()
    )
    handles = (
        prepared(spark, tables_dir, "founders")
        .where(F.col("company_slug").isNotNull() & F.col("hnid").isNotNull())
        .select(F.col("company_slug").alias("slug"), "hnid")
        .distinct()
    )
    per_id = (
        id_slugs.join(handles, "slug", "left")
        .select("id", "hnid")
        .distinct()
        .groupBy("id")
        .agg(F.count("hnid").cast("int").alias("n_founders"))
    )
    return (
        per_id.join(company_outcomes(companies), "id")
        .groupBy("n_founders")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum(F.col("acquired").cast("int")).cast("bigint").alias("n_acquired"),
        )
        .withColumn("acquired_rate", rate("n_acquired", "n_companies"))
    )


VALID_YEAR = r"^[0-9]{4}(\.0)?$"


def graduation_year_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per earliest valid graduation year of a handle: founders, and founders of acquired ones."""
    schools = prepared(spark, tables_dir, "schools")
    year = F.left(F.col("year"), F.lit(4)).cast("int")
    valid = (
        schools.where(F.col("hnid").isNotNull() & F.col("year").rlike(VALID_YEAR))
        .select("hnid", year.alias("y"))
        .where(F.col("y").between(1950, 2025))
    )
    first_year = valid.groupBy("hnid").agg(F.min("y").alias("year"))
    acquired = acquired_handles(
        prepared(spark, tables_dir, "founders"), prepared(spark, tables_dir, "companies")
    ).withColumn("_a", F.lit(1))
    return (
        first_year.join(acquired, "hnid", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_founders"),
            F.count("_a").alias("n_acquired_founders"),
        )
    )


def trait_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, trait, value) for the six company traits.

    Industry, tag, region and badge rows carry the id; school and prior-employer rows reach ids
    through founders (hnid -> company_slug) and companies (slug -> id). The handle-to-id mapping
    is reduced to distinct pairs before it meets the large prior-employer table.
    """
    companies = prepared(spark, tables_dir, "companies")
    direct = []
    for table, trait, column in (
        ("industries", "industry", "industry"),
        ("tags", "tag", "tag"),
        ("regions", "region", "region"),
        ("badges", "badge", "badge"),
    ):
        t = prepared(spark, tables_dir, table)
        direct.append(
            t.where(F.col("id").isNotNull() & F.col(column).isNotNull()).select(
                "id", F.lit(trait).alias("trait"), F.col(column).alias("value")
            )
        )
    handle_ids = handle_company_ids(prepared(spark, tables_dir, "founders"), companies)
    for table, trait, column in (("schools", "school", "school"), ("prior_companies", "prior_company", "company")):
        t = (
            prepared(spark, tables_dir, table)
            .where(F.col("hnid").isNotNull() & F.col(column).isNotNull())
            .select("hnid", F.col(column).alias("value"))
            .distinct()
        )
        direct.append(
            t.join(handle_ids, "hnid").select("id", F.lit(trait).alias("trait"), "value")
        )
    out = direct[0]
    for d in direct[1:]:
        out = out.unionByName(d)
    return out.distinct()


def success_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (trait, value): linked companies, acquired ones, and the acquired share."""
    outcomes = company_outcomes(prepared(spark, tables_dir, "companies"))
    return (
        trait_links(spark, tables_dir)
        .join(outcomes, "id")
        .groupBy("trait", "value")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum(F.col("acquired").cast("int")).cast("bigint").alias("n_acquired"),
        )
        .withColumn("acquired_rate", rate("n_acquired", "n_companies"))
    )


def success_traits_by_batch(
    spark: SparkSession, tables_dir: str, min_companies: int = 5
) -> DataFrame:
    """Per (batch, trait, value): linked companies of that batch, acquired ones and the share.

    Older batches are acquired more often, so a trait common in old batches looks successful
    overall; comparing shares within one batch removes that effect. A company with rows in two
    batches counts in both. Groups with fewer than ``min_companies`` companies are left out.
    """
    companies = prepared(spark, tables_dir, "companies")
    batches = (
        companies.where(F.col("id").isNotNull() & F.col("batch").isNotNull())
        .select("id", "batch")
        .distinct()
    )
    return (
        trait_links(spark, tables_dir)
        .join(company_outcomes(companies), "id")
        .join(batches, "id")
        .groupBy("batch", "trait", "value")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum(F.col("acquired").cast("int")).cast("bigint").alias("n_acquired"),
        )
        .where(F.col("n_companies") >= min_companies)
        .withColumn("acquired_rate", rate("n_acquired", "n_companies"))
    )


def adjust_for_many_tests(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Add ``q_value``: p-values adjusted by Benjamini-Hochberg over all rows that have one.

    Rows are ranked within ranges of p-values first and then across the ranges, so no task sorts them all."""
    tested = tests.where(F.col(p_value).isNotNull()).withColumn("_range", F.floor(F.col(p_value) * 1000))
    ranges = tested.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    up = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", F.coalesce(F.sum("_n").over(up), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(p_value)) + F.col("_before")
    raw = tested.join(ranges, "_range").withColumn("_raw", F.col(p_value) * F.col("_all") / place)
    # The smallest of all rows with a p-value at least as large.
    lowest = raw.groupBy("_range").agg(F.min("_raw").alias("_low"))
    after = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = lowest.select("_range", F.coalesce(F.min("_low").over(after), F.lit(1.0)).alias("_after"))
    within = F.min("_raw").over(Window.partitionBy("_range").orderBy(F.desc(p_value)))
    adjusted = raw.join(lowest, "_range").withColumn("q_value", F.least(within, "_after"))
    untested = tests.where(F.col(p_value).isNull()).withColumn("q_value", F.lit(None).cast("double"))
    return adjusted.select(*tests.columns, "q_value").unionAll(untested)


def success_trait_effects(spark: SparkSession, tables_dir: str, min_companies: int = 30) -> DataFrame:
    """Per trait value: how much more often its companies are acquired than others of the same batch.

    Batches are strata: older ones are acquired more often, whatever their traits. Counts per batch are combined to one
    odds ratio (Mantel-Haenszel) and tested against chance."""
    companies = prepared(spark, tables_dir, "companies").where("id IS NOT NULL")
    batches = companies.where("batch <> ''").groupBy("id").agg(F.upper(F.min("batch")).alias("batch"))
    members = stored(company_outcomes(companies).join(batches, "id").select("id", "batch", F.col("acquired").cast("int").alias("won")), "batch-members")
    sizes = members.groupBy("batch").agg(F.count(F.lit(1)).cast("double").alias("N"), F.sum("won").cast("double").alias("M"))
    held = trait_links(spark, tables_dir).join(members, "id").groupBy("trait", "value", "batch")
    strata = held.agg(F.count(F.lit(1)).cast("double").alias("K"), F.sum("won").cast("double").alias("A")).join(sizes, "batch")
    effects = strata.groupBy("trait", "value").agg(
        F.sum("K").cast("bigint").alias("n_companies"), F.sum("A").cast("bigint").alias("n_acquired"),
        F.expr("sum(A * (N - M - K + A) / N)").alias("more"), F.expr("sum((K - A) * (M - A) / N)").alias("less"),
        F.expr("sum(A - K * M / N)").alias("surplus"),
        F.expr("sqrt(sum(CASE WHEN N > 1 THEN K * M * (N - K) * (N - M) / (N * N * (N - 1)) ELSE 0 END))").alias("spread"),
    ).where(F.col("n_companies") >= min_companies)
    tests = effects.select(
        "trait", "value", "n_companies", "n_acquired", F.expr("try_divide(more, less)").alias("odds_ratio"),
        two_sided_normal(F.expr("try_divide(surplus, spread)")).alias("p_value"),
    )
    return adjust_for_many_tests(stored(tests, "trait-tests"))


def top_success_traits(
    spark: SparkSession, tables_dir: str, n: int = 20, min_companies: int = 30
) -> DataFrame:
    """The ``n`` trait values with the highest acquired share among those on enough companies."""
    traits = success_traits(spark, tables_dir).where(F.col("n_companies") >= min_companies)
    return ranked_top_n(
        traits,
        n,
        F.col("acquired_rate").desc(),
        F.col("n_companies").desc(),
        F.col("trait").asc(),
        F.col("value").asc(),
    ).withColumn("rank", F.col("rank").cast("int"))


# Reference SQL (DuckDB, over the raw tables as views).

_C = prepared_cte("companies", "c")

_OUTCOMES = "o AS (SELECT id, bool_or(coalesce(status = 'Acquired', false)) AS acq FROM c WHERE id IS NOT NULL GROUP BY id)"

BATCH_COHORTS_SQL = f"""
WITH {_C}, b AS (SELECT * FROM c WHERE id IS NOT NULL AND batch IS NOT NULL),
m AS (SELECT batch, median(CAST(teamSize AS DOUBLE)) AS median_team_size
      FROM (SELECT DISTINCT batch, id, teamSize FROM b WHERE teamSize IS NOT NULL) GROUP BY 1)
SELECT batch, count(DISTINCT id) AS n_companies,
       count(DISTINCT CASE WHEN status = 'Acquired' THEN id END) AS n_acquired,
       count(DISTINCT CASE WHEN status = 'Inactive' THEN id END) AS n_inactive,
       count(DISTINCT CASE WHEN status = 'Public' THEN id END) AS n_public,
       count(DISTINCT CASE WHEN status = 'Acquired' THEN id END) / count(DISTINCT id) AS acquired_rate,
       any_value(m.median_team_size) AS median_team_size
FROM b LEFT JOIN m USING (batch) GROUP BY batch
"""

COUNTRY_OUTCOMES_SQL = f"""
WITH {_C}, {prepared_cte("regions", "r")}, {_OUTCOMES},
l AS (SELECT DISTINCT CASE WHEN lower(country) IN ('usa', 'us', 'u.s.', 'united states of america',
                      'united states') THEN 'United States' ELSE country END AS country, id
      FROM r WHERE id IS NOT NULL AND country IS NOT NULL)
SELECT country, count(*) AS n_companies, sum(CASE WHEN acq THEN 1 ELSE 0 END) AS n_acquired,
       sum(CASE WHEN acq THEN 1 ELSE 0 END) / count(*) AS acquired_rate
FROM l JOIN o USING (id) GROUP BY country
"""

TEAM_SIZE_BY_STATUS_SQL = f"""
WITH {_C}, d AS (SELECT DISTINCT * FROM c WHERE id IS NOT NULL)
SELECT status, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(teamSize) AS n_sized,
       min(teamSize) AS min_team_size, max(teamSize) AS max_team_size,
       avg(CAST(teamSize AS DOUBLE)) AS mean_team_size
FROM d GROUP BY status
"""

TEAM_SIZE_BAND_OUTCOMES_SQL = f"""
WITH {_C},
d AS (SELECT DISTINCT *, CASE WHEN teamSize < 1 THEN 'under_1' WHEN teamSize < 10 THEN '1-9'
                         WHEN teamSize < 50 THEN '10-49' WHEN teamSize < 250 THEN '50-249'
                         ELSE '250+' END AS band
      FROM c WHERE id IS NOT NULL AND teamSize IS NOT NULL)
SELECT band, count(DISTINCT id) AS n_companies,
       count(DISTINCT CASE WHEN status = 'Acquired' THEN id END) AS n_acquired,
       count(DISTINCT CASE WHEN status = 'Acquired' THEN id END) / count(DISTINCT id) AS acquired_rate
FROM d GROUP BY band
"""

FOUNDER_COUNT_OUTCOMES_SQL = f"""
WITH {_C}, {prepared_cte("founders", "f")}, {_OUTCOMES},
s AS (SELECT DISTINCT id, slug FROM c WHERE id IS NOT NULL AND slug IS NOT NULL),
n AS (SELECT s.id, CAST(count(DISTINCT f.hnid) AS INTEGER) AS n_founders
      FROM s LEFT JOIN f ON f.company_slug = s.slug GROUP BY s.id)
SELECT n_founders, count(*) AS n_companies, sum(CASE WHEN acq THEN 1 ELSE 0 END) AS n_acquired,
       sum(CASE WHEN acq THEN 1 ELSE 0 END) / count(*) AS acquired_rate
FROM n JOIN o USING (id) GROUP BY n_founders
"""

GRADUATION_YEAR_OUTCOMES_SQL = f"""
WITH {_C}, {prepared_cte("founders", "f")}, {prepared_cte("schools", "s")},
y AS (SELECT hnid, min(CAST(left(year, 4) AS INTEGER)) AS year FROM s
      WHERE hnid IS NOT NULL AND regexp_matches(year, '^[0-9]{{4}}(\\.0)?$')
        AND CAST(left(year, 4) AS INTEGER) BETWEEN 1950 AND 2025 GROUP BY hnid),
a AS (SELECT DISTINCT f.hnid FROM f JOIN c ON f.company_slug = c.slug
      WHERE c.status = 'Acquired' AND f.hnid IS NOT NULL)
SELECT year, count(*) AS n_founders, count(a.hnid) AS n_acquired_founders
FROM y LEFT JOIN a USING (hnid) GROUP BY year
"""

_TRAIT_LINKS = f"""{_C}, {prepared_cte("founders", "f")}, {prepared_cte("industries", "i")},
{prepared_cte("tags", "t")}, {prepared_cte("regions", "r")}, {prepared_cte("badges", "b")},
{prepared_cte("schools", "s")}, {prepared_cte("prior_companies", "p")}, {_OUTCOMES},
h AS (SELECT DISTINCT f.hnid, c.id FROM f JOIN c ON f.company_slug = c.slug
      WHERE f.hnid IS NOT NULL AND c.id IS NOT NULL),
l AS (SELECT DISTINCT * FROM (
  SELECT id, 'industry' AS trait, industry AS value FROM i
  UNION ALL SELECT id, 'tag', tag FROM t
  UNION ALL SELECT id, 'region', region FROM r
  UNION ALL SELECT id, 'badge', badge FROM b
  UNION ALL SELECT h.id, 'school', school FROM s JOIN h USING (hnid)
  UNION ALL SELECT h.id, 'prior_company', company FROM p JOIN h USING (hnid))
  WHERE id IS NOT NULL AND value IS NOT NULL),
st AS (SELECT trait, value, count(*) AS n_companies,
              sum(CASE WHEN acq THEN 1 ELSE 0 END) AS n_acquired,
              sum(CASE WHEN acq THEN 1 ELSE 0 END) / count(*) AS acquired_rate
       FROM l JOIN o USING (id) GROUP BY trait, value)"""

SUCCESS_TRAITS_SQL = f"""
WITH {_TRAIT_LINKS}
SELECT * FROM st
"""

TOP_SUCCESS_TRAITS_SQL = f"""
WITH {_TRAIT_LINKS}
SELECT CAST(row_number() OVER (ORDER BY acquired_rate DESC, n_companies DESC, trait, value)
            AS INTEGER) AS rank, trait, value, n_companies, n_acquired, acquired_rate
FROM st WHERE n_companies >= 30
ORDER BY rank LIMIT 20
"""

SUCCESS_TRAITS_BY_BATCH_SQL = f"""
WITH {_TRAIT_LINKS},
bt AS (SELECT DISTINCT id, batch FROM c WHERE id IS NOT NULL AND batch IS NOT NULL)
SELECT bt.batch, l.trait, l.value, count(*) AS n_companies,
       sum(CASE WHEN o.acq THEN 1 ELSE 0 END) AS n_acquired,
       sum(CASE WHEN o.acq THEN 1 ELSE 0 END) / count(*) AS acquired_rate
FROM l JOIN o USING (id) JOIN bt USING (id)
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

COUNTRY_BY_BATCH_SHIFT_SQL = f"""
WITH {_C}, {prepared_cte("regions", "r")},
b AS (SELECT DISTINCT batch, id FROM c WHERE id IS NOT NULL AND batch IS NOT NULL),
s AS (SELECT batch, count(*) AS batch_companies FROM b GROUP BY batch),
l AS (SELECT DISTINCT id, CASE WHEN lower(country) IN ('usa', 'us', 'u.s.',
        'united states of america', 'united states') THEN 'United States' ELSE country END AS country
      FROM r WHERE id IS NOT NULL AND country IS NOT NULL)
SELECT b.batch, l.country, count(*) AS n_companies, any_value(s.batch_companies) AS batch_companies,
       count(*) / any_value(s.batch_companies) AS share
FROM b JOIN l USING (id) JOIN s USING (batch)
GROUP BY 1, 2
"""
