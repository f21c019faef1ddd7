"""Data-quality views: cell-level dirt, conflicting records, colliding names, shared hosts.

``data_quality_report`` is one pass per table: every per-column count is a conditional sum in a
single aggregation, so each table is scanned once and shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType

from cohortlens.catalog import ALL_DATASETS, dataset
from cohortlens.functions.text import is_blank, is_na_token, is_padded, website_host
from cohortlens.functions.unicode import name_key, not_nfc_flags
from cohortlens.operators.tables import dataset_summary, filter_rows
from cohortlens.plans.common import prepared
from cohortlens.plans.ingest import cleaned_dataset
from cohortlens.plans.reference_sql import NA_SQL, WS_SQL, cleaned_cte, prepared_cte
from cohortlens.sources.tables import read_table

QUALITY_COLUMNS = ("n_null", "n_na_token", "n_padded", "n_blank", "n_not_nfc")


def _count(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def table_quality(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df`` with its null, token, padding, blank and non-NFC counts."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    nfc_index = {name: i for i, name in enumerate(text)}
    flagged = df.withColumn("__not_nfc", not_nfc_flags([F.col(f"`{c}`") for c in text]))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        zero = F.lit(0).cast("bigint")
        aggs.append(_count(c.isNull()).alias(f"{field.name}__n_null"))
        if isinstance(field.dataType, StringType):
            aggs += [
                _count(is_na_token(c)).alias(f"{field.name}__n_na_token"),
                _count(is_padded(c)).alias(f"{field.name}__n_padded"),
                _count(is_blank(c)).alias(f"{field.name}__n_blank"),
                _count(F.col("__not_nfc")[nfc_index[field.name]]).alias(f"{field.name}__n_not_nfc"),
            ]
        elif isinstance(field.dataType, FloatType):
            aggs += [
                _count(F.isnan(c)).alias(f"{field.name}__n_na_token"),
                zero.alias(f"{field.name}__n_padded"),
                zero.alias(f"{field.name}__n_blank"),
                zero.alias(f"{field.name}__n_not_nfc"),
            ]
        else:
            aggs += [zero.alias(f"{field.name}__{k}") for k in QUALITY_COLUMNS[1:]]
    wide = flagged.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    *[F.col(f"`{f.name}__{k}`").alias(k) for k in QUALITY_COLUMNS],
                )
                for f in df.schema.fields
            ]
        )
    )
    return wide.select(F.lit(table_name).alias("table_name"), "n_rows", rows.alias("q")).select(
        "table_name", "q.column_name", "n_rows", *[f"q.{k}" for k in QUALITY_COLUMNS]
    )


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and column: rows, NULLs, token cells, padded, blank and non-NFC cells."""
    out = None
    for name in ALL_DATASETS:
        part = table_quality(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company ids with two or more distinct prepared rows: rows, versions and statuses."""
    rows = prepared(spark, tables_dir, "companies").where(F.col("id").isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("n_versions") >= 2)
        .select("id", "n_rows", "n_versions", F.size("statuses").cast("bigint").alias("n_statuses"), "statuses")
    )


def company_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name normal forms (NFKC, case folded, single spaces) used by two or more company ids."""
    keyed = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .select("id", "name")
        .distinct()
        .withColumn("name_key", name_key("name"))
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != F.lit("")))
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count_distinct("id").alias("n_ids"),
            F.sort_array(F.collect_set("id")).alias("ids"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
        .where(F.col("n_ids") >= 2)
    )


def shared_websites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website hosts (no scheme, case, www. or path) used by two or more company ids."""
    hosts = (
        prepared(spark, tables_dir, "companies")
        .where(F.col("id").isNotNull() & F.col("website").isNotNull())
        .select(website_host("website").alias("host"), "id")
        .where(F.col("host") != F.lit(""))
        .distinct()
    )
    return (
        hosts.groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def dataset_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned dataset: name, rows, columns and column names."""
    out = None
    for name in ALL_DATASETS:
        part = dataset_summary(cleaned_dataset(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def filter_companies_by_expression(
    spark: SparkSession,
    tables_dir: str,
    condition: str = "teamSize >= 100 AND status <> 'Active'",
) -> DataFrame:
    """Prepared company rows (repeats kept) satisfying a SQL predicate, with SQL NULL logic."""
    return filter_rows(prepared(spark, tables_dir, "companies"), condition)


# Reference SQL (DuckDB, over the raw tables as views).

def _quality_sql(name: str) -> str:
    parts = []
    for f in dataset(name).schema.fields:
        c = f'"{f.name}"'
        if isinstance(f.dataType, StringType):
            na = f"count(*) FILTER (WHERE {c} IN ({NA_SQL}))"
            pad = f"count(*) FILTER (WHERE trim({c}, {WS_SQL}) <> {c})"
            blank = f"count(*) FILTER (WHERE {c} <> '' AND trim({c}, {WS_SQL}) = '')"
            nfc = f"count(*) FILTER (WHERE nfc_normalize({c}) <> {c})"
        elif isinstance(f.dataType, FloatType):
            na, pad, blank, nfc = f"count(*) FILTER (WHERE isnan({c}))", "0", "0", "0"
        else:
            na = pad = blank = nfc = "0"
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, {na} AS n_na_token, "
            f"{pad} AS n_padded, {blank} AS n_blank, {nfc} AS n_not_nfc FROM {name}"
        )
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = "\nUNION ALL ".join(_quality_sql(n) for n in ALL_DATASETS)

DUPLICATE_COMPANY_IDS_SQL = f"""
WITH {prepared_cte("companies", "c")},
v AS (SELECT *, count(*) AS n FROM c WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(n) AS n_rows, count(*) AS n_versions,
       CAST(len(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL))) AS BIGINT) AS n_statuses,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
FROM v GROUP BY id HAVING count(*) >= 2
"""

SHARED_WEBSITES_SQL = f"""
WITH {prepared_cte("companies", "c")},
h AS (SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(website),
        '^https?://', ''), '^www\\.', ''), '/.*$', '', 's') AS host, id
      FROM c WHERE id IS NOT NULL AND website IS NOT NULL)
SELECT host, count(*) AS n_ids, list_sort(list(id)) AS ids FROM h
WHERE host <> '' GROUP BY host HAVING count(*) >= 2
"""

DATASET_SUMMARIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS dataset, (WITH {cleaned_cte(n, 'x')} SELECT count(*) FROM x) AS n_rows, "
    f"CAST({len(dataset(n).columns)} AS INTEGER) AS n_columns, "
    f"'{', '.join(dataset(n).columns)}' AS column_names"
    for n in ALL_DATASETS
)

FILTER_COMPANIES_BY_EXPRESSION_SQL = f"""
WITH {prepared_cte("companies", "c")}
SELECT * FROM c WHERE teamSize >= 100 AND status <> 'Active'
"""
