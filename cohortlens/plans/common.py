"""Inputs shared by the analytic queries: prepared tables and per-company outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import prepare
from cohortlens.sources.tables import read_table

ACQUIRED = "Acquired"


def prepared(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table with missing-value tokens and NaN as NULL and text stripped."""
    return prepare(read_table(spark, tables_dir, name))


def company_outcomes(companies: DataFrame) -> DataFrame:
    """One row per non-null company id: ``acquired`` is true when some row of the id has status
    exactly 'Acquired'. Partial aggregation keeps the shuffle to one row per id and task."""
    return (
        companies.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max((F.col("status") == F.lit(ACQUIRED)).cast("int")).alias("_acq"))
        .select("id", F.coalesce(F.col("_acq") == 1, F.lit(False)).alias("acquired"))
    )


def acquired_slugs(companies: DataFrame) -> DataFrame:
    """Distinct slugs of company rows whose status is exactly 'Acquired'."""
    return (
        companies.where((F.col("status") == F.lit(ACQUIRED)) & F.col("slug").isNotNull())
        .select("slug")
        .distinct()
    )


def acquired_handles(founders: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct founder handles listed with the slug of an acquired company row."""
    links = founders.where(F.col("hnid").isNotNull()).select(
        "hnid", F.col("company_slug").alias("slug")
    )
    return links.join(acquired_slugs(companies), "slug", "left_semi").select("hnid").distinct()


def handle_company_ids(founders: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct (hnid, id): a handle reaches a company id through a founders row whose
    company_slug equals the slug of a companies row with a non-null id."""
    links = (
        founders.where(F.col("hnid").isNotNull() & F.col("company_slug").isNotNull())
        .select("hnid", F.col("company_slug").alias("slug"))
        .distinct()
    )
    slugs = (
        companies.where(F.col("id").isNotNull() & F.col("slug").isNotNull())
        .select("slug", "id")
        .distinct()
    )
    return links.join(slugs, "slug").select("hnid", "id").distinct()


def rate(numerator: str, denominator: str) -> F.Column:
    return (F.col(numerator) / F.col(denominator)).cast("double")
