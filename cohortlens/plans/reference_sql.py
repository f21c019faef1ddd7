"""Building blocks for the reference SQL that the test suite runs on DuckDB.

Each query module keeps, beside its Spark code, a SQL constant stating what the query returns
over the raw tables registered as views under their dataset names. These helpers write the shared
preparation steps (missing-value tokens to NULL, whitespace stripping, the load's cleaning) as
SQL common table expressions, so the constants stay short. They are plain SQL text; nothing here
runs on Spark.
"""

from __future__ import annotations

from cohortlens.catalog import dataset
from cohortlens.functions.text import EMPLOYER_SUFFIXES, NA_TOKENS, WHITESPACE
from pyspark.sql.types import FloatType, StringType


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
NA_SQL = ", ".join(_lit(t) for t in NA_TOKENS)


def _nulled(name: str) -> list[str]:
    out = []
    for f in dataset(name).schema.fields:
        c = f'"{f.name}"'
        if isinstance(f.dataType, StringType):
            out.append(f"CASE WHEN {c} IN ({NA_SQL}) THEN NULL ELSE {c} END AS {c}")
        elif isinstance(f.dataType, FloatType):
            out.append(f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS FLOAT) END AS {c}")
        else:
            out.append(f"CAST({c} AS BIGINT) AS {c}")
    return out


def _trimmed(name: str) -> list[str]:
    out = []
    for f in dataset(name).schema.fields:
        c = f'"{f.name}"'
        if isinstance(f.dataType, StringType):
            out.append(f"trim({c}, {WS_SQL}) AS {c}")
        else:
            out.append(c)
    return out


def nulled_cte(name: str, alias: str | None = None) -> str:
    """``alias AS (...)``: the table with tokens and NaN as NULL, nothing else changed."""
    alias = alias or f"{name}_n"
    return f"{alias} AS (SELECT {', '.join(_nulled(name))} FROM {name})"


def prepared_cte(name: str, alias: str | None = None) -> str:
    """``alias AS (...)``: the table with tokens and NaN as NULL, then text stripped."""
    alias = alias or f"{name}_p"
    return (
        f"{alias}_n AS (SELECT {', '.join(_nulled(name))} FROM {name}),\n"
        f"{alias} AS (SELECT {', '.join(_trimmed(name))} FROM {alias}_n)"
    )


def cleaned_cte(name: str, alias: str | None = None) -> str:
    """``alias AS (...)``: the rows a load publishes (drop empty, strip, distinct, fill)."""
    alias = alias or f"{name}_c"
    fields = dataset(name).schema.fields
    all_null = " AND ".join(f'"{f.name}" IS NULL' for f in fields)
    filled = []
    for f in fields:
        c = f'"{f.name}"'
        filler = "'0'" if isinstance(f.dataType, StringType) else "0"
        filled.append(f"coalesce({c}, {filler}) AS {c}")
    return (
        f"{alias}_n AS (SELECT {', '.join(_nulled(name))} FROM {name}),\n"
        f"{alias}_e AS (SELECT * FROM {alias}_n WHERE NOT ({all_null})),\n"
        f"{alias}_t AS (SELECT DISTINCT {', '.join(_trimmed(name))} FROM {alias}_e),\n"
        f"{alias} AS (SELECT {', '.join(filled)} FROM {alias}_t)"
    )


def employer_key_sql(expr: str) -> str:
    """SQL for the employer normal form of ``expr`` (lower case, one suffix, stripped)."""
    low = f"lower({expr})"
    branches = " ".join(
        f"WHEN suffix({low}, {_lit(s)}) THEN left({low}, length({low}) - {len(s)})"
        for s in EMPLOYER_SUFFIXES
    )
    return f"trim(CASE {branches} ELSE {low} END, {WS_SQL})"


TOP_INDUSTRY_SQL = (
    "CASE WHEN strpos(industry, ' -> ') > 0 "
    "THEN left(industry, strpos(industry, ' -> ') - 1) ELSE industry END"
)
