"""General table operators: predicates, added columns, summaries and top-N.

Predicates are Spark SQL text or a Column, with SQL NULL logic: ``x != 1`` drops rows where ``x``
is NULL; write ``NOT (x <=> 1)`` to keep them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows where ``condition`` is true; false and unknown drop the row."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def add_column(
    df: DataFrame,
    name: str,
    data: Any,
    *,
    key: str | list[str] | None = None,
) -> DataFrame:
    """Add or replace column ``name``.

    ``data`` is a scalar, a Column over ``df``, or a DataFrame holding ``key`` column(s) and a
    column called ``name``, with each key at most once. Rows of ``df`` whose key matches no
    value get NULL, and no row of ``df`` is dropped or repeated.
    """
    if isinstance(data, DataFrame):
        if key is None:
            raise ValueError("a DataFrame of values needs the key column(s) to join on")
        keys = [key] if isinstance(key, str) else list(key)
        values = data.select(
            *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.col(name).alias("__value")
        )
        base = df.drop(name) if name in df.columns else df
        cond = [F.col(k) == F.col(f"__key{i}") for i, k in enumerate(keys)]
        joined = base.join(values, cond, "left")
        return joined.select(*[F.col(f"`{c}`") for c in base.columns], F.col("__value").alias(name))
    if isinstance(data, Column):
        return df.withColumn(name, data)
    return df.withColumn(name, F.lit(data))


def dataset_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: dataset name, row count, column count and the column names joined by ', '."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("dataset"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def check_limit(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool):
        raise TypeError(f"the row limit must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"the row limit must not be negative, got {n}")
    return n


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-partition top-N, not a full sort."""
    return df.orderBy(*order).limit(check_limit(n))


def sql_top_n(spark: SparkSession, table: str, order_by: str, n: int) -> DataFrame:
    """Query a named table by SQL, with the table name and the limit as bound parameters."""
    return spark.sql(
        f"SELECT * FROM IDENTIFIER(:table) ORDER BY {order_by} LIMIT :top_n",
        args={"table": table, "top_n": check_limit(n)},
    )


def ranked_top_n(df: DataFrame, n: int, *order: Column, rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    The limit runs first as a per-partition top-N; the ranking window then sees only ``n``
    rows, so no task ever holds the whole table.
    """
    from pyspark.sql.window import Window

    limited = df.orderBy(*order).limit(check_limit(n))
    ranked = limited.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_column, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    *,
    rank_column: str = "rank",
    salt_column: str | Column | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Two stages so that a hot group cannot land in one task: each group is split by a hash salt
    and the top ``k`` is taken within every (group, salt) piece; the final ranking then sees at
    most ``k * salt_buckets`` rows per group. ``order`` must make rows unique within a group.
    """
    from pyspark.sql.window import Window

    check_limit(k)
    salt_expr = F.col(salt_column) if isinstance(salt_column, str) else salt_column
    if salt_expr is None:
        salt_expr = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(salt_expr, F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    pieces = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = pieces.withColumn(rank_column, F.row_number().over(final)).where(
        F.col(rank_column) <= k
    )
    return ranked.drop("__salt", "__r")
