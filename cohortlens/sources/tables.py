"""Reading a dataset's stored table with its declared schema.

Columns bind by name, never by position: a file with reordered columns reads the same, a declared
column missing from the file reads as NULL, and columns the schema does not declare are left out
so the scan prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.catalog import dataset


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw rows of one dataset, read from ``<tables_dir>/<name>.parquet``."""
    ds = dataset(name)
    return bind_schema(spark.read.parquet(table_path(tables_dir, name)), ds.schema)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The raw rows of one dataset from ``<source_dir>/<name>.<fmt>``: a Parquet table, or CSV in
    the directory's export dialect (one file or a folder of headed part files)."""
    if fmt == "parquet":
        return read_table(spark, source_dir, name)
    if fmt == "csv":
        from cohortlens.sources.csv import read_csv

        return read_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", name)
    raise ValueError(f"unknown source format {fmt!r}; use 'parquet' or 'csv'")
