"""Cleaning steps for a dataset, each a ``DataFrame -> DataFrame`` function.

The load pipeline applies them in a fixed order: missing-value tokens to NULL, drop all-NULL rows,
strip whitespace, collapse equal rows, fill NULLs. Analytic queries use the lighter
``prepare`` (tokens to NULL, then strip) and decide themselves about duplicates and NULLs.

Everything here is one lazy plan of built-in expressions. The only shuffle is the distinct step,
which aggregates partially before the exchange, so a row repeated millions of times is collapsed
map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from cohortlens.functions.text import na_to_null, strip_whitespace


def _text_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def _float_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))}


def missing_to_null(df: DataFrame) -> DataFrame:
    """A text cell equal to a missing-value token, and a NaN number, become NULL."""
    text, floats = _text_columns(df), _float_columns(df)
    cols = []
    for c in df.columns:
        ref = F.col(f"`{c}`")
        if c in text:
            cols.append(na_to_null(ref).alias(c))
        elif c in floats:
            cols.append(F.when(~F.isnan(ref), ref).alias(c))
        else:
            cols.append(ref)
    return df.select(cols)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every cell is NULL."""
    return df.na.drop(how="all")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip the 29 whitespace code points from both ends of every text cell."""
    text = _text_columns(df)
    return df.select(
        [strip_whitespace(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`") for c in df.columns]
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse exactly equal rows to one; NULL equals NULL."""
    return df.dropDuplicates()


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace NULL with 0 in numeric columns and with '0' in text columns."""
    return df.na.fill(0).na.fill("0")


def prepare(df: DataFrame) -> DataFrame:
    """Missing-value tokens and NaN to NULL, then whitespace stripped; no fill, no distinct."""
    return trim_strings(missing_to_null(df))


def clean(df: DataFrame, *, fill: bool = True) -> DataFrame:
    """The load pipeline's cleaning, in order: NULLs, drop empty, strip, distinct, fill."""
    out = (
        df.transform(missing_to_null)
        .transform(drop_empty_rows)
        .transform(trim_strings)
        .transform(drop_duplicate_rows)
    )
    return out.transform(fill_missing) if fill else out
