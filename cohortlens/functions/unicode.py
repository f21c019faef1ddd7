"""Unicode normalization, which Spark has no built-in expression for.

These are vectorized pandas UDFs (Arrow batches), used only where a query needs NFC or NFKC.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

# Ship these helpers to the Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _changes_under_nfc(v: str) -> bool:
    # ASCII text is always in NFC, which skips the normalization for most cells.
    return not v.isascii() and v != unicodedata.normalize("NFC", v)


@F.pandas_udf(BooleanType())
def _not_nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _changes_under_nfc(v))


_SPACE_RUN = re.compile(r"\s+")


def _name_key(v: str) -> str:
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", v).casefold())


@F.pandas_udf(StringType())
def _name_key_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _name_key(v))


def _loose_key(v: str) -> str:
    bare = "".join(c for c in unicodedata.normalize("NFKD", v) if unicodedata.category(c) != "Mn")
    return _SPACE_RUN.sub(" ", bare.casefold())


@F.pandas_udf(StringType())
def _loose_key_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _loose_key(v))


def loose_name_key(c: Column | str) -> Column:
    """Name normal form that ignores accents too: NFKD without nonspacing marks, full case folding,
    inner whitespace runs as one space."""
    return _loose_key_udf(F.col(c) if isinstance(c, str) else c)


def is_not_nfc(c: Column | str) -> Column:
    """True when the text changes under NFC normalization; NULL for NULL."""
    return _not_nfc(F.col(c) if isinstance(c, str) else c)


def name_key(c: Column | str) -> Column:
    """Name normal form: NFKC, full case folding, inner whitespace runs as one space."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)


@F.pandas_udf(ArrayType(BooleanType()))
def _not_nfc_many(cells: pd.Series) -> pd.Series:
    return cells.map(lambda row: [v is not None and _changes_under_nfc(v) for v in row])


def not_nfc_flags(cols: list[Column]) -> Column:
    """array<boolean>: for each text column, whether its cell changes under NFC normalization.

    One Python pass covers all columns of a row, and only non-ASCII cells are sent to it (ASCII
    text is always in NFC); NULL cells give false.
    """
    non_ascii = [F.when(c.rlike("[^\\x00-\\x7F]"), c) for c in cols]
    return _not_nfc_many(F.array(*non_ascii))
