"""Text expressions: missing-value tokens, whitespace stripping and normal forms.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that the directory's CSV exports use for "missing": the empty string plus the
# default missing-value markers of common spreadsheet and dataframe tools.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The 29 Unicode whitespace code points that are stripped from both ends of a text cell:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's trim() strips only the space, so btrim() gets this explicit set.
WHITESPACE: str = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)

# Spellings of one country that are unified, compared in lower case.
UNITED_STATES_SPELLINGS: tuple[str, ...] = (
    "usa", "us", "u.s.", "united states of america", "united states",
)

# Company-form suffixes removed from an employer name, tried in this order, at most one.
EMPLOYER_SUFFIXES: tuple[str, ...] = (", inc.", " inc.", " inc", " llc", ".")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove the 29 whitespace code points from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_na_token(c: Column | str) -> Column:
    """True when the cell equals a missing-value token exactly (no trimming first)."""
    return _col(c).isin(*NA_TOKENS)


def na_to_null(c: Column | str) -> Column:
    """NULL for a missing-value token, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_padded(c: Column | str) -> Column:
    """True for a non-null cell that changes when whitespace is stripped from its ends."""
    c = _col(c)
    return c.isNotNull() & (strip_whitespace(c) != c)


def is_blank(c: Column | str) -> Column:
    """True for a non-empty cell made only of whitespace."""
    c = _col(c)
    return (c != F.lit("")) & (strip_whitespace(c) == F.lit(""))


def top_industry(c: Column | str) -> Column:
    """The text before the first ' -> ' of an industry path, or the whole value."""
    return F.substring_index(_col(c), " -> ", 1)


def country_key(c: Column | str) -> Column:
    """Unify the spellings of the United States, in any letter case; keep others exactly."""
    c = _col(c)
    return F.when(F.lower(c).isin(*UNITED_STATES_SPELLINGS), F.lit("United States")).otherwise(c)


def employer_key(c: Column | str) -> Column:
    """Employer normal form: lower case, drop one company-form suffix, strip whitespace."""
    low = F.lower(_col(c))
    out = low
    for suffix in reversed(EMPLOYER_SUFFIXES):
        out = F.when(low.endswith(suffix), F.left(low, F.length(low) - len(suffix))).otherwise(out)
    return strip_whitespace(out)


def website_host(c: Column | str) -> Column:
    """Host of a website: lower case, no scheme, no leading 'www.', nothing from the first '/'."""
    low = F.lower(_col(c))
    no_scheme = F.regexp_replace(low, r"^https?://", "")
    no_www = F.regexp_replace(no_scheme, r"^www\.", "")
    return F.regexp_replace(no_www, r"(?s)/.*$", "")
