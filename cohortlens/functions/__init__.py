"""Column expressions shared by the cleaning steps and the analytic queries."""

from cohortlens.functions.text import (
    NA_TOKENS,
    WHITESPACE,
    country_key,
    employer_key,
    is_na_token,
    is_padded,
    na_to_null,
    strip_whitespace,
    top_industry,
    website_host,
)

__all__ = [
    "NA_TOKENS",
    "WHITESPACE",
    "country_key",
    "employer_key",
    "is_na_token",
    "is_padded",
    "na_to_null",
    "strip_whitespace",
    "top_industry",
    "website_host",
]
