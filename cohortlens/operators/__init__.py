"""Table operators: cleaning, JSON messages, predicates, added columns and top-N."""

from cohortlens.operators.cleaning import (
    clean,
    drop_duplicate_rows,
    drop_empty_rows,
    fill_missing,
    missing_to_null,
    prepare,
    trim_strings,
)
from cohortlens.operators.json import decode_json, encode_json
from cohortlens.operators.tables import add_column, dataset_summary, filter_rows, sql_top_n, top_n

__all__ = [
    "add_column",
    "clean",
    "dataset_summary",
    "decode_json",
    "drop_duplicate_rows",
    "drop_empty_rows",
    "encode_json",
    "fill_missing",
    "filter_rows",
    "missing_to_null",
    "prepare",
    "sql_top_n",
    "top_n",
    "trim_strings",
]
