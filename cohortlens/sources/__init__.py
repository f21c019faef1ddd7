"""Readers for the directory's datasets: stored tables and CSV exports."""
from cohortlens.sources.tables import bind_schema, read_source, read_table, table_path

__all__ = ["bind_schema", "read_source", "read_table", "table_path"]
