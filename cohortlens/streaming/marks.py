"""Completion marks for dataset loads.

A load is marked complete only after its publish has committed, with its topic and row counts. A load
that failed midway leaves no mark, so the next run loads the dataset again in full. Marks live in a
shared folder, so they work for both topic transports and for any process that reads the folder.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from cohortlens.workspace import exists, read_text, write_text


class LoadMarks:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.done"

    def is_complete(self, name: str) -> bool:
        return exists(self.spark, self._path(name))

    def mark(self, name: str, rows: int, **details: str | int) -> None:
        write_text(self.spark, self._path(name), json.dumps({"rows": int(rows), **details}))

    def details(self, name: str) -> dict:
        """What a completed load recorded; nothing if there is none."""
        if not self.is_complete(name):
            return {}
        held = json.loads(read_text(self.spark, self._path(name)))
        return held if isinstance(held, dict) else {"rows": held}

    def rows(self, name: str) -> int | None:
        return self.details(name).get("rows")
