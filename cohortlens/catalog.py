"""The eight datasets of the directory, their schemas and their topics.

One catalog replaces the scattered registries of a hand-run loader: every reader, cleaner and
topic subscriber looks a dataset up here, so the schema used to publish a dataset is the schema
used to decode it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType, TimestampNTZType

from cohortlens.workspace import read_text


def _schema(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in ddl])


S = StringType()

# Declared column names, order and types of each dataset. Every field is nullable.
SCHEMAS: dict[str, StructType] = {
    "companies": _schema([
        ("id", LongType()), ("name", S), ("slug", S), ("website", S), ("smallLogoUrl", S),
        ("oneLiner", S), ("longDescription", S), ("teamSize", FloatType()), ("url", S),
        ("batch", S), ("status", S),
    ]),
    "founders": _schema([
        ("first_name", S), ("last_name", S), ("hnid", S), ("avatar_thumb", S),
        ("current_company", S), ("current_title", S), ("company_slug", S), ("top_company", S),
    ]),
    "industries": _schema([("id", LongType()), ("industry", S)]),
    "regions": _schema([("id", LongType()), ("region", S), ("country", S), ("address", S)]),
    "badges": _schema([("id", LongType()), ("badge", S)]),
    "tags": _schema([("id", LongType()), ("tag", S)]),
    "schools": _schema([("hnid", S), ("school", S), ("field_of_study", S), ("year", S)]),
    "prior_companies": _schema([("hnid", S), ("company", S)]),
}

# The directory's change feed. It is no dataset that a load publishes.
COMPANY_UPDATES = _schema([
    ("id", LongType()), ("status", S), ("teamSize", FloatType()), ("updated_at", TimestampNTZType()), ("received_at", TimestampNTZType()),
])

# All datasets, in the order a full load publishes them.
ALL_DATASETS: tuple[str, ...] = (
    "companies", "founders", "industries", "regions", "badges", "tags", "schools",
    "prior_companies",
)

# The datasets the application's entry point loads, in its order; badges is not among them.
MAIN_DATASETS: tuple[str, ...] = (
    "companies", "industries", "founders", "prior_companies", "regions", "schools", "tags",
)


@dataclass(frozen=True)
class Dataset:
    """A dataset of the directory: its name, declared schema and topic."""

    name: str
    schema: StructType

    @property
    def topic(self) -> str:
        return f"{self.name}_topic"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, StringType)]

    @property
    def float_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, FloatType)]


def dataset(name: str) -> Dataset:
    """Look a dataset up by name; an unknown name is an error, never a silent skip."""
    try:
        return Dataset(name, SCHEMAS[name])
    except KeyError:
        raise KeyError(f"unknown dataset {name!r}; known: {', '.join(ALL_DATASETS)}") from None


@dataclass(frozen=True)
class Export:
    """Where a dataset's CSV export is, and the topic that it is loaded into."""

    file: str
    topic: str


def read_manifest(spark: SparkSession, path: str) -> dict[str, Export]:
    """Exports by dataset from a JSON file such as ``{"tags": {"file": "tags.csv", "topic": "tags_topic"}}``.

    A relative file is looked for beside the manifest. Every dataset must be listed with both."""
    listed = json.loads(read_text(spark, path))
    folder = path.rpartition("/")[0]
    exports = {}
    for name in ALL_DATASETS:
        entry = listed.get(name)
        if not entry or not entry.get("file") or not entry.get("topic"):
            raise KeyError(f"{path} gives no file and topic for dataset {name!r}")
        file = entry["file"]
        exports[name] = Export(file if "://" in file or file.startswith("/") else f"{folder}/{file}", entry["topic"])
    return exports
