"""Loading datasets: read with the declared schema, clean, publish one JSON message per row.

``load_dataset`` is one Spark job per dataset: a Parquet scan, the cleaning plan (one shuffle for
the distinct step), JSON encoding and a committed write to the topic. The published row count is
observed on the way (``DataFrame.observe``), without a second pass over the data.

``load_once`` loads a list of datasets, skipping each one whose completion mark exists. A dataset
is marked only after its publish commits, so a failed load is retried in full by the next run and
its partial output is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens.catalog import ALL_DATASETS, MAIN_DATASETS, dataset, read_manifest
from cohortlens.operators.cleaning import clean
from cohortlens.operators.json import decode_json, encode_json
from cohortlens.plans.reference_sql import cleaned_cte
from cohortlens.sources.csv import read_csv
from cohortlens.sources.tables import read_source
from cohortlens.streaming.marks import LoadMarks
from cohortlens.streaming.topics import FileTopics, KafkaTopics
from cohortlens.workspace import exists, new_run_dir

LOAD_REPORT_SCHEMA = "dataset string, rows_published bigint, skipped boolean"


@dataclass(frozen=True)
class TopicStore:
    """A topic transport together with the completion marks of the loads into it."""

    topics: FileTopics | KafkaTopics
    marks: LoadMarks

    def topic(self, name: str) -> str:
        """The topic that a dataset was loaded into, or its usual one before a load."""
        return self.marks.details(name).get("topic", dataset(name).topic)


def file_store(spark: SparkSession, root: str) -> TopicStore:
    """A file-transport topic store (topics and marks) under ``root``."""
    root = root.rstrip("/")
    return TopicStore(FileTopics(spark, f"{root}/topics"), LoadMarks(spark, f"{root}/loads"))


def kafka_store(spark: SparkSession, bootstrap_servers: str, marks_root: str, **kw) -> TopicStore:
    """A Kafka topic store; completion marks are kept in a shared folder."""
    return TopicStore(KafkaTopics(spark, bootstrap_servers, **kw), LoadMarks(spark, marks_root))


def cleaned_dataset(
    spark: SparkSession, tables_dir: str, name: str, *, fill: bool = True, fmt: str = "parquet"
) -> DataFrame:
    """The rows a load publishes: the stored table (Parquet, or CSV with ``fmt="csv"``), cleaned."""
    return clean(read_source(spark, tables_dir, name, fmt), fill=fill)


def publish_dataset(raw: DataFrame, name: str, store: TopicStore, topic: str, *, rows_read: int | None = None) -> int:
    """Clean the raw rows of dataset ``name``, publish them to ``topic`` and mark it as loaded; return the
    number of rows published. The raw rows are counted unless their number, ``rows_read``, is known."""
    if rows_read is None:
        rows_read = raw.count()
    rows = clean(raw)
    text_chars = sum((F.char_length(f"`{c}`") for c in dataset(name).text_columns), F.lit(0).cast("bigint"))
    observation = Observation()
    rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"), F.sum(text_chars).alias("text_chars"))
    store.topics.publish(encode_json(rows), topic, replace=isinstance(store.topics, FileTopics))
    published = int(observation.get["rows"])
    store.marks.mark(name, published, topic=topic, rows_read=rows_read, text_chars=int(observation.get["text_chars"] or 0))
    return published


def load_dataset(
    spark: SparkSession, tables_dir: str, name: str, store: TopicStore, *, fmt: str = "parquet"
) -> int:
    """Clean dataset ``name`` and publish it to its topic; return the number of rows published."""
    return publish_dataset(read_source(spark, tables_dir, name, fmt), name, store, dataset(name).topic)


def load_once(
    spark: SparkSession,
    tables_dir: str,
    names: tuple[str, ...] | list[str],
    store: TopicStore,
    *,
    fmt: str = "parquet",
    parallelism: int = 4,
) -> list[tuple[str, int, bool]]:
    """Load each dataset unless a completed load of it exists: (dataset, rows, skipped) each, in
    the order given.

    The loads are independent Spark jobs, so up to ``parallelism`` of them are submitted at once
    from driver threads and share the cluster; each is marked complete only after its own publish
    commits. If any load fails, the others still finish (and are marked), then the first error
    is raised.
    """
    for name in names:
        dataset(name)
    return _load_pending(names, store, lambda name: load_dataset(spark, tables_dir, name, store, fmt=fmt), parallelism)


def _load_pending(
    names: tuple[str, ...] | list[str], store: TopicStore, load: Callable[[str], int], parallelism: int
) -> list[tuple[str, int, bool]]:
    pending = [n for n in names if not store.marks.is_complete(n)]
    published: dict[str, int] = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pending) or 1))) as pool:
        futures = {name: pool.submit(load, name) for name in pending}
        for name in pending:
            try:
                published[name] = futures[name].result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return [(n, published[n], False) if n in published else (n, 0, True) for n in names]


def read_published(spark: SparkSession, store: TopicStore, name: str) -> DataFrame:
    """All messages of a dataset's topic, decoded with its schema (batch)."""
    return decode_json(store.topics.in_session(spark).read(store.topic(name)), dataset(name).schema)


def _ingest_and_read(spark: SparkSession, tables_dir: str, name: str, *, fmt: str = "parquet") -> DataFrame:
    store = file_store(spark, new_run_dir(spark, f"ingest_{name}"))
    load_dataset(spark, tables_dir, name, store, fmt=fmt)
    return read_published(spark, store, name)


def ingest_companies(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load companies into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "companies", fmt=fmt)


def ingest_founders(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load founders into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "founders", fmt=fmt)


def ingest_industries(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load industries into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "industries", fmt=fmt)


def ingest_regions(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load regions into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "regions", fmt=fmt)


def ingest_badges(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load badges into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "badges", fmt=fmt)


def ingest_tags(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load tags into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "tags", fmt=fmt)


def ingest_schools(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load schools into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "schools", fmt=fmt)


def ingest_prior_companies(spark: SparkSession, tables_dir: str, *, fmt: str = "parquet") -> DataFrame:
    """Load prior employers into a fresh topic store and return the published rows."""
    return _ingest_and_read(spark, tables_dir, "prior_companies", fmt=fmt)


def ingest_all_once(
    spark: SparkSession, tables_dir: str, store: TopicStore | None = None, *, fmt: str = "parquet"
) -> DataFrame:
    """Load all eight datasets, each unless already complete in ``store`` (fresh by default).

    Returns one row per dataset: rows published, and whether the load was skipped.
    """
    store = store or file_store(spark, new_run_dir(spark, "ingest_all"))
    report = load_once(spark, tables_dir, ALL_DATASETS, store, fmt=fmt)
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def load_csv_directory(
    spark: SparkSession, manifest: str, store: TopicStore | None = None, *, parallelism: int = 4
) -> DataFrame:
    """Load all eight datasets from the CSV files that a manifest names into the topics it names.

    Datasets that ``store`` (fresh by default) holds already are skipped, whichever process loaded them.
    Returns one row per dataset with the counts of its load: records read, messages published and
    characters in their text values."""
    exports = read_manifest(spark, manifest)
    missing = [export.file for export in exports.values() if not exists(spark, export.file)]
    if missing:
        raise FileNotFoundError(f"{manifest} names files that do not exist: {', '.join(missing)}")
    store = store or file_store(spark, new_run_dir(spark, "load_csv"))

    def load(name: str) -> int:
        counted: list[int] = []
        raw = read_csv(spark, exports[name].file, name, counted=counted)
        return publish_dataset(raw, name, store, exports[name].topic, rows_read=sum(counted))

    _load_pending(ALL_DATASETS, store, load, parallelism)
    held = {name: store.marks.details(name) for name in ALL_DATASETS}
    return spark.createDataFrame(
        [(n, d["topic"], d["rows_read"], d["rows"], d["text_chars"]) for n, d in held.items()],
        "dataset string, topic string, rows_read bigint, rows_published bigint, text_chars bigint",
    )


def load_main_datasets(
    spark: SparkSession, tables_dir: str, store: TopicStore, *, fmt: str = "parquet"
) -> list:
    """The application's load step: seven datasets once each, in order; badges is not loaded."""
    return load_once(spark, tables_dir, MAIN_DATASETS, store, fmt=fmt, parallelism=1)


def json_roundtrip_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned companies rows encoded as JSON messages on a topic, then decoded with the
    companies schema. Decoding inverts encoding, so the result equals the cleaned rows."""
    ds = dataset("companies")
    store = file_store(spark, new_run_dir(spark, "json_roundtrip"))
    store.topics.publish(encode_json(cleaned_dataset(spark, tables_dir, "companies")), ds.topic)
    return decode_json(store.topics.read(ds.topic), ds.schema)


# Reference SQL (DuckDB, over the raw tables as views): the rows each load publishes.

INGEST_SQL = {name: f"WITH {cleaned_cte(name, 'x')}\nSELECT * FROM x\n" for name in ALL_DATASETS}


def _load_counts_sql(name: str) -> str:
    text_chars = " + ".join(f'length("{c}")' for c in dataset(name).text_columns)
    return (
        f"SELECT '{name}' AS dataset, '{name}_topic' AS topic, (SELECT count(*) FROM {name}) AS rows_read,\n"
        f"  n AS rows_published, chars AS text_chars\n"
        f"FROM (WITH {cleaned_cte(name, 'x')} SELECT count(*) AS n, CAST(sum({text_chars}) AS BIGINT) AS chars FROM x)"
    )


LOAD_CSV_DIRECTORY_SQL = "\nUNION ALL\n".join(_load_counts_sql(name) for name in ALL_DATASETS)
