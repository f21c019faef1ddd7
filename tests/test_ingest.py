"""Load-once semantics: a rerun publishes nothing, a failed load is retried in full, and an
unknown dataset is an error."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from cohortlens.catalog import ALL_DATASETS
from cohortlens.plans.ingest import (
    LOAD_CSV_DIRECTORY_SQL,
    cleaned_dataset,
    file_store,
    ingest_all_once,
    load_csv_directory,
    load_once,
    read_published,
)
from cohortlens.sources.tables import read_table
from cohortlens.workspace import new_run_dir
from tests.conftest import duck_over, rows_of, same_multiset, sql_rows


def test_second_load_publishes_nothing(spark, sf0001):
    store = file_store(spark, new_run_dir(spark, "test_once"))
    first = {r.dataset: r for r in ingest_all_once(spark, sf0001, store).collect()}
    assert list(first) == list(ALL_DATASETS)
    for name in ALL_DATASETS:
        assert not first[name].skipped
        assert first[name].rows_published == cleaned_dataset(spark, sf0001, name).count()
    before = {n: read_published(spark, store, n).count() for n in ALL_DATASETS}
    second = ingest_all_once(spark, sf0001, store).collect()
    assert [(r.dataset, r.rows_published, r.skipped) for r in second] == [(n, 0, True) for n in ALL_DATASETS]
    assert {n: read_published(spark, store, n).count() for n in ALL_DATASETS} == before


def test_failed_load_is_retried_in_full(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ALL_DATASETS:
        if name != "tags":
            os.symlink(os.path.join(sf0001, f"{name}.parquet"), tables / f"{name}.parquet")
    store = file_store(spark, new_run_dir(spark, "test_retry"))
    with pytest.raises(Exception):
        load_once(spark, str(tables), ["companies", "tags"], store)
    assert store.marks.is_complete("companies") and not store.marks.is_complete("tags")
    # A made-up partial message left behind by the failed attempt.
    store.topics.publish(spark.createDataFrame([("{}",)], "value string"), "tags_topic")
    os.symlink(os.path.join(sf0001, "tags.parquet"), tables / "tags.parquet")
    report = load_once(spark, str(tables), ["companies", "tags"], store)
    assert [(n, s) for n, _, s in report] == [("companies", True), ("tags", False)]
    assert same_multiset(
        rows_of(read_published(spark, store, "tags")), rows_of(cleaned_dataset(spark, sf0001, "tags"))
    )


def test_unknown_dataset_is_an_error(spark, sf0001):
    store = file_store(spark, new_run_dir(spark, "test_unknown"))
    with pytest.raises(KeyError):
        load_once(spark, sf0001, ["companies", "startups"], store)
    assert not store.marks.is_complete("companies")


@pytest.mark.parametrize("name", ALL_DATASETS)
def test_published_rows_are_distinct_and_filled(spark, odd, name):
    from pyspark.sql import functions as F

    rows = cleaned_dataset(spark, odd, name)
    total = rows.count()
    assert total == rows.distinct().count()
    any_null = None
    for c in rows.columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    assert rows.where(any_null).count() == 0


def _manifest(spark, tables_dir: str, folder) -> str:
    """CSV exports of all datasets, with a manifest that names a topic of its own for tags."""
    listed = {}
    for name in ALL_DATASETS:
        rows = read_table(spark, tables_dir, name)
        rows.write.options(header=True, escape="\\", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}.csv")
        listed[name] = {"file": f"{name}.csv", "topic": "labels" if name == "tags" else f"{name}_topic"}
    (folder / "manifest.json").write_text(json.dumps(listed))
    return str(folder / "manifest.json")


SECOND_PROCESS = """
import sys
from pyspark.sql import SparkSession
from cohortlens.plans.ingest import file_store, load_csv_directory
manifest, store, folder = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder).getOrCreate()
print(sorted(map(tuple, load_csv_directory(spark, manifest, file_store(spark, store)).collect())))
"""


def test_manifest_loads_once_across_processes(spark, sf0001, tmp_path):
    manifest = _manifest(spark, sf0001, tmp_path)
    store = file_store(spark, str(tmp_path / "store"))
    first = rows_of(load_csv_directory(spark, manifest, store))
    sql = LOAD_CSV_DIRECTORY_SQL.replace("'tags_topic'", "'labels'")
    assert same_multiset(first, sql_rows(duck_over(sf0001), sql)[1])
    assert same_multiset(rows_of(read_published(spark, store, "tags")), rows_of(cleaned_dataset(spark, sf0001, "tags")))
    files = sorted(p.name for p in (tmp_path / "store" / "topics").rglob("part-*"))
    command = [sys.executable, "-c", SECOND_PROCESS, manifest, str(tmp_path / "store"), str(tmp_path / "shared")]
    second = subprocess.run(command, capture_output=True, text=True, check=True, timeout=300)
    assert second.stdout.strip().splitlines()[-1] == str(sorted(first))
    assert sorted(p.name for p in (tmp_path / "store" / "topics").rglob("part-*")) == files


def test_manifest_must_name_existing_files(spark, tmp_path):
    listed = {name: {"file": f"{name}.csv", "topic": name} for name in ALL_DATASETS}
    (tmp_path / "manifest.json").write_text(json.dumps(listed))
    with pytest.raises(FileNotFoundError):
        load_csv_directory(spark, str(tmp_path / "manifest.json"))
    del listed["tags"]
    (tmp_path / "manifest.json").write_text(json.dumps(listed))
    with pytest.raises(KeyError):
        load_csv_directory(spark, str(tmp_path / "manifest.json"))
