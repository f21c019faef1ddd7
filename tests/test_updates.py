"""The change feed as a stream: any split into batches, order and restart give the same tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cohortlens.catalog import COMPANY_UPDATES
from cohortlens.plans import updates
from cohortlens.plans.ingest import file_store, load_once
from cohortlens.streaming import drain
from cohortlens.workspace import new_run_dir
from tests.conftest import duck_over, rows_of, same_multiset, sql_rows


def _slices(spark, tables_dir: str, n: int) -> list:
    """The feed in ``n`` parts, by when messages came in; those without a time come last."""
    rows = sorted(updates.read_updates(spark, tables_dir).collect(), key=lambda r: (r["received_at"] is None, r["received_at"] or datetime.min))
    size = -(-len(rows) // n)
    return [spark.createDataFrame(rows[low : low + size], COMPANY_UPDATES) for low in range(0, len(rows), size)]


def test_weekly_counts_after_restarts_and_with_shrinking_state(spark, sf0001):
    run = new_run_dir(spark, "test_weekly")
    feed, held = updates.Feed(spark, f"{run}/feed"), []
    for part in _slices(spark, sf0001, 6):
        feed.add(part.coalesce(2))
        # Each round is a restart from the checkpoint.
        queries = updates.WeeklyCounts(spark, run).start(feed, max_files_per_trigger=2)
        for query in queries:
            drain(query)
        held += [(p["stateOperators"][0]["numRowsTotal"], p["stateOperators"][0]["numRowsRemoved"]) for p in queries[0].recentProgress if p["stateOperators"]]
    weekly = updates.WeeklyCounts(spark, run)
    _, expected = sql_rows(duck_over(sf0001), updates.WEEKLY_STATUS_CHANGES_SQL)
    assert same_multiset(rows_of(weekly.counts()), expected)
    assert sum(removed for _, removed in held) > 0 and held[-1][0] < sum(r[2] for r in expected) / 4
    reported = updates.read_updates(spark, sf0001).where("status IS NOT NULL")
    late = reported.where("NOT coalesce(id IS NOT NULL AND received_at >= updated_at AND received_at <= updated_at + INTERVAL '30' DAY, false)")
    assert same_multiset(rows_of(weekly.set_aside()), rows_of(late)) and late.count() > 0


def test_streams_can_keep_running(spark, sf0001):
    run = new_run_dir(spark, "test_running")
    feed = updates.Feed(spark, f"{run}/feed")
    first, second = _slices(spark, sf0001, 2)
    weekly = updates.WeeklyCounts(spark, run)
    queries = weekly.start(feed, trigger={"processingTime": "0 seconds"})
    try:
        for part in (first, second):
            feed.add(part)
            for query in queries:
                query.processAllAvailable()
                assert query.isActive
    finally:
        for query in queries:
            query.stop()
    _, expected = sql_rows(duck_over(sf0001), updates.WEEKLY_STATUS_CHANGES_SQL)
    assert same_multiset(rows_of(weekly.counts()), expected)


def test_refresh_in_any_order_and_repeated(spark, sf0001):
    run = new_run_dir(spark, "test_refresh")
    store = file_store(spark, run)
    load_once(spark, sf0001, ["companies"], store)
    parts = _slices(spark, sf0001, 3)
    feed = updates.Feed(spark, f"{run}/feed")
    random.Random(1).shuffle(parts)
    for part in [*parts, parts[0]]:
        feed.add(part)
        refresh = updates.DirectoryRefresh(spark, store, run)
        query = drain(refresh.start(feed))
        # Only what was added since the last run is read.
        assert sum(p["numInputRows"] for p in query.recentProgress) == part.count()
    _, expected = sql_rows(duck_over(sf0001), updates.REFRESH_DIRECTORY_SQL)
    assert same_multiset(rows_of(refresh.companies()), expected)
    listed = refresh.companies().select("id")
    unmatched = updates.read_updates(spark, sf0001).where("id IS NOT NULL AND updated_at IS NOT NULL").join(listed, "id", "left_anti")
    assert same_multiset(rows_of(refresh.set_aside()), rows_of(unmatched.distinct().select(COMPANY_UPDATES.fieldNames())))


def _feed_table(spark, folder, rows: list) -> str:
    """Made-up updates (id, status, days after the start of 2020) as tables for a query."""
    start = datetime(2020, 1, 1)
    moved = [(i, status, None, start + timedelta(days=day), start + timedelta(days=day)) for i, status, day in rows]
    spark.createDataFrame(moved, COMPANY_UPDATES).write.parquet(f"{folder}/company_updates.parquet")
    spark.createDataFrame([(i, "Health -> Care") for i in {r[0] for r in rows}], "id bigint, industry string").write.parquet(f"{folder}/industries.parquet")
    return str(folder)


def test_survival_estimate_with_ties(spark, tmp_path):
    # Ids 1 and 2 are sold after one month, 3 closes then, 4 is sold after three months, 5 is still running after four.
    rows = [(i, "Active", 0) for i in range(1, 6)]
    rows += [(1, "Acquired", 30), (2, "Acquired", 59), (3, "Inactive", 31), (4, "Acquired", 90), (4, "Inactive", 90), (5, "Active", 120)]
    found = rows_of(updates.acquisition_timing(spark, _feed_table(spark, tmp_path, rows)).orderBy("months"))
    assert found == [("Health", 1, 5, 2, 0.4), ("Health", 3, 2, 1, 0.7)]


def test_status_periods(spark, tmp_path):
    rows = [(1, "Active", 5), (1, "Active", 0), (1, "Inactive", 9), (1, "Active", 9), (1, "Active", 20), (2, "Public", 3), (1, "Active", 0)]
    found = updates.company_status_history(spark, _feed_table(spark, tmp_path, rows))
    days = [F.datediff(c, F.lit("2020-01-01")) for c in ("valid_from", "valid_to")]
    assert sorted(rows_of(found.select("id", "status", *days)), key=repr) == [
        (1, "Active", 0, 9), (1, "Active", 20, None), (1, "Inactive", 9, 20), (2, "Public", 3, None)
    ]
