"""The command line runs a query and writes its result as Parquet."""

from __future__ import annotations

import inspect

import pytest

from cohortlens.cli import QUERIES, main
from cohortlens.plans import outcomes
from tests.conftest import rows_of, same_multiset


def test_every_listed_query_needs_only_a_session_and_a_folder():
    for query in QUERIES.values():
        inspect.signature(query).bind("session", "folder")


def test_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "batch_cohorts")
    main(["batch_cohorts", sf0001, out])
    assert same_multiset(rows_of(spark.read.parquet(out)), rows_of(outcomes.batch_cohorts(spark, sf0001)))


def test_options_that_do_not_apply_are_errors(sf0001, tmp_path):
    with pytest.raises(SystemExit):
        main(["batch_cohorts", sf0001, str(tmp_path / "out"), "--csv"])
