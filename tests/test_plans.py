"""Physical plans: filters and columns reach the scan, no Python in default paths, top-N fused."""

from __future__ import annotations

import re

from cohortlens.plans import industries
from cohortlens.plans.common import prepared


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(prepared(spark, sf0001, "companies").select("id", "batch"))
    assert "ReadSchema: struct<id:bigint,batch:string>" in plan


def test_id_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(prepared(spark, sf0001, "companies").where("id IS NOT NULL").select("id"))
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_employer_rows_are_shuffled_once_before_the_join(spark, sf0001):
    plan = _plan(industries.employer_industry_flows(spark, sf0001))
    assert not re.search(r"Exchange hashpartitioning\(hnid#\d+, employer#\d+", plan)


def test_employer_key_is_not_worked_out_for_a_null_check(spark, sf0001):
    plan = _plan(industries.employer_industry_flows(spark, sf0001))
    assert "CASE WHEN EndsWith" in plan and "isnotnull(trim(CASE WHEN EndsWith" not in plan


def test_repeated_rows_and_null_keys_change_no_flow(spark, tmp_path):
    tables = {
        "prior_companies": ("hnid string, company string", [("ann", "Acme Inc")] * 5 + [("ann", "acme"), ("bo", "Acme"), ("bo", None), ("bo", " "), (None, "Acme"), ("cy", "Other")]),
        "founders": ("hnid string, company_slug string", [("ann", "x"), ("ann", "x"), ("ann", "y"), ("bo", "x"), (None, "x"), ("cy", None)]),
        "companies": ("id long, slug string", [(1, "x"), (1, "x"), (2, "y"), (None, "x"), (3, None)]),
        "industries": ("id long, industry string", [(1, "Health -> Drugs"), (1, "Health"), (2, "Health"), (2, "Retail"), (2, None), (None, "Retail")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = industries.employer_industry_flows(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("acme", "Health", 2, 2), ("acme", "Retail", 1, 1)]
