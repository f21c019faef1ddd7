"""Approximate and Python-assisted queries, checked against exact answers computed here."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import mining, quality, sketches
from cohortlens.plans.common import prepared
from tests.conftest import duck_over, sql_rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _within(est, true, rel, small_abs=None):
    if small_abs is not None and true < 40:
        return abs(est - true) <= small_abs
    return abs(est - true) <= rel * true


def test_founders_per_school_within_bounds(spark, tables):
    got = {r.school: r.est_founders for r in sketches.approx_founders_per_school(spark, tables).collect()}
    _, exact = sql_rows(duck_over(tables), sketches.APPROX_FOUNDERS_PER_SCHOOL_SQL)
    assert set(got) == {s for s, _ in exact}
    assert all(_within(got[s], n, 0.05, 2) for s, n in exact)


def test_companies_per_tag_within_bounds(spark, tables):
    got = {r.tag: r.est_companies for r in sketches.approx_distinct_companies_per_tag(spark, tables).collect()}
    _, exact = sql_rows(duck_over(tables), sketches.APPROX_DISTINCT_COMPANIES_PER_TAG_SQL)
    assert set(got) == {t for t, _ in exact}
    assert all(_within(got[t], n, 0.05, 2) for t, n in exact)


def test_distinct_employers_within_bounds(spark, tables):
    got = sketches.approx_distinct_employers(spark, tables).first()
    _, [(employers, founders)] = sql_rows(duck_over(tables), sketches.APPROX_DISTINCT_EMPLOYERS_SQL)
    assert _within(got.est_employers, employers, 0.03)
    assert _within(got.est_founders, founders, 0.03)


def test_team_size_quantiles_rank_bound(spark, tables):
    rows = prepared(spark, tables, "companies").where(F.col("teamSize").isNotNull()).distinct()
    values = defaultdict(list)
    for r in rows.select("status", "teamSize").collect():
        values[r.status].append(r.teamSize)
    out = sketches.approx_team_size_quantiles(spark, tables).collect()
    assert {r.status for r in out} == set(values)
    for r in out:
        vals = sorted(values[r.status])
        n = len(vals)
        assert r.n_sized == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def _name_key(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold())


def test_name_collisions_match_python(spark, tables):
    rows = prepared(spark, tables, "companies").where("id IS NOT NULL AND name IS NOT NULL")
    ids, names = defaultdict(set), defaultdict(set)
    for r in rows.select("id", "name").collect():
        key = _name_key(r.name)
        if key:
            ids[key].add(r.id)
            names[key].add(r.name)
    expected = {k: (len(v), sorted(v), sorted(names[k])) for k, v in ids.items() if len(v) >= 2}
    got = {
        r.name_key: (r.n_ids, list(r.ids), list(r.names))
        for r in quality.company_name_collisions(spark, tables).collect()
    }
    assert got == expected


def test_name_key_ignores_case_padding_and_composition(spark):
    df = spark.createDataFrame([("Café",), ("CAFÉ",), ("café",)], "n string")
    from cohortlens.functions.unicode import name_key

    assert {r.k for r in df.select(name_key("n").alias("k")).collect()} == {"café"}


def _shingles(text: str) -> set[str]:
    words = [w for w in text.lower().split() if w]
    if len(words) < mining.MIN_WORDS:
        return set()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_against_all_pairs(spark, tables):
    rows = prepared(spark, tables, "companies").where("id IS NOT NULL AND longDescription IS NOT NULL")
    sets = defaultdict(set)
    for r in rows.select("id", "longDescription").collect():
        s = _shingles(r.longDescription)
        if s:
            sets[r.id] |= s
    ids = sorted(sets)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                exact[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.id_a, r.id_b): r.similarity for r in mining.near_duplicate_descriptions(spark, tables).collect()}
    assert all(exact.get(p, 0.0) >= 0.6 for p in got)
    assert all(abs(got[p] - exact[p]) < 1e-9 for p in got)
    high = [p for p, s in exact.items() if s >= 0.8]
    assert sum(p in got for p in high) >= 0.95 * len(high)
