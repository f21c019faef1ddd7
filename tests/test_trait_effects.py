"""Effects of traits within batches against sums over plain rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from cohortlens.plans import outcomes
from cohortlens.plans.common import company_outcomes, prepared


def _adjusted(p_values: list) -> list:
    order = sorted(range(len(p_values)), key=lambda i: p_values[i])
    q, least = [0.0] * len(p_values), 1.0
    for place in range(len(order), 0, -1):
        least = min(least, p_values[order[place - 1]] * len(order) / place)
        q[order[place - 1]] = least
    return q


def test_adjustment_for_many_tests(spark):
    rng = random.Random(8)
    p_values = [rng.choice([rng.random(), rng.random() / 1000, 0.25, 1.0, 0.0]) for _ in range(500)]
    tests = spark.createDataFrame([*enumerate(p_values), (500, None)], "i int, p_value double")
    found = {r["i"]: r["q_value"] for r in outcomes.adjust_for_many_tests(tests).collect()}
    assert found.pop(500) is None
    assert [found[i] for i in range(500)] == pytest.approx(_adjusted(p_values))


def _effects(links: list, won: dict, batches: dict) -> dict:
    n, m = Counter(batches[i] for i in batches), Counter(batches[i] for i in batches if won[i])
    held = defaultdict(lambda: defaultdict(list))
    for i, trait, value in links:
        if i in batches:
            held[trait, value][batches[i]].append(won[i])
    out = {}
    for key, strata in held.items():
        more = less = surplus = variance = 0.0
        for batch, wins in strata.items():
            N, M, K, A = n[batch], m[batch], len(wins), sum(wins)
            more += A * (N - M - K + A) / N
            less += (K - A) * (M - A) / N
            surplus += A - K * M / N
            variance += K * M * (N - K) * (N - M) / (N * N * (N - 1)) if N > 1 else 0
        total = sum(len(w) for w in strata.values())
        if total >= 30:
            p = math.erfc(abs(surplus) / math.sqrt(variance) / math.sqrt(2)) if variance else None
            out[key] = (total, sum(sum(w) for w in strata.values()), more / less if less else None, p)
    return out


def test_effects_match_sums_over_rows(spark, sf001):
    companies = prepared(spark, sf001, "companies")
    batches = {}
    for r in companies.where("id IS NOT NULL AND batch <> ''").select("id", "batch").collect():
        batches[r["id"]] = min(batches.get(r["id"], r["batch"]), r["batch"])
    won = {r["id"]: r["acquired"] for r in company_outcomes(companies).collect()}
    links = [tuple(r) for r in outcomes.trait_links(spark, sf001).collect()]
    expected = _effects(links, won, {i: b.upper() for i, b in batches.items()})
    found = {(r["trait"], r["value"]): tuple(r)[2:] for r in outcomes.success_trait_effects(spark, sf001).collect()}
    assert set(found) == set(expected) and len(found) > 50
    for key, row in expected.items():
        assert found[key][:4] == pytest.approx(row)
    tested = [key for key in expected if expected[key][3] is not None]
    assert [found[key][4] for key in tested] == pytest.approx(_adjusted([expected[key][3] for key in tested]))
