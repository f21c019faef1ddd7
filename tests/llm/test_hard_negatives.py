"""Mined negatives against scores of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<bigint>, row int, score string"


def made_up_vectors(dimensions: int, scale: int) -> list:
    """Vectors around a few centres, with copies and odd rows."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(6, dimensions)) * scale
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, dimensions)) * scale / 3).astype(int)
    vectors[50:90] = vectors[7]
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    rows += [(400, None, [1] * dimensions, 1, ""), (401, 1, None, 1, ""), (410, 1, [None] * dimensions, 1, ""), (420, 2, [scale] * (dimensions - 1), 1, ""), (430, 2, [], 1, "")]
    random.Random(1).shuffle(rows)
    return rows


def all_scores(rows: list, dimensions: int) -> set:
    kept = [(i, label, np.array(v + [0] * (dimensions - len(v)), dtype=object)) for i, label, v, *_ in rows if label is not None and v is not None and None not in v]
    found = set()
    for anchor, label, vector in kept:
        if anchor % 10:
            continue
        scored = sorted((-int(sum(vector * v)), i, other == label) for i, other, v in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            negatives = [(i, -s) for s, i, same in scored if not same and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(negatives[:3])}
    return found


@pytest.mark.parametrize("dimensions, scale", [(1, 9), (7, 100), (64, 100), (5, 60_000_000)])
def test_same_negatives_as_from_all_pairs(spark, dimensions, scale):
    rows = made_up_vectors(dimensions, scale)
    mined = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) and set(found) == all_scores(rows, dimensions)


def test_segments_bound_inner_products():
    vectors = np.random.default_rng(3).normal(size=(200, 30)) * 50
    for segments in (1, 4, 16, 40):
        means, deviations = hard_negatives.summaries(vectors, segments)
        assert (np.abs(vectors @ vectors.T - means @ means.T) <= deviations @ deviations.T + 1e-9).all()


def test_odd_tables(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    # An anchor without a positive has no negatives. A repeated anchor is its own copy's positive.
    alone = [(10, 1, [5, 5], 1, ""), (11, 2, [4, 4], 1, "")]
    assert hard_negatives.mine_negatives(spark.createDataFrame(alone, SCHEMA), anchor).count() == 0
    twice = hard_negatives.mine_negatives(spark.createDataFrame([alone[0], *alone], SCHEMA), anchor).collect()
    assert [tuple(r) for r in twice] == [(10, 10, 1, 11, 50, 40)] * 2
    unnamed = [(10, 1, [5, 5], 1, ""), (None, 1, [6, 6], 1, ""), (None, 2, [4, 4], 1, "")]
    assert [tuple(r) for r in hard_negatives.mine_negatives(spark.createDataFrame(unnamed, SCHEMA), anchor).collect()] == [(10, None, 1, None, 60, 40)]
