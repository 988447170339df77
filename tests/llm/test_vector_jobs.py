"""Whitening and hard negatives against plain numpy on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell.llm import hard_negatives, whitening
from pricewell.session import ship_package

ODD = [None, [], [float("nan")] * 6, [float("inf")] * 6, [None] * 6]


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def _table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], k, 1.5) for i, (v, k) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, n double")


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_whitening(spark, size):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3) * size
    vectors = [*vectors, *vectors[:30], *ODD, [1.0, 2.0]]
    got = whitening.whitened_vectors(_table(spark, vectors)).collect()
    x = np.floor(256 * np.array(vectors[:230]))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    whole = [[int(v) for v in row] for row in fit]
    sums = [sum(c) for c in zip(*whole)]
    assert len(got) == 230 * 4 and {r.n for r in got} == {200} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        e, axis = values[-r.component], axes[:, -r.component]
        want = (x[r.vec_id] - fit.mean(axis=0)) @ axis / np.sqrt(e)
        assert abs(abs(r.whitened) - abs(want)) < 1e-6 and abs(r.explained - e / values.sum()) < 1e-9
        far = sum((200 * int(v) - s) ** 2 for v, s in zip(x[r.vec_id], sums))
        assert r.deviation == (far if far < 2**63 else None)


def test_whitening_without_variance(spark):
    got = whitening.whitened_vectors(_table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(got) == 6 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in got)
    assert whitening.whitened_vectors(_table(spark, ODD)).count() == 0
    assert whitening.whitened_vectors(_table(spark, [])).count() == 0


def test_score_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    for dims in (5, 64, 100):
        x, anchors = rng.integers(-99, 99, (300, dims)), rng.integers(-99, 99, (20, dims))
        least, most = hard_negatives.score_bounds(*hard_negatives.encode(x), anchors.astype(float))
        score = x @ anchors.T
        assert (least <= score).all() and (score <= most).all()
        assert np.mean(most - least) < 0.6 * np.ptp(score)


def _by_hand(vectors, labels, every):
    x = np.floor(256 * np.array(vectors)).astype(int)
    out = set()
    for a in range(0, len(x), every):
        score = [int(s) for s in x @ x[a]]
        order = sorted(range(len(x)), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:10])}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[200:220] = vectors[:20]
    labels = [int(v) for v in rng.integers(0, 3, 400)]
    rows = _table(spark, [*vectors, *ODD], [*labels, *[0] * len(ODD)])
    rows = rows.unionByName(rows.limit(50)).unionByName(_table(spark, [vectors[0]]).select(F.lit(900).alias("vec_id"), "embedding", F.lit(None).cast("int").alias("label"), "n"))
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in got.collect()} == _by_hand(vectors, labels, 20)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(_table(spark, []), F.col("vec_id") % 2 == 0).count() == 0
    assert hard_negatives.hard_negatives(_table(spark, [[1.0]] * 3), F.col("vec_id") % 2 == 0).count() == 0
