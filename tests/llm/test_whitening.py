"""Whitened vectors against numpy over the plain list of distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from caseledger.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, copies string, weight string"


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_against_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32).tolist()
    data = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(200)] + [(7, vectors[7]), (None, vectors[3])]
    bad = [(2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (2005, [1.0, 2.0])]
    found, fit = whitening.whiten(spark.createDataFrame([(*d, "a", "b", "c") for d in data + bad], SCHEMA), 4, weigh_copies=weigh_copies)
    rows = [(r.vec_id, r.deviation, r.whitened) for r in found.collect()]

    x = np.floor(256 * np.array([v for _, v in data], dtype=float)).astype(np.int64)
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - fitted.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    made = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviations = ((n * x - sums) ** 2).sum(1)
    assert (fit.n, fit.sums) == (n, sums.tolist())
    assert np.allclose(fit.variances, values[::-1][:4]) and np.isclose(fit.trace, values.sum()) and fit.identity_error < 1e-9
    # Either sign of a component is right, but one for all rows.
    by_id = {i: w for i, _, w in rows}
    signs = np.sign(np.array(by_id[1]) * made[1])
    order = lambda r: (str(r[0]), r[1])
    expected = sorted(zip([i for i, _ in data], deviations.tolist(), (made * signs).tolist()), key=order)
    rows.sort(key=order)
    assert [r[:2] for r in rows] == [e[:2] for e in expected]
    assert np.allclose([r[2] for r in rows], [e[2] for e in expected])


def test_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None, None), (2, [1.0, 2.0], None, None, None)], SCHEMA)
    found, fit = whitening.whiten(same)
    assert [(r.vec_id, r.deviation, r.whitened) for r in found.orderBy("vec_id").collect()] == [(1, 0, [None, None]), (2, 0, [None, None])]
    assert fit.n == 1 and fit.identity_error == 0.0
    found, fit = whitening.whiten(spark.createDataFrame([(1, None, None, None, None)], SCHEMA))
    assert found.collect() == [] and fit is None


def test_very_large_entries(spark):
    rows = [(1, [3e38, 0.0], None, None, None), (2, [-3e38, 1.0], None, None, None), (3, [1.0, 1.0], None, None, None)]
    found, _ = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id: r.deviation is None for r in found.collect()} == {1: True, 2: True, 3: False}


def test_one_row_per_component(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist(), None, None, None) for i in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(50) for c in (1, 2, 3, 4)]
    shares = {r.component: r.explained for r in found}
    assert sorted(shares.values(), reverse=True) == [shares[c] for c in (1, 2, 3, 4)] and sum(shares.values()) < 1
    assert {r.n for r in found} == {50} and max(r.identity_error for r in found) < 1e-9
