"""Whitening against a full eigenvalue decomposition, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from fullyear.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def test_components_equal_the_full_decomposition(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(500, 30)) * np.linspace(3, 0.5, 30) + 100
    rows = [(i, [float(v) for v in row], 0, None) for i, row in enumerate(values.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], 0, None) for i in range(200)] + [(None, rows[1][1], 0, None)]
    good = rows[:]
    bad = [None, [], [None] * 30, [float("nan")] * 30, [1.0] * 29 + [float("inf")], [1.0] * 7]
    rows += [(2000 + i, vector, 0, None) for i, vector in enumerate(bad)]
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA).repartition(4), components=6).collect()
    assert len(found) == 6 * len(good)
    x = {r[0]: np.floor(64 * np.array(r[1])).astype(np.int64) for r in good}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    signs: dict[int, float] = {}
    for r in found:
        want = (x[r.vec_id] - total / n) @ axes[:, r.component - 1] / np.sqrt(variances[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-10)
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - total) ** 2).sum() and r.identity_error < 1e-9


@pytest.mark.parametrize("top", [1.0, 1e3, 1e8])
def test_iteration_certifies_hard_spectra(top):
    rng = np.random.default_rng(1)
    values = np.concatenate([[top], np.linspace(1.0, 0.9, 119)])
    axes = np.linalg.qr(rng.normal(size=(120, 120)))[0]
    matrix = axes * values @ axes.T
    found, vectors, images = whitening.leading_components(lambda block: matrix @ block, 120, 5)
    assert np.allclose(found, values[:5], rtol=1e-9, atol=1e-14 * top)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-9 * top


def test_few_or_equal_vectors(spark):
    assert whitening.whiten(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark, spark.createDataFrame([(1, None, 0, None)], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 0, None) for i in range(3)], SCHEMA)
    found = whitening.whiten(spark, same).collect()
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in found} == {(1, 0, None, 0.0)} and len(found) == 9
    two = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0, None), (2, [1e30, 0.0, 3.0], 0, None)], SCHEMA)
    first = [r for r in whitening.whiten(spark, two).collect() if r.component == 1]
    assert sorted(abs(r.whitened) for r in first) == pytest.approx([1.0, 1.0]) and {r.deviation for r in first} == {None}
