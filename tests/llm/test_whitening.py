"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reviewlake.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("values", [
    [9.0, 7, 5, 3, 1], [5.0, 5, 5], [1.0, 0, -1], [2.0, 2, 1, 1, 0, 0], [1e6, 1, 1e-6, 0], [4.0], [1 + 1e-9, 1, 0.5], [3.0, 0, 0, 0, 0, 0]])
def test_leading_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    for count in range(1, len(values) + 1):
        found, vectors = leading_eigenvectors(a, count)
        assert found == pytest.approx(sorted(values, reverse=True)[:count], abs=1e-13 * max(values) * len(values))
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
        assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * max(values) * len(values)


def made_up(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(400, 6)) * [1, 0.8, 0.6, 0.4, 0.2, 0.1]).astype(np.float32)
    good = np.vstack([good, np.repeat(good[:1], 300, 0), np.zeros((1, 6), np.float32)])
    rows = [(i, v, "x") for i, v in enumerate(good.tolist())]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [1.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)] + [(None, rows[1][1], "x")], "vec_id long, embedding array<float>, x string")
    return good, table


def test_whitened_rows(spark):
    good, table = made_up(spark)
    x = np.floor(good.astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whiten(table).collect()
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == 4 * (len(good) + 1)
    for component in range(1, 5):
        plain = (x - fit.mean(0)) @ vectors[:, -component] / np.sqrt(values[-component])
        found = np.array([got[i, component].whitened for i in range(len(good))])
        assert np.abs(found * np.sign(found @ plain) - plain).max() < 1e-10
        assert got[0, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-12)
    whole, total = x.astype(int), fit.astype(int).sum(0)
    for i in range(0, len(good), 50):
        assert got[i, 1].deviation == sum((len(fit) * int(c) - int(s))**2 for c, s in zip(whole[i], total, strict=True))
    assert {r.n for r in rows} == {len(fit)}
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-10


def test_few_or_equal_or_huge_vectors(spark):
    def run(*vectors):
        return whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()

    assert run() == [] and run([1.0, 2.0], [1.0, 2.0]) == []
    two = run([0.0, 1.0], [1.0, 1.0])
    assert [abs(r.whitened) for r in two] == pytest.approx([1, 1]) and {r.component for r in two} == {1}
    huge = run([1e12, 1.0], [-1e12, 1.0], [0.0, 2.0])
    assert any(r.deviation is None for r in huge)
    assert len(huge) == 3  # the variance of the second component is lost in rounding
