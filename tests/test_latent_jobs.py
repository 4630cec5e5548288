"""Latent neighbours against NumPy's singular value decomposition of the whole term table."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake.operators.latent import latent_vectors


def _cosines(table: np.ndarray, rank: int) -> np.ndarray:
    """Cosines of all rows of the nearest table of that rank; 0 for rows of zeros."""
    left, strength, right = np.linalg.svd(table, full_matrices=False)
    near = (left[:, :rank] * strength[:rank]) @ right[:rank]
    length = np.linalg.norm(near, axis=1, keepdims=True)
    unit = np.where(length > 1e-9, near / np.maximum(length, 1e-9), 0)
    return unit @ unit.T


def test_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    table = rng.random((60, 8)) @ rng.random((8, 30)) + 0.1 * rng.random((60, 30))
    table[5] = 0
    rows = spark.createDataFrame([(str(i), row.tolist()) for i, row in enumerate(table)], "asin string, vector array<double>").repartition(5)
    found = {int(r["asin"]): r["vector"] for r in latent_vectors(rows, "asin", 30, 6).collect()}
    unit = np.array([found[i] for i in range(60)])
    assert unit.shape == (60, 6)
    assert np.allclose(unit @ unit.T, _cosines(table, 6), atol=1e-8)


def test_relates_products_without_a_common_term(spark):
    # 'a' and 'b' share no term, but each shares one with the products between them.
    rows = [("a", [1.0, 0.0, 0.0]), ("b", [0.0, 1.0, 0.0]), ("ab", [0.7, 0.7, 0.0]), ("ba", [0.7, 0.7, 0.0]),
            ("c", [0.0, 0.0, 1.0]), ("d", [0.0, 0.0, 1.0])]
    found = {r["asin"]: np.array(r["vector"]) for r in latent_vectors(
        spark.createDataFrame(rows, "asin string, vector array<double>"), "asin", 3, 2).collect()}
    assert found["a"] @ found["b"] > 0.9 and abs(found["a"] @ found["c"]) < 1e-9
