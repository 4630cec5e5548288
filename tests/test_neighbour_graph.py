"""The neighbour graph against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd

from reviewlake.operators.neighbour_graph import nearest_graph


def made_up(size: int, topics: int, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors over 100 terms, mixed from a few of many topics as product texts are."""
    words = rng.dirichlet(np.full(100, 0.1), topics)
    share = rng.gamma(0.5, size=(size, 3))
    rows = (words[rng.integers(0, topics, (size, 3))] * share[:, :, None]).sum(1) + rng.random((size, 100)) * 0.01 * share.sum(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def lists(spark, vectors: np.ndarray, k: int, **settings) -> tuple[np.ndarray, np.ndarray]:
    table = spark.createDataFrame(pd.DataFrame({"asin": np.arange(len(vectors)).astype(str), "vector": list(vectors)}))
    found = nearest_graph(table, k, **settings).toPandas().astype({"asin": int, "neighbor_asin": int}).sort_values(["asin", "rank"])
    assert found.groupby("asin").size().tolist() == [min(k, len(vectors) - 1)] * len(vectors)
    assert not found.duplicated(["asin", "neighbor_asin"]).any() and (found["asin"] != found["neighbor_asin"]).all()
    return found["neighbor_asin"].to_numpy().reshape(len(vectors), -1), found["similarity"].to_numpy().reshape(len(vectors), -1)


def test_most_neighbours_from_few_pairs(spark):
    size, compared = 50_000, spark.sparkContext.accumulator(0)
    vectors = made_up(size, 400, np.random.default_rng(1))
    others, similar = lists(spark, vectors, 10, compared=compared)
    assert compared.value < size * (size - 1) / 2 / 10
    asked = np.arange(0, size, 100)
    every = vectors[asked] @ vectors.T
    every[np.arange(len(asked)), asked] = -1
    tenth = np.sort(every, axis=1)[:, -10]
    assert np.abs(np.take_along_axis(every, others[asked], 1) - similar[asked]).max() < 1e-12
    assert (similar[asked] >= tenth[:, None] - 1e-12).mean() >= 0.9


def test_equal_and_zero_vectors(spark):
    vectors = np.vstack([np.zeros((700, 5)), np.tile([0.6, 0.8, 0, 0, 0], (700, 1)), np.eye(5)])
    others, similar = lists(spark, vectors, 3, leaf=100, trees=2)
    assert (similar[700:1400] > 1 - 1e-12).all() and (similar[:700] == 0).all()


def test_one_leaf_is_exact(spark):
    vectors = made_up(300, 10, np.random.default_rng(2))
    every = vectors @ vectors.T - 2 * np.eye(300)
    assert np.abs(lists(spark, vectors, 10)[1] - -np.sort(-every, axis=1)[:, :10]).max() < 1e-12
