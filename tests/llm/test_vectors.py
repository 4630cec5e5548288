"""Vector groups and nearest neighbours against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import vector_groups as vg
from reviewlake.llm.neighbours import nearest_neighbours
from reviewlake.llm.vector_groups import vector_groups

ODD = [None, [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [], [1.0, 2.0]]


def rows():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 8))
    near = base[rng.integers(0, 60, 400)] + rng.normal(size=(400, 8)) * 0.15
    all_rows = np.vstack([base, near, base[:30], np.repeat(base[:1], 40, 0), base[5:10] * 3]).astype(np.float32)
    rng.shuffle(all_rows)
    return [*enumerate(all_rows.tolist()), *[(5000 + 50 * i, v) for i, v in enumerate(ODD)]]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(i, v, 3, 1) for i, v in rows()], "vec_id long, embedding array<float>, node int, copies int")


def cosines():
    good = np.array([v for _, v in rows()[:-len(ODD)]])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    out = unit @ unit.T
    np.fill_diagonal(out, -2)
    return out


def test_groups(vectors):
    got = {r.vec_id: r for r in vector_groups(vectors).collect()}
    near = cosines() >= 0.9
    assert sum(r.n_links for r in got.values()) >= 0.98 * near.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(near.sum(1).tolist()))
    label = np.arange(len(near))
    while (new := np.minimum(label, np.where(near, label, len(near)).min(1))).tolist() != label.tolist():
        label = new
    assert np.mean([got[i].component_id == c for i, c in enumerate(label.tolist())]) > 0.97
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[5000 + 50 * i].n_links == 0 and got[5000 + 50 * i].kept for i in range(len(ODD)))
    assert vector_groups(vectors.limit(0)).count() == 0


def test_nearest(vectors):
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 7 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    score = cosines()
    assert set(found) == set(range(0, len(score), 7))
    for query, ranks in found.items():
        best = np.sort(score[query])[::-1][:5]
        assert [ranks[i][1] for i in range(1, 6)] == pytest.approx(best, abs=1e-12)
        assert all(score[query, ranks[i][0]] == pytest.approx(ranks[i][1], abs=1e-12) for i in range(1, 6))
        assert all(ranks[i][0] < ranks[i + 1][0] for i in range(1, 5) if ranks[i][1] == ranks[i + 1][1])
    relaxed = nearest_neighbours(vectors, F.col("vec_id") % 7 == 0, relax=0.8).select("query_id", "vec_id").collect()
    assert sum(found[r.query_id][i][0] == r.vec_id for r in relaxed for i in range(1, 6)) > 0.9 * len(relaxed)
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_ties_go_to_smaller_ids(spark):
    """Made-up vectors of signs have many ties; one direction at many lengths ties throughout."""
    signs = np.random.default_rng(6).choice([-1.0, 1.0], (3000, 12))
    signs[2000:2200] = np.arange(1, 201)[:, None] * signs[2000]
    shorter = [[1.0, 2.0], [2.0, 1.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*signs.tolist(), *shorter])], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    length = np.sqrt((signs * signs).sum(1))
    for query in range(0, 3000, 50):
        score = (signs * signs[query]).sum(1) / (length * length[query])
        score[query] = -2
        assert found[query] == np.lexsort((np.arange(3000), -score))[:5].tolist()
    assert found[3000] == [3002, 3001]


def test_work_grows_with_the_table():
    """Made-up clusters: ten times the vectors, but each is compared with at most three times as many."""
    met = {}
    for size in (10_000, 100_000):
        rng = np.random.default_rng(size)
        rows = rng.normal(size=(size // 20, 64)).repeat(20, 0) + rng.normal(size=(size, 64)) * 0.3
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        grid = vg.fit_grid(rows[rng.permutation(size)[:20_000]], 0.9, round(4 * size**0.5))
        home = np.bincount(vg.home_cells(grid, rows), minlength=len(grid.books[0]) * len(grid.books[1]))
        met[size] = np.mean([home[cells].sum() for cells in vg.visited_cells(grid, rows[::size // 500])])
    assert met[100_000] < 3 * met[10_000]


def test_links_within_each_length(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.1]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.1]), (5, [1.0]), (6, [2.0]), (7, [-1.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(table).collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), 7: (0, 7)}
