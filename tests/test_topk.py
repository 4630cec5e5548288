"""The blocked top-k operator against a brute-force ranking, with many blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reviewlake.operators import topk
from reviewlake.operators.topk import TopKSpec, dense_topk


def _brute(q, c, k, exclude, places):
    out = {}
    for i, qv in enumerate(q):
        scores = np.round(c @ qv, places)
        cands = [(-scores[j], j) for j in range(len(c)) if j not in exclude.get(i, set())]
        out[i] = [(j, -s) for s, j in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("block_rows,query_blocks", [(5, 3), (1000, 2)])
def test_blocked_topk_matches_brute_force(spark, block_rows, query_blocks):
    # Small random vectors made up for the test; scores rounded to 1 place so
    # ties are common and the key tie-break is exercised.
    rng = np.random.default_rng(5)
    q = rng.normal(size=(23, 4))
    c = rng.normal(size=(37, 4))
    exclude = {i: set(rng.choice(37, size=3, replace=False).tolist()) for i in range(0, 23, 2)}
    queries = spark.createDataFrame(
        [(i, q[i].tolist(), sorted(exclude.get(i, set()))) for i in range(23)],
        "qid long, qv array<double>, ex array<long>")
    cands = spark.createDataFrame([(j, c[j].tolist()) for j in range(37)], "cid long, cv array<double>")
    got = dense_topk(queries, cands, TopKSpec(k=6, round_places=1), query_key="qid", query_vec="qv",
                     cand_key="cid", cand_vec="cv", exclude="ex", block_rows=block_rows,
                     query_blocks=query_blocks).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["rank"], r["cid"], r["score"]))
    want = _brute(q, c, 6, exclude, 1)
    assert set(by_q) == set(want)
    for i, rows in by_q.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [(cid, pytest.approx(score)) for _, cid, score in rows] == want[i]


@pytest.mark.parametrize("transform", ["identity", "sigmoid"])
def test_blocks_out_of_reach_are_skipped(spark, monkeypatch, transform):
    """Most products have short vectors, which only users without longer candidates need."""
    rng = np.random.default_rng(7)
    q, c = rng.normal(size=(40, 6)), rng.normal(size=(600, 6)) * np.where(np.arange(600) < 40, 2.0, 0.1)[:, None]
    q_bias, c_bias = rng.normal(size=40), rng.normal(size=600) * 0.05
    exclude = [list(range(40)) if i % 10 == 0 else [] for i in range(40)]
    queries = spark.createDataFrame([(i, q[i].tolist(), float(q_bias[i]), exclude[i]) for i in range(40)], "qid long, qv array<double>, qb double, ex array<long>")
    cands = spark.createDataFrame([(j, c[j].tolist(), float(c_bias[j])) for j in range(600)], "cid long, cv array<double>, cb double")
    searched = []
    original = topk.blocks_to_search
    monkeypatch.setattr(topk, "blocks_to_search", lambda *args: searched.append(original(*args)) or searched[-1])
    rows = dense_topk(queries, cands, TopKSpec(k=5, transform=transform, offset=0.3), query_key="qid", query_vec="qv", query_bias="qb", cand_key="cid",
                      cand_vec="cv", cand_bias="cb", exclude="ex", block_rows=50, query_blocks=2).collect()
    score = q @ c.T + q_bias[:, None] + c_bias + 0.3
    score = 1 / (1 + np.exp(-score)) if transform == "sigmoid" else score
    for i in range(40):
        score[i, exclude[i]] = -np.inf
        got = sorted((r["rank"], r["cid"], r["score"]) for r in rows if r["qid"] == i)
        best = np.lexsort((np.arange(600), -score[i]))[:5]
        assert [cid for _, cid, _ in got] == best.tolist()
        assert [s for _, _, s in got] == pytest.approx(score[i, best])
    visits = searched[0].groupBy("_qkey").count().collect()
    assert {r["_qkey"] for r in visits if r["count"] == 11} == {0, 10, 20, 30}
    assert sum(r["count"] for r in visits) < 40 * 11 / 2


def test_all_pairs_come_in_parts(monkeypatch):
    """However many pairs a tile has, only those of a few queries are held at once."""
    rng = np.random.default_rng(3)
    vectors = np.abs(rng.normal(size=(100, 4)))
    keys = [f"p{i:03}" for i in range(100)]
    monkeypatch.setattr(topk, "PAIR_CHUNK", 8)
    find = topk._tile_fn(TopKSpec(k=None, min_score=0.0, exclude_self=True, upper_only=True), 4, False, False, False,
                         ["_qkey", "_rank", "_ckey", "_score"])
    sides = [pd.DataFrame({"_key": keys, "_vec": list(vectors), "_asks": asks}) for asks in (True, False)]
    parts = list(find(iter(sides)))
    assert len(parts) == 13 and max(map(len, parts)) <= 8 * 100
    found = {(a, b): score for part in parts for a, _, b, score in part.itertuples(index=False, name=None)}
    assert found == {(keys[i], keys[j]): pytest.approx(vectors[i] @ vectors[j]) for i in range(100) for j in range(i + 1, 100)}


@pytest.mark.parametrize("transform", ["identity", "sigmoid"])
@pytest.mark.parametrize("places", [None, 2])
@pytest.mark.parametrize("spread", [0.3, 40.0])
def test_ties_at_the_last_place_go_to_smaller_keys(transform, places, spread):
    """Rounded scores and those close to 1 tie often, also where the exact sums differ."""
    rng = np.random.default_rng(11)
    q, c = rng.normal(size=(30, 3)) * spread, rng.normal(size=(900, 3))
    find = topk._tile_fn(TopKSpec(k=7, transform=transform, round_places=places), 3, False, False, False, ["_qkey", "_rank", "_ckey", "_score"])
    rows = find(pd.DataFrame({"_qkey": range(30), "_qvec": list(q)}), pd.DataFrame({"_ckey": range(900), "_cvec": list(c)}))
    with np.errstate(over="ignore"):
        score = q @ c.T if transform == "identity" else 1 / (1 + np.exp(-(q @ c.T)))
    score = score if places is None else np.round(score, places)
    for i in range(30):
        assert rows["_ckey"][rows["_qkey"] == i].tolist() == np.lexsort((np.arange(900), -score[i]))[:7].tolist()


def test_later_blocks_return_only_what_may_still_count(monkeypatch):
    """Also where candidates are scored in many parts and some are barred."""
    rng = np.random.default_rng(13)
    q, c, bias = rng.normal(size=(30, 5)), rng.normal(size=(900, 5)), rng.normal(size=900)
    score = np.round(q @ c.T + bias, 2)
    barred = [np.argsort(-s)[:3] for s in score]
    kth = np.sort(score, axis=1)[:, -6]
    monkeypatch.setattr(topk, "CANDIDATE_PART", 40)
    find = topk._tile_fn(TopKSpec(k=7, round_places=2), 5, False, True, True, ["_qkey", "_rank", "_ckey", "_score"])
    rows = find(pd.DataFrame({"_qkey": range(30), "_qvec": list(q), "_exclude": barred, "_kth": kth}),
                pd.DataFrame({"_ckey": range(900), "_cvec": list(c), "_cbias": bias}))
    for i in range(30):
        counts = [j for j in np.lexsort((np.arange(900), -score[i])) if score[i, j] >= kth[i] and j not in barred[i]]
        found = rows[(rows["_qkey"] == i) & (rows["_score"] >= kth[i])]
        assert found["_ckey"].tolist() == counts[:7]
    assert len(rows) < 30 * 7 * 0.7
