"""Recommendation jobs against brute-force reference SQL, plus properties of
the seeded and request-driven jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import recommend as rec
from reviewlake.plans import recommend, recommend_sql
from tests.oracle import assert_same, duck

CASES = [
    (recommend.mf_score, recommend_sql.MF_SCORES),
    (recommend.evaluate_recommender, recommend_sql.EVALUATE_RECOMMENDER),
    (recommend.batch_recommendations, recommend_sql.BATCH_RECOMMENDATIONS),
    (recommend.recommend_ml, recommend_sql.RECOMMEND_ML),
    (recommend.unseen_candidates, recommend_sql.UNSEEN_CANDIDATES),
    (recommend.recommend_content, recommend_sql.RECOMMEND_CONTENT),
    (recommend.hybrid_recommendations, recommend_sql.HYBRID_RECOMMENDATIONS),
    (recommend.compare_methods, recommend_sql.COMPARE_METHODS),
    (recommend.merge_logged_ratings, recommend_sql.MERGED_RATINGS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_sampled_candidates_are_capped_unseen_and_repeatable(spark, sf01):
    unseen = recommend.unseen_candidates(spark, sf01)
    sample = recommend.sampled_candidates(spark, sf01, cap=20)
    per_user = unseen.groupBy("user_id").count()
    got = sample.groupBy("user_id").count().withColumnRenamed("count", "got")
    check = per_user.join(got, "user_id", "left").fillna(0)
    assert check.where(F.col("got") != F.least(F.col("count"), F.lit(20))).count() == 0
    assert sample.join(unseen, ["user_id", "item_id"], "left_anti").count() == 0
    again = recommend.sampled_candidates(spark, sf01, cap=20)
    assert sample.exceptAll(again).count() == 0


def test_fallback_distinct_items_for_unknown_users(spark, sf01):
    fb = recommend.recommend_fallback(spark, sf01)
    assert fb.groupBy("user_id").agg(F.countDistinct("item_id").alias("d"), F.count("*").alias("n")) \
        .where((F.col("d") != F.col("n")) | (F.col("n") != 10)).count() == 0
    lists = [r[0] for r in fb.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")).select("items").collect()]
    assert len(set(map(tuple, lists))) == len(lists)
    known = spark.read.parquet(f"{sf01}/user_factors.parquet").select("user_id")
    assert fb.join(known, "user_id", "left_semi").count() == 0
    assert fb.where((F.col("score") < 0) | (F.col("score") >= 1)).count() == 0


def test_served_requests(spark, sf01):
    served = recommend.serve_recommendation_requests(spark, sf01)
    reqs = spark.read.parquet(f"{sf01}/rec_requests.parquet")
    assert served.select("request_id").distinct().count() == reqs.count()
    bad = served.where(F.col("reason").isNotNull())
    assert bad.where(F.col("rank").isNotNull()).count() == 0
    n = F.coalesce(F.col("num_recommendations"), F.lit(10))
    sizes = served.where(F.col("rank").isNotNull()).groupBy("request_id").count() \
        .join(reqs.select("request_id", n.alias("n")), "request_id")
    assert sizes.where(F.col("count") > F.col("n")).count() == 0
    cold = served.where(F.col("cold_start") & F.col("rank").isNotNull())
    assert cold.where(F.col("score").isNotNull()).count() == 0
    ml = recommend.recommend_ml(spark, sf01, n=50)
    warm_ml = served.where((F.col("method") == "ml") & F.col("rank").isNotNull() & ~F.col("cold_start"))
    assert warm_ml.join(ml, ["user_id", "rank", "item_id"], "left_anti").count() == 0
    for method, lists in (("nlp", recommend.recommend_content), ("hybrid", recommend.hybrid_recommendations)):
        answers = served.where((F.col("method") == method) & (F.col("rank") <= 10) & ~F.col("cold_start"))
        assert answers.count() > 0
        assert answers.join(lists(spark, sf01), ["user_id", "rank", "item_id"], "left_anti").count() == 0


def test_coverage_counts_distinct_listed_items(spark, sf001):
    got = {r["method"]: r for r in recommend.recommendation_coverage(spark, sf001).collect()}
    assert set(got) == {"ml", "nlp", "hybrid"}
    catalog = recommend.context(spark, sf001).catalog
    listed = recommend.recommend_ml(spark, sf001).select("item_id").distinct().join(catalog, "item_id", "left_semi").count()
    assert got["ml"]["recommended_items"] == listed
    assert all(r["catalog_items"] == catalog.count() and 0 <= r["coverage"] <= 1 for r in got.values())


def test_merging_the_same_ratings_again_changes_nothing(spark, sf001, tmp_path):
    recommend.merge_logged_ratings(spark, sf001, out=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/ratings")
    again = recommend.merge_ratings(stored, recommend.logged_ratings(spark, sf001))
    assert sorted(map(str, again.collect())) == sorted(map(str, stored.select(again.columns).collect()))


def test_uptake_counts_later_events_on_listed_items(spark, sf01):
    got = {r["method"]: r for r in recommend.recommendation_uptake(spark, sf01).collect()}
    served = recommend.serve_recommendation_requests(spark, sf01).where("rank is not null and not cold_start").toPandas()
    asked = spark.read.parquet(f"{sf01}/rec_requests.parquet").select("request_id", "requested_at").toPandas()
    events = spark.read.parquet(f"{sf01}/interaction_log.parquet").select("user_id", "item_id", "ingested_at").toPandas()
    pairs = served.merge(asked, on="request_id")
    hits = pairs.merge(events, on=["user_id", "item_id"])
    best = hits[hits["ingested_at"] > hits["requested_at"]].groupby(["method", "request_id"])["rank"].min()
    requests = served.groupby("method")["request_id"].nunique()
    assert set(got) == set(requests.index)
    for method, n in requests.items():
        ranks = best[best.index.get_level_values("method") == method]
        assert (got[method]["requests"], got[method]["taken_up"]) == (n, len(ranks))
        assert got[method]["uptake_rate"] == pytest.approx(len(ranks) / n)
        assert got[method]["mean_rank"] == (pytest.approx(ranks.mean()) if len(ranks) else None)


def test_users_are_drawn_for_in_parts(spark, monkeypatch):
    users = spark.range(20).selectExpr("id as user_id", "array(id, id + 1) as exclude")
    whole = rec.draw_unseen(users, 50, 5, 42).collect()
    monkeypatch.setattr(rec, "DRAWN_USERS", 3)
    assert sorted(rec.draw_unseen(users, 50, 5, 42).collect()) == sorted(whole)
    assert len(whole) == 100
