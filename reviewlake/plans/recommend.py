"""Recommendation jobs over the stored factor model and the review feed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators import recommend as rec
from reviewlake.operators.cleaning import clean_ratings
from reviewlake.operators.ordering import global_row_number
from reviewlake.operators.profiling import product_ratings
from reviewlake.plans.similarity import content_neighbours
from reviewlake.session import materialize, output_dir
from reviewlake.sources import tables
from reviewlake.sources.files import read_csv, write_csv, write_parquet

METHODS = ("ml", "nlp", "hybrid")
MAX_REQUESTED = 50
LIST_DEPTH = 20
CATALOG_BLOCK = 4096  # items that are compared with a user's reviewed ones at once


def global_bias(spark: SparkSession, data_dir: str, model: str = "mf") -> float:
    """The model's global bias term from the model metadata table."""
    row = tables.model_meta(spark, data_dir).where(F.col("model_name") == model).select("global_bias").first()
    return float(row[0]) if row and row[0] is not None else 0.0


@dataclass
class ModelContext:
    """Inputs shared by the model-based jobs: clean reviews, factor tables, the
    catalog (items with clean reviews) and each user's seen catalog items."""
    clean: DataFrame
    users: DataFrame
    items: DataFrame
    catalog: DataFrame
    catalog_size: int
    g: float

    def users_to_score(self, extra_seen: DataFrame | None = None) -> DataFrame:
        seen = rec.reviewed_items(self.users, self.catalog, self.clean)
        if extra_seen is not None:
            seen = seen.unionByName(extra_seen.join(self.catalog.select("item_id"), on="item_id", how="left_semi")
                                    .select("user_id", "item_id")).distinct()
        return materialize(rec.users_with_exclusions(self.users, seen, self.catalog_size))


def context(spark: SparkSession, data_dir: str) -> ModelContext:
    clean = materialize(clean_ratings(tables.reviews(spark, data_dir))
                        .select("review_id", "reviewerID", "asin", "overall"))
    users = tables.user_factors(spark, data_dir)
    items = tables.item_factors(spark, data_dir)
    catalog = materialize(rec.catalog_items(items, clean))
    return ModelContext(clean, users, items, catalog, catalog.count(), global_bias(spark, data_dir))


def batch_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Every model user's k best-scoring items of the whole item table, reviewed
    items included; written as a table and returned as read back."""
    out = out or output_dir(spark, "batch_recommendations")
    users = tables.user_factors(spark, data_dir)
    items = tables.item_factors(spark, data_dir)
    recs = rec.mf_top_k(users, items, k, global_bias(spark, data_dir))
    write_parquet(recs, f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations").select("user_id", "rank", "item_id", "score")


def _ml_lists(ctx: ModelContext, k: int, users: DataFrame | None = None) -> DataFrame:
    scored_users = users if users is not None else ctx.users_to_score()
    return rec.mf_top_k(scored_users, ctx.catalog, k, ctx.g, exclude="exclude")


def recommend_ml(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every model user's n best unseen catalog items by model score."""
    return _ml_lists(context(spark, data_dir), n)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model user's unseen catalog items, or the whole catalog (flagged
    exhausted) when they reviewed it all. The catalog is dealt in blocks of bounded size."""
    ctx = context(spark, data_dir)
    count = -(-ctx.catalog_size // CATALOG_BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(count)).cast("int").alias("block")
    blocks = ctx.catalog.groupBy(block).agg(F.collect_list("item_id").alias("items"))
    users = ctx.users_to_score().select("user_id", "exhausted", "exclude", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    return (users.join(blocks, on="block").select("user_id", "exhausted", F.array_except("items", "exclude").alias("unseen"))
            .select("user_id", F.explode("unseen").alias("item_id"), "exhausted"))


def sampled_candidates(spark: SparkSession, data_dir: str, cap: int = 500, seed: int = 42) -> DataFrame:
    """At most ``cap`` unseen candidates per user, a seeded uniform draw without
    replacement of places in the catalog."""
    ctx = context(spark, data_dir)
    numbered = global_row_number(ctx.catalog.select("item_id"), ["item_id"], name="number")
    places = materialize(numbered.select("item_id", (F.col("number") - 1).alias("place")))
    seen = (rec.reviewed_items(ctx.users, ctx.catalog, ctx.clean).join(places, on="item_id")
            .select("user_id", F.col("place").alias("item_id")))
    users = rec.users_with_exclusions(ctx.users.select("user_id"), seen, ctx.catalog_size)
    return rec.draw_unseen(users, ctx.catalog_size, cap, seed).join(places, on="place").select("user_id", "item_id")


def _content_lists(spark: SparkSession, data_dir: str, ctx: ModelContext, k: int) -> DataFrame:
    seeds = rec.first_liked(ctx.users, ctx.clean)
    return rec.content_top_k(seeds, content_neighbours(spark, data_dir, LIST_DEPTH), ctx.items, k)


def recommend_content(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every user's n items most similar in review text to their first five
    liked products (reviewed items stay in)."""
    ctx = context(spark, data_dir)
    return _content_lists(spark, data_dir, ctx, n)


def _hybrid(spark: SparkSession, data_dir: str, ctx: ModelContext, k: int) -> DataFrame:
    ml = _ml_lists(ctx, LIST_DEPTH)
    content = _content_lists(spark, data_dir, ctx, LIST_DEPTH)
    return rec.hybrid_top_k(ml, content, k)


def enrich(recs: DataFrame, items: DataFrame, clean: DataFrame) -> DataFrame:
    """Add the item's mean rating and review count (0 when unknown), whole stars,
    and the score rounded to 4 places."""
    ratings = product_ratings(clean).select("asin", "avg_rating", "num_reviews")
    keyed = recs.join(items.select("item_id", "asin"), on="item_id", how="left").join(ratings, on="asin", how="left")
    avg = F.coalesce("avg_rating", F.lit(0.0))
    return keyed.select("user_id", "rank", "item_id", F.round("score", 4).alias("score"), avg.alias("avg_rating"),
                        F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"),
                        F.floor(avg).cast("int").alias("stars"))


def hybrid_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Every user's top k of the 0.7/0.3 blend of model and text lists, with
    rating details; written as a table and returned as read back."""
    out = out or output_dir(spark, "hybrid_recommendations")
    ctx = context(spark, data_dir)
    result = enrich(_hybrid(spark, data_dir, ctx, k), ctx.items, ctx.clean)
    write_parquet(result, f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations").select(
        "user_id", "rank", "item_id", "score", "avg_rating", "num_reviews", "stars")


def compare_methods(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per user and rank 1..n: the model, text and hybrid item side by side."""
    ctx = context(spark, data_dir)
    users = ctx.users_to_score()
    ml20 = materialize(_ml_lists(ctx, LIST_DEPTH, users))
    content20 = materialize(_content_lists(spark, data_dir, ctx, LIST_DEPTH))
    hybrid = rec.hybrid_top_k(ml20, content20, n)
    spine = ctx.users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))

    def side(df, name):
        return df.where(F.col("rank") <= n).select("user_id", "rank", F.col("item_id").alias(name))

    return (spine.join(side(ml20, "ml_item"), on=["user_id", "rank"], how="left")
            .join(side(content20, "content_item"), on=["user_id", "rank"], how="left")
            .join(side(hybrid, "hybrid_item"), on=["user_id", "rank"], how="left")
            .select("user_id", F.col("rank").cast("int"), "ml_item", "content_item", "hybrid_item"))


def recommendation_coverage(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per method, the share of the catalog that is in at least one user's top n: how much
    of the assortment each method ever shows."""
    ctx = context(spark, data_dir)
    ml, content = materialize(_ml_lists(ctx, LIST_DEPTH)), materialize(_content_lists(spark, data_dir, ctx, LIST_DEPTH))
    lists = {"ml": ml, "nlp": content, "hybrid": rec.hybrid_top_k(ml, content, n)}
    shown = None
    for method, rows in lists.items():
        own = rows.where(F.col("rank") <= n).select(F.lit(method).alias("method"), "item_id")
        shown = own if shown is None else shown.unionByName(own)
    counts = (shown.distinct().join(ctx.catalog.select("item_id"), on="item_id", how="left_semi")
              .groupBy("method").agg(F.count(F.lit(1)).alias("recommended_items")))
    methods = spark.createDataFrame([(m,) for m in lists], "method string")
    size = F.lit(ctx.catalog_size).cast("bigint")
    recommended = F.coalesce("recommended_items", F.lit(0)).cast("bigint")
    return methods.join(counts, on="method", how="left").select(
        "method", size.alias("catalog_items"), recommended.alias("recommended_items"),
        F.when(size > 0, recommended / size).otherwise(F.lit(0.0)).alias("coverage"))


def recommend_fallback(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Pseudo-random distinct items with pseudo-random scores for requested users
    the model does not know."""
    users = tables.user_factors(spark, data_dir).select("user_id")
    cold = tables.requests(spark, data_dir).select("user_id").distinct().join(users, on="user_id", how="left_anti")
    items = tables.item_factors(spark, data_dir).select("item_id")
    return rec.fallback_lists(cold, items, n, items.count(), seed)


def serve_recommendation_requests(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Answer every request: validate size (1..50, default 10) and method (exact
    'ml', 'nlp' or 'hybrid', default hybrid); known users get the first n rows of
    their list, unknown users a pseudo-random fallback with no score; a request
    without answer rows gets one row with null rank."""
    ctx = context(spark, data_dir)
    reqs = tables.requests(spark, data_dir)
    n = F.coalesce(F.col("num_recommendations"), F.lit(10))
    method = F.coalesce(F.col("method"), F.lit("hybrid"))
    reason = (F.when(~n.between(1, MAX_REQUESTED), F.lit("invalid_n"))
              .when(~method.isin(*METHODS), F.lit("invalid_method")))
    known = ctx.users.select("user_id", F.lit(True).alias("_known"))
    r = (reqs.select("request_id", "user_id", n.alias("n"), method.alias("method"), reason.alias("reason"))
         .join(known, on="user_id", how="left")
         .withColumn("cold_start", F.col("_known").isNull()).drop("_known"))
    wanted = r.where(F.col("reason").isNull()).select("user_id").distinct()
    # Only requested users are prepared and scored.
    asked = replace(ctx, users=materialize(ctx.users.join(wanted, on="user_id", how="left_semi")))
    ml = materialize(_ml_lists(asked, MAX_REQUESTED))
    content = materialize(_content_lists(spark, data_dir, asked, MAX_REQUESTED))
    hybrid = rec.hybrid_top_k(ml.where(F.col("rank") <= LIST_DEPTH), content.where(F.col("rank") <= LIST_DEPTH),
                              MAX_REQUESTED)
    lists = (ml.withColumn("method", F.lit("ml"))
             .unionByName(content.withColumn("method", F.lit("nlp")))
             .unionByName(hybrid.withColumn("method", F.lit("hybrid"))))
    cold_users = wanted.join(ctx.users.select("user_id"), on="user_id", how="left_anti")
    fallback = rec.fallback_lists(cold_users, ctx.items.select("item_id"), MAX_REQUESTED, ctx.items.count(), seed)
    warm_answers = (r.where(F.col("reason").isNull() & ~F.col("cold_start"))
                    .join(lists, on=["user_id", "method"])
                    .where(F.col("rank") <= F.col("n"))
                    .select("request_id", "rank", "item_id", "score"))
    cold_answers = (r.where(F.col("reason").isNull() & F.col("cold_start"))
                    .join(fallback.select("user_id", "rank", "item_id"), on="user_id")
                    .where(F.col("rank") <= F.col("n"))
                    .select("request_id", "rank", "item_id", F.lit(None).cast("double").alias("score")))
    answers = warm_answers.unionByName(cold_answers)
    return (r.join(answers, on="request_id", how="left")
            .select("request_id", "user_id", "method", "reason", "cold_start", F.col("rank").cast("int"),
                    "item_id", "score"))


def _mf_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_ratings(tables.reviews(spark, data_dir)).select("review_id", "reviewerID", "asin", "overall")
    users = tables.user_factors(spark, data_dir)
    items = tables.item_factors(spark, data_dir)
    pairs = (clean.join(users.select("reviewerID", "user_id"), on="reviewerID")
             .join(items.select("asin", "item_id"), on="asin"))
    scored = rec.mf_scores(pairs, users, items, global_bias(spark, data_dir))
    return scored.select("review_id", "user_id", "item_id", "score",
                         (F.col("score") > 0.5).cast("int").alias("predicted"), "overall")


def mf_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of every clean review whose reviewer and product the model
    knows; predicted positive when the score exceeds 0.5."""
    return _mf_scored(spark, data_dir).drop("overall")


def evaluate_recommender(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The twelve headline metrics of the stored model over every scorable clean
    review, written as a one-row headed CSV file and returned as read back."""
    out = out or output_dir(spark, "evaluate_recommender")
    scored = _mf_scored(spark, data_dir).select("review_id", F.lit("mf").alias("_m"),
                                              (F.col("overall") >= 4).cast("int").alias("label"), "score")
    metrics = ev.headline_metrics(scored, ["_m"])
    counts = scored.groupBy("_m").agg(F.count(F.lit(1)).alias("n"))
    row = counts.join(metrics, on="_m").select("n", *ev.HEADLINE_METRICS)
    write_csv(row, f"{out}/metrics")
    return read_csv(spark, f"{out}/metrics", row.schema)


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method, how many answered requests of known users were taken up: the user later
    interacted with a product of the list. ``mean_rank`` is the mean best rank of those."""
    served = materialize(serve_recommendation_requests(spark, data_dir).where("rank is not null and not cold_start")
                         .select("request_id", "user_id", "method", "rank", "item_id"))
    asked = tables.requests(spark, data_dir).select("request_id", "requested_at")
    # Any event after the request counts, so the last one of each pair decides.
    last = (tables.interactions(spark, data_dir).groupBy("user_id", "item_id")
            .agg(F.max("ingested_at").alias("last_event")))
    taken = (served.join(asked, on="request_id").join(last, on=["user_id", "item_id"])
             .where(F.col("last_event") > F.col("requested_at"))
             .groupBy("request_id").agg(F.min("rank").alias("best_rank")))
    requests = F.count(F.lit(1))
    return (served.select("request_id", "method").distinct().join(taken, on="request_id", how="left")
            .groupBy("method").agg(requests.alias("requests"), F.count("best_rank").alias("taken_up"),
                                   (F.count("best_rank") / requests).alias("uptake_rate"), F.avg("best_rank").alias("mean_rank")))


def merge_ratings(history: DataFrame, ratings: DataFrame) -> DataFrame:
    """The history with the ratings that it lacks; merging the same ones again changes nothing."""
    return history.unionByName(ratings).dropDuplicates(["source", "rating_id"])


def logged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rate events of the interaction feed as ratings, linked to reviewer and product keys."""
    log = tables.interactions(spark, data_dir).where((F.col("interaction_type") == "rate") & F.col("rating").between(1, 5))
    return (log.join(tables.user_factors(spark, data_dir).select("user_id", "reviewerID"), on="user_id", how="left")
            .join(tables.item_factors(spark, data_dir).select("item_id", "asin"), on="item_id", how="left")
            .select(F.lit("interaction").alias("source"), F.col("event_id").alias("rating_id"), "user_id", "reviewerID",
                    "item_id", "asin", "rating", F.col("ingested_at").alias("rated_at")))


def merge_logged_ratings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge ratings of the interaction feed into the review history, store the merged
    ratings, and return each user's latest rating of every product for the next training."""
    out = out or output_dir(spark, "merge_logged_ratings")
    clean = clean_ratings(tables.reviews(spark, data_dir)).where("reviewerID is not null and asin is not null")
    history = (clean.join(tables.user_factors(spark, data_dir).select("user_id", "reviewerID"), on="reviewerID", how="left")
               .join(tables.item_factors(spark, data_dir).select("item_id", "asin"), on="asin", how="left")
               .select(F.lit("review").alias("source"), F.col("review_id").alias("rating_id"), "user_id", "reviewerID",
                       "item_id", "asin", F.col("overall").alias("rating"), F.lit(None).cast("timestamp").alias("rated_at")))
    write_parquet(merge_ratings(history, logged_ratings(spark, data_dir)), f"{out}/ratings")
    return rec.latest_ratings(spark.read.parquet(f"{out}/ratings"))
