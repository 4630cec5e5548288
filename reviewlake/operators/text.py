"""Cleaned text and keyword extraction.

Per-review work (cleaning, counting a review's own tokens, picking its top
keywords) runs inside the row with Spark's higher-order array functions, so it
needs no shuffle; only cross-review keyword totals are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import KEYWORD_STOP_WORDS, clean_text, space_tokens


def with_clean_text(df: DataFrame, text: str = "reviewText", out: str = "clean_text") -> DataFrame:
    return df.withColumn(out, clean_text(F.col(text)))


def keyword_tokens(cleaned: Column, stop_words: list[str] = KEYWORD_STOP_WORDS,
                   min_length: int = 3) -> Column:
    """Space tokens of cleaned text longer than ``min_length - 1`` characters and
    outside the stop list; punctuation stays on its token."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(space_tokens(cleaned),
                    lambda t: (F.length(t) >= min_length) & ~F.array_contains(stop, t))


def with_token_counts(df: DataFrame, tokens: str, out: str = "_counts") -> DataFrame:
    """Add ``out``: array<struct<neg, first, token, count>>, each distinct token
    of the ``tokens`` array column with its count (``neg`` is minus the count)
    and 0-based first position, in no particular order.

    One native sort of (token, position) pairs puts each token's occurrences in
    a run whose first element holds its first position; run lengths are the
    counts. O(n log n) per row, whatever the length of the text.
    """
    pairs = df.withColumn("_sorted", F.array_sort(F.transform(tokens, lambda t, i: F.struct(
        t.alias("token"), i.alias("pos")))))
    n = F.size("_sorted")
    starts = F.when(n == 0, F.array().cast("array<int>")).otherwise(F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: (i == 0) | (F.get(F.col("_sorted"), i)["token"] != F.get(F.col("_sorted"), i - 1)["token"])))
    runs = pairs.withColumn("_starts", starts)
    counted = runs.withColumn(out, F.transform("_starts", lambda st, k: F.struct(
        (-(F.coalesce(F.get(F.col("_starts"), k + 1), F.size("_sorted")) - st)).cast("bigint").alias("neg"),
        F.get(F.col("_sorted"), st)["pos"].alias("first"),
        F.get(F.col("_sorted"), st)["token"].alias("token"),
        (F.coalesce(F.get(F.col("_starts"), k + 1), F.size("_sorted")) - st).cast("bigint").alias("count"))))
    return counted.drop("_sorted", "_starts")


def review_keywords(df: DataFrame, text: str = "reviewText", key: str = "review_id", k: int = 10) -> DataFrame:
    """Per review, its k most frequent keywords (count descending, first
    position ascending), one row per rank; reviews without keywords give none."""
    toks = df.select(key, keyword_tokens(clean_text(F.col(text))).alias("_toks"))
    counted = with_token_counts(toks, "_toks")
    top = F.slice(F.array_sort("_counts"), 1, k)
    # The outer generator plus a filter on its output: a plain explode makes the
    # optimizer infer a size filter and push it below the token work, inlining it.
    return (counted.select(key, F.posexplode_outer(top).alias("pos", "kw")).where(F.col("kw").isNotNull())
            .select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("kw.token").alias("keyword"), F.col("kw.count").alias("count")))


def group_keywords(df: DataFrame, group: str = "asin", text: str = "reviewText", k: int = 10) -> DataFrame:
    """Per group, its k most frequent keywords over all its rows (total count
    descending, token ascending), with the number of rows containing each.

    Each row first counts its own tokens, so the shuffle carries one entry per
    (row, distinct token) and partial aggregation merges them per (group, token).
    """
    from reviewlake.operators.ordering import top_k
    toks = df.select(group, keyword_tokens(clean_text(F.col(text))).alias("_toks"))
    per_row = (with_token_counts(toks, "_toks").select(group, F.explode_outer("_counts").alias("c"))
               .where(F.col("c").isNotNull()))
    totals = (per_row.groupBy(group, F.col("c.token").alias("keyword"))
              .agg(F.sum("c.count").cast("bigint").alias("count"),
                   F.count(F.lit(1)).cast("bigint").alias("reviews")))
    ranked = top_k(totals, [group], [F.col("count").desc(), F.col("keyword").asc()], k)
    return ranked.select(group, "rank", "keyword", "count", "reviews")
