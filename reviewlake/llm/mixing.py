"""Sample documents so that sources, languages and topics meet target shares of tokens.

Iterative proportional fitting (raking): tokens are summed up per cell, a combination of
source, language and topic; the cells are scaled to the target share of every source,
then of every language, then of every topic, again and again until all agree. The ratio
of fitted to present tokens is a cell's weight, from which sampling probabilities follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.naming import unused
from reviewlake.session import materialize

DIMENSIONS = ("source", "lang", "topic")
SMALL_TABLE = 100_000  # rows up to which the table of cells is broadcast


def form_topic(text: Column) -> Column:
    """A coarse topic by the form of a text: tables, licensed material, contacts or prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.contains(text, F.lit(" | ")), "table")
            .when(F.contains(text, F.lit("Licensed under")) | F.contains(text, F.lit("Copyright")), "licensed")
            .when(F.contains(text, F.lit("@")), "contact").otherwise("prose"))


def tempered_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target shares (value, share) in proportion to tokens ** exponent: below 1, small values gain."""
    own = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return own.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 12) -> DataFrame:
    """Fit the cells' tokens to the target shares; adds ``fitted``, with the total unchanged.

    ``targets`` has a table (value, share) per dimension. A value without a target gets no
    tokens. What no cell can meet, as when a value has no tokens, is spread over the others.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    for k, dimension in enumerate(DIMENSIONS):
        target = targets[dimension].select(F.col("value").alias(f"value_{k}"), F.col("share").alias(f"share_{k}"))
        cells = cells.join(target, F.col(dimension).eqNullSafe(F.col(f"value_{k}")), "left").fillna(0.0, [f"share_{k}"])
    cells = materialize(cells.select(*DIMENSIONS, "tokens", *[f"share_{k}" for k in range(3)], total.alias("total"), F.col("tokens").cast("double").alias("fitted")))
    for done in range(1, rounds + 1):
        for k, dimension in enumerate(DIMENSIONS):
            share = F.col("fitted") / F.sum("fitted").over(Window.partitionBy(dimension))
            cells = cells.withColumn("fitted", F.coalesce(share * F.col(f"share_{k}") * F.col("total"), F.lit(0.0)))
        if done % 4 == 0 or done == rounds:  # plans must not grow with the rounds
            cells = materialize(cells)
    return cells.select(*DIMENSIONS, "tokens", "fitted")


def cell_probabilities(cells: DataFrame, share: float) -> DataFrame:
    """Sampling probabilities that keep ``share`` of all tokens, in the fitted proportions.

    Probabilities end at 1; what cells lack for that is taken from the others.
    """
    weight = F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(0.0)
    total, scale = cells.agg(F.sum("tokens")).first()[0] or 0, share
    for _ in range(50):
        full = weight * scale >= 1
        whole, rest = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("fitted")))).first()
        if not rest or abs((new := max(share * total - (whole or 0), 0) / rest) - scale) <= 1e-12 * new:
            break
        scale = new
    return cells.select(*DIMENSIONS, weight.alias("weight"), F.least(weight * scale, F.lit(1.0)).alias("probability"))


def sampling_plan(docs: DataFrame, topic: Column, exponent: float = 0.7, share: float = 0.7,
                  targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(source, lang, topic, weight, probability) for all cells of the documents."""
    keyed = docs.select("source", "lang", topic.alias("topic"), tokens_of(F.col("text")).alias("tokens"))
    cells = materialize(keyed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    given = targets or {}
    return materialize(cell_probabilities(rake(cells, {d: given[d] if d in given else tempered_targets(cells, d, exponent) for d in DIMENSIONS}), share))


def tokens_of(text: Column) -> Column:
    """Tokens by white space; null and empty texts count as one, so that they can be sampled."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def with_probabilities(docs: DataFrame, plan: DataFrame, topic: Column, seed: int = 7, name: str = "mix__") -> DataFrame:
    """The documents with a struct called ``name`` (topic, weight, probability, sampled).

    The draw depends on ``doc_id`` and the seed alone, so it does not change when a task
    runs again. Null sources and languages are values of their own.
    """
    own = {d: unused(docs, f"{d}__") for d in DIMENSIONS}
    cells = plan.select(*[F.col(d).alias(own[d]) for d in DIMENSIONS], "weight", "probability")
    if cells.count() <= SMALL_TABLE:
        cells = F.broadcast(cells)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    on = F.col("source").eqNullSafe(F.col(own["source"])) & F.col("lang").eqNullSafe(F.col(own["lang"])) & topic.eqNullSafe(F.col(own["topic"]))
    mix = F.struct(F.col(own["topic"]).alias("topic"), cells["weight"].alias("weight"), cells["probability"].alias("probability"),
                   (draw < cells["probability"]).alias("sampled"))
    return docs.join(cells, on).select(*[docs[f"`{c}`"] for c in docs.columns], mix.alias(name))


def sample_to_targets(docs: DataFrame, exponent: float = 0.7, share: float = 0.7) -> DataFrame:
    """The sampled documents, all columns kept. Needs doc_id, text, source and lang."""
    topic = form_topic(F.col("text"))
    plan = sampling_plan(docs, topic, exponent, share)
    own = unused(docs, "mix")
    return with_probabilities(docs, plan, topic, name=own).filter(F.col(own)["sampled"]).drop(own)
