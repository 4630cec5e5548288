"""Lexicon sentiment scorers over cleaned review text.

The lexicon is a small, fixed-size table (word, kind, polarity, subjectivity,
valence, modifier). It is read once into literal maps that Catalyst folds into
the plan, so scoring is a map-only pass over the reviews: no join, no shuffle.

Two scorers:

- polarity: mean polarity of lexicon words among the space tokens, each scaled
  by the modifier of an immediately preceding intensifier and by -0.5 after an
  immediately preceding negator; 0 without hits. Labels at +-0.1.
- valence: rule-based valence sum in the style of Hutto and Gilbert (2014):
  negation within three tokens (x -0.74), booster words (+-0.293, decaying with
  distance), 'but' weighting (0.5 before, 1.5 after), up to four '!' (+0.292
  each), normalized by s / sqrt(s^2 + 15); positive, negative and neutral shares.
  Labels at +-0.05.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import stable_round
from reviewlake.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, clean_text, space_tokens

NEGATION_FACTOR = -0.5
POLARITY_THRESHOLD = 0.1

# Constants of the valence scorer (Hutto and Gilbert, 2014).
VALENCE_NEGATION = -0.74
VALENCE_BOOST = 0.293
VALENCE_EXCLAMATION = 0.292
VALENCE_ALPHA = 15.0
VALENCE_THRESHOLD = 0.05
BUT_BEFORE, BUT_AFTER = 0.5, 1.5


@dataclass(frozen=True)
class Lexicon:
    polarity: dict[str, float]
    subjectivity: dict[str, float]
    valence: dict[str, float]
    intensifiers: dict[str, float]
    negators: tuple[str, ...]

    def _map(self, d: dict[str, float]) -> Column:
        if not d:
            return F.create_map().cast("map<string,double>")
        words = sorted(d)
        return F.map_from_arrays(F.array(*[F.lit(w) for w in words]),
                                 F.array(*[F.lit(float(d[w])) for w in words]))

    def polarity_map(self) -> Column:
        return self._map(self.polarity)

    def subjectivity_map(self) -> Column:
        return self._map(self.subjectivity)

    def valence_map(self) -> Column:
        return self._map(self.valence)

    def intensifier_map(self) -> Column:
        return self._map(self.intensifiers)

    def negator_array(self) -> Column:
        return F.array(*[F.lit(w) for w in self.negators]).cast("array<string>")


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read the lexicon table. It lists the words of a language, so it does not grow with
    the reviews."""
    rows = lexicon.collect()
    words = [r for r in rows if r["kind"] == "word"]
    return Lexicon(
        polarity={r["word"]: r["polarity"] for r in words if r["polarity"] is not None},
        subjectivity={r["word"]: r["subjectivity"] for r in words if r["subjectivity"] is not None},
        valence={r["word"]: r["valence"] for r in words if r["valence"] is not None},
        intensifiers={r["word"]: r["modifier"] for r in rows
                      if r["kind"] == "intensifier" and r["modifier"] is not None},
        negators=tuple(sorted(r["word"] for r in rows if r["kind"] == "negator")),
    )


def _with_previous(tokens: Column, back: int = 3) -> Column:
    """array<struct<t, p1, .., p{back}>>: each token with the ``back`` tokens
    before it (null before the start). Lambdas then read only their own element,
    so no lambda re-reads the whole array, whatever the optimizer inlines."""
    n = F.size(tokens)
    shifted = [F.concat(F.array_repeat(F.lit(None).cast("string"), k),
                        F.slice(tokens, 1, F.greatest(n - k, F.lit(0)))) for k in range(1, back + 1)]
    zipped = F.arrays_zip(tokens.alias("t"), *[c.alias(f"p{k}") for k, c in enumerate(shifted, start=1)])
    return F.filter(zipped, lambda z: z["t"].isNotNull())


def _mean_of_hits(values: Column) -> Column:
    hits = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(hits, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(hits) > 0, total / F.size(hits)).otherwise(F.lit(0.0))


def polarity_scores(tokens: Column, lex: Lexicon) -> tuple[Column, Column]:
    """(polarity, subjectivity) of a token array, unrounded."""
    pol, subj, inten, neg = lex.polarity_map(), lex.subjectivity_map(), lex.intensifier_map(), lex.negator_array()
    pairs = _with_previous(tokens, back=1)

    def scale(z):
        prev = z["p1"]
        boost = F.coalesce(F.element_at(inten, prev), F.lit(1.0))
        negate = F.when(F.coalesce(F.array_contains(neg, prev), F.lit(False)), F.lit(NEGATION_FACTOR)) \
            .otherwise(F.lit(1.0))
        return boost, negate

    def polarity_of(z):
        boost, negate = scale(z)
        return F.element_at(pol, z["t"]) * boost * negate

    def subjectivity_of(z):
        boost, _ = scale(z)
        return F.when(F.element_at(pol, z["t"]).isNotNull(),
                      F.least(F.coalesce(F.element_at(subj, z["t"]), F.lit(0.0)) * boost, F.lit(1.0)))

    polarity = _mean_of_hits(F.transform(pairs, polarity_of))
    subjectivity = F.when(F.size(tokens) == 0, F.lit(0.5)).otherwise(
        _mean_of_hits(F.transform(pairs, subjectivity_of)))
    return polarity, subjectivity


def polarity_label(polarity: Column) -> Column:
    return (F.when(polarity > POLARITY_THRESHOLD, F.lit("positive"))
            .when(polarity < -POLARITY_THRESHOLD, F.lit("negative")).otherwise(F.lit("neutral")))


def valence_label(compound: Column) -> Column:
    return (F.when(compound >= VALENCE_THRESHOLD, F.lit("positive"))
            .when(compound <= -VALENCE_THRESHOLD, F.lit("negative")).otherwise(F.lit("neutral")))


def _strip_punctuation(t: Column) -> Column:
    return F.regexp_replace(t, r"^[.!?,'\-]+|[.!?,'\-]+$", "")


def valence_words(tokens: Column) -> Column:
    """Tokens with leading and trailing punctuation removed, for valence lookup."""
    return F.transform(tokens, _strip_punctuation)


def valence_token_scores(tokens: Column, lex: Lexicon) -> Column:
    """Valences of the lexicon hits after boosters, negation and 'but'
    weighting, in token order (tokens outside the lexicon score 0 and are left
    out). ``tokens`` is a column of punctuation-stripped
    words (see ``valence_words``)."""
    val, inten, neg = lex.valence_map(), lex.intensifier_map(), lex.negator_array()
    but_at = F.array_position(tokens, F.lit("but"))  # 1-based, 0 when absent
    windows = F.arrays_zip(_with_previous(tokens, back=3).alias("z"),
                           F.array_repeat(but_at, F.size(tokens)).alias("but"))

    def token_valence(h):
        z, but, i, v = h["e"]["z"], h["e"]["but"], h["i"], h["v"]
        boost = F.lit(0.0)
        negated = F.lit(False)
        for back, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            prev = z[f"p{back}"]
            m = F.element_at(inten, prev)
            step = F.when(m.isNull(), F.lit(0.0)).when(m >= 1, F.lit(VALENCE_BOOST * decay)) \
                .otherwise(F.lit(-VALENCE_BOOST * decay))
            boost = boost + step
            negated = negated | F.coalesce(F.array_contains(neg, prev), F.lit(False))
        signed_boost = F.when(v > 0, boost).otherwise(-boost)
        s = v + signed_boost
        s = F.when(negated, s * F.lit(VALENCE_NEGATION)).otherwise(s)
        weight = (F.when(but == 0, F.lit(1.0))
                  .when(i + 1 < but, F.lit(BUT_BEFORE))
                  .when(i + 1 > but, F.lit(BUT_AFTER)).otherwise(F.lit(1.0)))
        return s * weight

    # The context rules run on lexicon hits only; other tokens score 0.
    hits = F.filter(F.transform(windows, lambda e, i: F.struct(e.alias("e"), i.alias("i"),
                                                              F.element_at(val, e["z"]["t"]).alias("v"))),
                    lambda h: h["v"].isNotNull())
    return F.transform(hits, token_valence)


def valence_sums(sentiments: Column, tokens: Column, cleaned: Column) -> dict[str, Column]:
    """The per-review sums behind the valence scores, one pass each over the
    token valences; added as columns so the final formulas reuse them."""
    return {
        "_vs_total": F.aggregate(sentiments, F.lit(0.0), lambda acc, v: acc + v),
        "_vs_pos": F.aggregate(sentiments, F.lit(0.0), lambda acc, v: acc + F.when(v > 0, v + 1).otherwise(0.0)),
        "_vs_neg": F.aggregate(sentiments, F.lit(0.0), lambda acc, v: acc + F.when(v < 0, v - 1).otherwise(0.0)),
        "_vs_neu": (F.size(tokens) - F.size(F.filter(sentiments, lambda v: v != 0))).cast("double"),
        "_vs_n": F.size(tokens),
        "_vs_bangs": F.least(F.length(cleaned) - F.length(F.regexp_replace(cleaned, "!", "")), F.lit(4)),
    }


def valence_summary() -> Column:
    """struct<compound, pos, neg, neu> from the ``valence_sums`` columns
    (unrounded)."""
    total, pos_sum, neg_sum = F.col("_vs_total"), F.col("_vs_pos"), F.col("_vs_neg")
    neu, n = F.col("_vs_neu"), F.col("_vs_n")
    emphasis = F.col("_vs_bangs").cast("double") * F.lit(VALENCE_EXCLAMATION)
    boosted = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
    compound = F.greatest(F.least(boosted / F.sqrt(boosted * boosted + F.lit(VALENCE_ALPHA)), F.lit(1.0)),
                          F.lit(-1.0))
    pos_sum2 = F.when(pos_sum > F.abs(neg_sum), pos_sum + emphasis).otherwise(pos_sum)
    neg_sum2 = F.when(pos_sum < F.abs(neg_sum), neg_sum - emphasis).otherwise(neg_sum)
    denom = pos_sum2 + F.abs(neg_sum2) + neu

    def share(x):
        return F.when(denom > 0, F.abs(x / denom)).otherwise(F.lit(0.0))

    empty = n == 0
    return F.struct(
        F.when(empty, F.lit(0.0)).otherwise(compound).alias("compound"),
        F.when(empty, F.lit(0.0)).otherwise(share(pos_sum2)).alias("pos"),
        F.when(empty, F.lit(0.0)).otherwise(share(neg_sum2)).alias("neg"),
        F.when(empty, F.lit(0.0)).otherwise(share(neu)).alias("neu"),
    )


def lexicon_hits(tokens: Column, words: list[str]) -> Column:
    """Distinct tokens found in a fixed word list."""
    return F.size(F.array_intersect(F.array_distinct(tokens), F.array(*[F.lit(w) for w in words]))).cast("int")


def classify_reviews(df: DataFrame, lex: Lexicon, text: str = "reviewText") -> DataFrame:
    """Add cleaned-text polarity (unrounded ``_polarity`` and rounded
    ``polarity``), ``sentiment`` label, ``confidence`` = |rounded polarity| and
    the positive/negative word-list hit counts."""
    tokens = space_tokens(clean_text(F.col(text)))
    out = df.withColumn("_tokens", tokens).withColumn("_polarity", polarity_scores(F.col("_tokens"), lex)[0])
    return (out.withColumn("polarity", stable_round(F.col("_polarity"), 4))
            .withColumn("sentiment", polarity_label(F.col("_polarity")))
            .withColumn("confidence", F.abs(F.col("polarity")))
            .withColumn("positive_words", lexicon_hits(F.col("_tokens"), POSITIVE_WORDS))
            .withColumn("negative_words", lexicon_hits(F.col("_tokens"), NEGATIVE_WORDS))
            .drop("_tokens"))


def label_reviews(df: DataFrame, lex: Lexicon, text: str = "reviewText") -> DataFrame:
    """Add only ``sentiment`` and ``confidence`` (polarity scorer)."""
    tokenized = df.withColumn("_tokens", space_tokens(clean_text(F.col(text))))
    polarity, _ = polarity_scores(F.col("_tokens"), lex)
    return (tokenized.withColumn("_polarity", polarity)
            .withColumn("sentiment", polarity_label(F.col("_polarity")))
            .withColumn("confidence", F.abs(stable_round(F.col("_polarity"), 4)))
            .drop("_polarity", "_tokens"))


SCORERS = ("polarity", "valence", "both")


def score_reviews(df: DataFrame, lex: Lexicon, method: str = "polarity", text: str = "reviewText") -> DataFrame:
    """Score with the chosen scorer: ``polarity``, ``valence`` or ``both``; any
    other choice means ``polarity``. ``both`` returns all scores with the
    polarity label. Scores are rounded to 4 places; labels use unrounded ones."""
    method = method if method in SCORERS else "polarity"
    cleaned = clean_text(F.col(text))
    scored = df.withColumn("_clean", cleaned).withColumn("_tokens", space_tokens(F.col("_clean")))
    cols = {}
    if method in ("polarity", "both"):
        p, s = polarity_scores(F.col("_tokens"), lex)
        scored = scored.withColumn("_p", p).withColumn("_s", s)
        cols["polarity"] = F.round("_p", 4)
        cols["subjectivity"] = F.round("_s", 4)
    if method in ("valence", "both"):
        scored = scored.withColumn("_words", valence_words(F.col("_tokens")))
        scored = scored.withColumn("_sent", valence_token_scores(F.col("_words"), lex))
        scored = scored.withColumns(valence_sums(F.col("_sent"), F.col("_words"), F.col("_clean")))
        scored = scored.withColumn("_v", valence_summary())
        cols["compound"] = F.round("_v.compound", 4)
        cols["pos"] = F.round("_v.pos", 4)
        cols["neg"] = F.round("_v.neg", 4)
        cols["neu"] = F.round("_v.neu", 4)
    label = polarity_label(F.col("_p")) if method != "valence" else valence_label(F.col("_v.compound"))
    keep = [c for c in df.columns]
    return scored.select(*keep, F.lit(method).alias("method"),
                         *[c.alias(n) for n, c in cols.items()], label.alias("sentiment"))


def sentiment_summary(labelled: DataFrame) -> DataFrame:
    """One row: totals, count and share per label, mean confidence."""
    total = F.count(F.lit(1))
    return labelled.agg(
        total.alias("total"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_ratio"),
        F.avg((F.col("sentiment") == "negative").cast("double")).alias("negative_ratio"),
        F.avg((F.col("sentiment") == "neutral").cast("double")).alias("neutral_ratio"),
        F.avg("confidence").alias("avg_confidence"),
    )


def group_sentiment(labelled: DataFrame, group: str) -> DataFrame:
    """Per group: counts, positive and negative shares, mean confidence."""
    return labelled.groupBy(group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_ratio"),
        F.avg((F.col("sentiment") == "negative").cast("double")).alias("negative_ratio"),
        F.avg("confidence").alias("avg_confidence"),
    )
