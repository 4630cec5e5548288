"""Personal data in texts: fixed patterns, and contexts learnt from what these find.

Matches of fixed patterns (e-mail and IP addresses, card and phone numbers) are the seeds.
The word before an identifier together with the identifier's shape is a lexical pattern.
Patterns and the values that they take form a graph, on which confidence spreads from
the seeds over a few rounds; values that only trusted patterns introduce are personal
data too, though no fixed pattern knows them. Numbers with a wrong check digit speak against
a pattern. Everything is done with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.naming import unused
from reviewlake.llm.spans import many, matches
from reviewlake.session import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# An address can only begin where its local part does, or right after the last match.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++" + many(rf"\.{_HOST}++")
# Patterns begin with a plain character class, which the matcher skips through fastest.
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
# Longer runs of digits are taken whole, so that no part of them passes for a card number.
CARD = r"[0-9](?>(?:[\x20-]?[0-9]){12})(?:" + many(r"[\x20-]?[0-9]") + ")?+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What a pattern is made of: a word, up to three signs and blanks, and something like an identifier,
# which is a phone number, digits in groups, or a token with a digit or an @ in it.
_WORD = r"\p{L}(?<!\p{L}\p{L})\p{L}{1,23}+"
_SIGNS = r"(?:[^\p{L}\p{N}._%@+/-]|(?<=\s)[/-](?=\s)){1,3}?"
_NUMBER = r"(?:\+[0-9]|\([0-9])[\x20().0-9-]{3,40}[0-9](?![\x20().-]*[0-9])|[0-9]{3,7}(?:\x20[0-9]{3,7}){1,5}(?![\x20.-]?[0-9])"
_TOKEN = r"(?=[\p{L}\p{M}./_%+-]{0,62}[0-9@])[\p{L}0-9][\p{L}\p{M}0-9./@_%+-]{3,62}[\p{L}0-9](?![./@_%+-]*[\p{L}\p{M}0-9])"
CONTEXT = rf"({_WORD}){_SIGNS}((?:{_NUMBER}|{_TOKEN})(?![\p{{L}}@]))"

# Seed of a value that was checked and is no personal data.
REFUTED = "refuted"

_SPANS = "array<struct<rank:int,start:int,end:int,kind:string,value:string>>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _card_length(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19)


def _shape(value: Column) -> Column:
    """What a value looks like: up to three digits become ``#``, longer runs keep their length, words become ``a``.

    Signs between long runs do not matter, so the groups of a card number may be parted by anything.
    """
    value = F.regexp_replace(value, r"^\+[0-9]{1,3}\x20", "")  # a phone number looks alike with its country code
    value = F.regexp_replace(value, "(?<![0-9])[0-9]{1,3}(?![0-9])", "#")
    value = F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "(?<=0)[\x20./_-](?=0)", "")
    return F.regexp_replace(value, r"[\p{L}\p{M}]+", "a")


def _with(text: Column, sign: str) -> Column:
    """The text if it has what every match needs, else an empty one: most texts have none."""
    return F.when(text.rlike(sign), text).otherwise("")


def base_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind; failing ones are dropped and not tried again elsewhere."""
    if kind == "email":
        return matches(_with(text, "@"), EMAIL)
    if kind == "ip":
        return F.filter(matches(_with(text, "[0-9][.][0-9]"), IP), lambda m: m["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return F.filter(matches(_with(text, "[0-9][0-9 -]{12}"), CARD), lambda m: _card_length(m["value"]) & F.call_function("luhn_check", _digits(m["value"])))
    found = matches(_with(text, "[+]"), PHONE)
    return F.filter(found, lambda m: F.length(_digits(m["value"])).between(9, 15))


def _typed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), s["value"].alias("value")))


def _candidates(text: Column) -> Column:
    """What looks like an identifier, and the word and the shape that make up its pattern."""
    found = matches(_with(text, "[0-9@]"), CONTEXT)

    def split(m: Column) -> Column:
        word, value = (F.regexp_extract(m["value"], f"^{CONTEXT}$", group) for group in (1, 2))
        return F.struct((m["end"] - F.length(value)).alias("start"), m["end"].alias("end"), value.alias("value"), F.lower(word).alias("word"), _shape(value).alias("shape"))

    return F.transform(found, split)


def _plain_words(text: Column, candidates: Column) -> Column:
    """Which of the words before candidates the text also has elsewhere."""
    others = F.split(F.lower(F.regexp_replace(text, CONTEXT, " ")), r"[^\p{L}]+")
    return F.when(F.size(candidates) > 0, F.array_intersect(F.transform(candidates, lambda c: c["word"]), others))


def trusted_patterns(links: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5, common: float = 0.5) -> DataFrame:
    """Patterns that introduce personal data: (pattern, kind).

    ``links`` holds (pattern, value, seed, plain): seed is the kind that a fixed pattern
    found, ``refuted`` for values that can be none, or null; plain tells whether the text
    uses the pattern's word elsewhere too. A pattern's confidence is the mean over its
    distinct values, and an unknown value's confidence the mean over its patterns, in turns.
    A pattern needs ``support`` distinct seeds of its kind, so that single coincidences teach
    nothing, and its word must be plain in at most the share ``common`` of its values: words
    such as articles stand before anything.
    """
    links = materialize(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.avg(F.col("plain").cast("int")).alias("plain")))
    special = links.groupBy(F.col("pattern").alias("of")).agg(F.avg("plain").alias("share")).filter(F.col("share") <= common)
    links = links.join(special, F.col("pattern") == F.col("of"), "left_semi")
    kinds = links.filter(F.col("seed") != REFUTED).groupBy("pattern", "seed").agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= support)
    best = kinds.groupBy(F.col("pattern").alias("name")).agg(F.max_by("seed", F.struct("seeds", "seed")).alias("kind"))
    graph = materialize(links.join(best, F.col("pattern") == F.col("name")).select("pattern", "value", "kind", "seed"))
    known = F.when(F.col("seed") == F.col("kind"), 1.0).when(F.col("seed").isNotNull(), 0.0)
    scores = graph.groupBy("pattern", "kind").agg(F.avg(F.coalesce(known, F.lit(0.0))).alias("score"))
    for _ in range(rounds - 1):
        spread = graph.join(scores.select(F.col("pattern").alias("by"), "score"), F.col("pattern") == F.col("by"))
        values = spread.groupBy(F.col("value").alias("of"), F.col("kind").alias("as")).agg(F.avg("score").alias("belief"))
        back = graph.join(values, (F.col("value") == F.col("of")) & (F.col("kind") == F.col("as")))
        scores = materialize(back.groupBy("pattern", "kind").agg(F.avg(F.coalesce(known, "belief")).alias("score")))
    return scores.filter(F.col("score") >= confidence).select("pattern", "kind")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every document: (doc_id, text_hash, base, spans).

    ``base`` and ``spans`` are arrays of (rank, start, end, kind, value) ordered by kind and
    start: ``base`` has what the fixed patterns find, ``spans`` also what trusted contexts
    introduce. Positions count code points. Needs ``doc_id`` and ``text``; null and empty
    texts have no spans. Documents without an id and repeated rows are searched like any
    other; the id and the hash of the text together tell what spans belong to.
    """
    text = F.col("text")
    found = materialize(docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), *[_typed(k, base_spans(text, k)).alias(k) for k in KINDS], text.alias("source"), _candidates(text).alias("candidates"))
        .select("doc_id", "text_hash", F.coalesce(F.concat(*KINDS), F.expr(f"cast(array() as {_SPANS})")).alias("base"), "candidates",
                _plain_words(F.col("source"), F.col("candidates")).alias("plain_words")))
    seen = (found.select("doc_id", "text_hash", "base", "plain_words", F.explode("candidates").alias("c"))
            .withColumn("overlap", F.filter("base", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start"))))
            .select("doc_id", "text_hash", "c.*", F.concat_ws(" ", "c.word", "c.shape").alias("pattern"), F.array_contains("plain_words", F.col("c.word")).alias("plain"),
                    F.get("overlap", F.lit(0))["kind"].alias("seed")))
    no_card = F.col("value").rlike("^[0-9]+([^\\p{L}0-9]+[0-9]+)*$") & _card_length(F.col("value")) & ~F.call_function("luhn_check", _digits(F.col("value")))
    seen = seen.withColumn("seed", F.coalesce("seed", F.when(no_card, F.lit(REFUTED))))
    trusted = trusted_patterns(seen.select("pattern", "value", "seed", "plain")).select(F.col("pattern").alias("name"), "kind")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    more = (seen.filter("seed is null").join(trusted, F.col("pattern") == F.col("name"))
            .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text")).agg(F.collect_set(F.struct(rank.alias("rank"), "start", "end", "kind", "value")).alias("more")))
    return (found.join(more, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")), "left")
            .select("doc_id", "text_hash", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def _redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.expr("cast(array() as array<struct<from:int,to:int,kind:string>>)")

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        own = F.struct(s["start"].alias("from"), s["end"].alias("to"), s["kind"].alias("kind"))
        grown = F.struct(last["from"].alias("from"), F.greatest(last["to"], s["end"]).alias("to"), last["kind"].alias("kind"))
        overlaps = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["to"] > s["start"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(F.concat(done, F.array(own)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    merged = F.aggregate(ordered, start, merge)

    def write(state: Column, s: Column) -> Column:
        gap = F.substring(state["rest"], F.lit(1), s["from"] - state["at"])
        rest = F.substring(state["rest"], s["to"] - state["at"] + 1, F.lit(2**31 - 1))
        return F.struct(s["to"].alias("at"), rest.alias("rest"), F.concat(state["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))

    first = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.lit("").alias("out"))
    return F.aggregate(merged, first, write, lambda state: F.concat(state["out"], state["rest"]))


def redact(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind, such as ``[EMAIL]``.

    Keeps all rows and columns; ``n_chars``, if there, follows the new text.
    """
    in_doc, in_text, own = (unused(docs, name) for name in ("in_doc", "in_text", "personal"))
    spans = (personal_spans(docs).filter(F.size("spans") > 0).groupBy(F.col("doc_id").alias(in_doc), F.col("text_hash").alias(in_text))
             .agg(F.first("spans").alias(own)))  # repeated rows have the same ones
    found = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(in_doc)) & (F.xxhash64("text") == F.col(in_text)), "left")
    text = F.when(F.col(own).isNull(), F.col("text")).otherwise(_redacted(F.col("text"), F.col(own)))
    new = found.withColumn("text", text)
    changed = {"n_chars": F.when(F.col(own).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))} if "n_chars" in docs.columns else {}
    return new.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])
