"""Find credentials with rules that an index of character trigrams narrows down.

For each rule, the trigrams that any match must contain are derived from its regular
expression as a Boolean query. An inverted index lists the documents of each trigram;
queries intersect and unite these lists, and only the documents that remain are searched
with the expression itself. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.spans import matches
from reviewlake.session import materialize

try:  # the standard library's own reading of a regular expression
    from re import _parser as reading
except ImportError:  # before Python 3.11
    import sre_parse as reading

SMALL_TABLE = 1_000_000  # candidate documents up to which their ids are broadcast
EXPANSION = 64  # exact strings tracked for one part of an expression


class Rule(NamedTuple):
    """An expression, the group that holds the secret, and that group's least length."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # Runs that take all they can: asking for the least length at once finds the same ones.
    Rule("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)

Query = frozenset  # sets of trigrams of which one must be present in full; none: any text may match


def _and(a: Query, b: Query) -> Query:
    return b if not a else a if not b else Query(x | y for x in a for y in b)


def _trigrams(text: str) -> frozenset:
    return frozenset(text[i:i + 3].lower() for i in range(len(text) - 2))


def _settled(strings: set[str] | None) -> Query:
    """The query of a part that must be one of the strings."""
    if not strings or any(len(s) < 3 for s in strings):
        return Query()
    return Query(map(_trigrams, strings))


def _strings(items) -> tuple[set[str] | None, Query]:
    """The strings that a sequence can be, or None if there are too many, with its query."""
    exact, query = {""}, Query()
    for op, value in items:
        name, own, inner = str(op), None, Query()
        if name == "LITERAL":
            own = {chr(value)}
        elif name == "SUBPATTERN":
            own, inner = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in value[1]]
            own = None if any(p[0] is None for p in parts) else set().union(*(p[0] for p in parts))
            queries = [_and(p[1], _settled(p[0])) for p in parts]
            inner = Query() if own or not all(queries) else Query().union(*queries)
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, body = value
            part, below = _strings(body)
            if part is not None and high == 1:
                own = part | {""} if low == 0 else part
            if own is None and low:
                inner = _and(below, _settled(part))
        elif name == "AT":
            continue
        if own is None or exact is None or len(exact) * len(own) > EXPANSION:
            query, exact = _and(query, _settled(exact)), own if own is not None else {""}
            if own is None:
                query = _and(query, inner)
        else:
            exact = {a + b for a in exact for b in own}
            query = _and(query, inner)
    whole = all(str(op) in ("LITERAL", "SUBPATTERN", "BRANCH", "AT") or (str(op) == "MAX_REPEAT" and v[1] == 1) for op, v in items)
    return (exact, query) if whole and not query else (None, _and(query, _settled(exact)))


def trigram_query(pattern: str) -> Query:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    Empty if the expression has none that are mandatory.
    """
    exact, query = _strings(reading.parse(pattern))
    return _and(query, _settled(exact))


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index (trigram, doc_id) of the trigrams that rules ask for, in any case of letters."""
    lower = F.lower("text")
    present = F.filter(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return docs.select("doc_id", F.explode(present).alias("trigram")).select("trigram", "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram queries the postings of a document satisfy."""
    postings = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))  # at most the rules' trigrams
    met = [F.when(reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, sorted(q))), "present")) == 0 for q in query]), F.lit(kind))
           for kind, query in queries.items()]
    return postings.select("doc_id", F.array_compact(F.array(*met)).alias("kinds")).filter(F.size("kinds") > 0)


def _found(text: Column, rule: Rule, rank: int) -> Column:
    """Valid matches of a rule: (start, rank, end, kind)."""
    secret = (lambda m: m["value"]) if rule.group == 0 else (lambda m: F.regexp_extract(m["value"], rule.pattern, rule.group))
    valid = F.filter(matches(text, rule.pattern), lambda m: F.length(secret(m)) >= rule.least)
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): secrets of every document as (start, rank, end, kind), by start and rule.

    Per rule, matches are leftmost and do not overlap; one whose secret is too short is
    dropped. Positions count code points. Needs ``doc_id`` (unique; rows where it is null
    are left out) and ``text``; null and empty texts have no spans.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    text, narrowed = F.col("text"), docs.withColumn("kinds", F.array().cast("array<string>"))
    if queries:
        wanted = sorted({t for q in queries.values() for part in q for t in part})
        chosen = materialize(candidates(build_index(docs, wanted), queries)).select(F.col("doc_id").alias("in_doc"), "kinds")
        if chosen.count() <= SMALL_TABLE:
            chosen = F.broadcast(chosen)
        narrowed = docs.join(chosen, F.col("doc_id") == F.col("in_doc"), "left")
    found = []
    for rank, rule in enumerate(rules):
        searched = F.when(F.array_contains("kinds", rule.kind), text).otherwise("") if rule.kind in queries else text
        found.append(_found(searched, rule, rank))
    return narrowed.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
