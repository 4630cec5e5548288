"""How quality filters interact: what each one removes in every order they can be applied in.

Documents are counted once, by which filters they fail. These counts form a tensor with one
axis of length two (pass, fail) for each filter, and every figure of every order is a
contraction of it: along each axis it takes what passes, what fails, or both.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that needs nothing but the text.

    A: under 200 words. B: fewer distinct words than half of the words. C: over 3% of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {"A": F.size(words) < 200, "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the filters they fail: (part, fails, docs, good, toxic).

    ``fails`` is an array of 0 and 1 in the order of the filters: those of ``text_failures``,
    then E, which a text fails if a document with a smaller id has the same one. Documents
    without an id are nobody's copy, and none is theirs; a row repeated with its id is no
    copy of itself. The part is the language, empty where it is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.array(*[f.cast("int") for f in text_failures(text).values()]).alias("fails")))
    # Rows meet their first copy by text and id, which spreads the copies of a frequent text over all tasks.
    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.concat("fails", F.array(copy.cast("int"))).alias("fails"))
            .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def contract(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (kind, then an axis for each filter) for every row of choices (filter, pass or fail)."""
    axes = "abcdefgh"[:choices.shape[1]]
    return np.einsum(f"k{axes},{','.join('n' + a for a in axes)}->kn", counts, *choices.transpose(1, 0, 2), optimize=True)


def report(part: str, counts: np.ndarray, names: str) -> pa.Table:
    """The audit of one part: a row for every order of the filters and every step of it."""
    orders = ["".join(p) for p in permutations(names)]
    steps = [(order, step) for order in orders for step in range(len(names))]

    def choose(earlier: tuple, own: tuple, later: tuple) -> np.ndarray:
        return contract(counts, np.array([[earlier if order.index(f) < step else own if order.index(f) == step else later for f in names]
                                          for order, step in steps]))

    removed, good, toxic = choose(PASS, FAIL, ALL)
    applied = np.array([names.index(order[step]) for order, step in steps])
    total = np.zeros(len(names), np.int64)
    np.add.at(total, applied, removed)
    return pa.table({
        "part": [part] * len(steps), "filter_order": [order for order, _ in steps], "step": pa.array([step + 1 for _, step in steps], pa.int32()),
        "kept": choose(PASS, PASS, ALL)[0], "removed": removed, "redundant": choose(ALL, FAIL, ALL)[0] - removed,
        "unique_fails": choose(PASS, FAIL, PASS)[0], "good_lost": good, "toxic_lost": toxic, "shapley": total[applied]})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every language.

    One row per part, order and step, zeros included: documents kept after the step, removed
    by it, failing its filter but removed earlier (redundant), failing no other filter
    (unique_fails), good and toxic ones among the removed, and the removed summed over all
    orders (shapley). Null texts count as empty. Needs ``doc_id``, ``text`` and ``lang``, and
    labels with ``doc_id``, ``quality`` and ``toxic``; of repeated labels the larger counts.
    Without documents there are no rows.
    """
    names = "ABCD" + COPY

    def run(table: pa.Table) -> pa.Table:
        counts = np.zeros((3, *[2] * len(names)), np.int64)
        for row in table.to_pylist():
            counts[(slice(None), *row["fails"])] = row["docs"], row["good"], row["toxic"]
        return report(table["part"][0].as_py(), counts, names)

    return failure_counts(docs, labels).groupBy("part").applyInArrow(run, REPORT)
