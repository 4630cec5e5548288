"""Positions of regular-expression matches, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def many(item: str) -> str:
    """``(item)+`` for an item that never has to give characters back.

    Java's matcher calls itself for each repeat of a group, which ends in a stack overflow
    on long texts. Nested atomic groups return every 64 repeats and match the same.
    """
    for _ in range(3):
        item = f"(?>(?:{item}){{1,64}})"
    return f"(?:{item})+"


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches.

    Positions count code points, ends are exclusive; null texts give null. The texts
    between the matches give the positions, so each text is read twice at most.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, part: Column) -> Column:
        gap, value = part["gap"], part["value"]
        start = state["at"] + F.length(gap)
        end = start + F.length(value)
        found = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.when(value.isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found")))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
