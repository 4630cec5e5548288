"""Pack documents into shards of even size by best-fit decreasing bin packing.

Equal texts form groups that stay together. Groups are sorted by size, and each enters
the shard with the least room left that still holds it. Only large groups, whose number
is bounded by their share of the total, are packed one by one; small ones are first
gathered into a fixed number of bundles. What is packed therefore has a fixed size, and
the documents themselves are never brought together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize

BUNDLES = 20_000  # bundles of small groups, and the most large groups there can be
SLICES = 64  # parts of each shard that are numbered on their own
OVERHEAD = 16  # bytes that a document takes besides its text


def best_fit(sizes: Iterable[tuple[int, int]], capacity: int) -> list[int]:
    """Bin of each (size, item), given largest first; bins open as they are needed.

    Open bins are kept sorted by the room left, so the tightest one that holds an item is
    found by bisection. An item above the capacity gets a bin of its own.
    """
    room: list[tuple[int, int]] = []
    out, opened = [], 0
    for size, _ in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = max(capacity, size), opened
            opened += 1
        insort(room, (left - size, chosen))
        out.append(chosen)
    return out


def pack(sizes: list[tuple[int, int]], bins: int) -> list[int]:
    """Bins of the items for the smallest capacity at which best fit needs at most ``bins``."""
    low = max([-(-sum(s for s, _ in sizes) // bins), 1])
    high = 2 * low + max((s for s, _ in sizes), default=0)
    while low < high:
        capacity = (low + high) // 2
        if max(best_fit(sizes, capacity), default=0) < bins:
            high = capacity
        else:
            low = capacity + 1
    return best_fit(sizes, low)


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) with shards of nearly equal bytes.

    The size is the text's UTF-8 bytes (none if null) plus ``OVERHEAD``. A group of equal
    texts larger than a shard's fair share still stays whole, so that shard is larger.
    ``slot`` numbers a shard's documents from 0 without gaps. Needs ``doc_id`` and ``text``;
    rows are numbered by doc_id, and repeated rows get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.xxhash64(text, F.lit(1)).alias("group_id"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice")))
    groups = rows.groupBy("group_id", "text_crc32").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most BUNDLES groups can hold more than a BUNDLES-th of all bytes.
    unit = F.when(F.col("bytes") * BUNDLES > total, F.col("group_id")).otherwise(F.pmod("group_id", F.lit(BUNDLES)))
    groups = materialize(groups.select("group_id", "text_crc32", unit.alias("unit"), "bytes"))
    units = sorted(map(tuple, groups.groupBy("unit").agg(F.sum("bytes").alias("bytes")).select("bytes", "unit").collect()), reverse=True)
    packed = docs.sparkSession.createDataFrame([(u, s) for (_, u), s in zip(units, pack(units, shards), strict=True)], "packed long, shard int")
    placed = (groups.join(F.broadcast(packed), F.col("unit") == F.col("packed"))
              .select(F.col("group_id").alias("of_group"), F.col("text_crc32").alias("of_crc32"), "shard"))
    dealt = materialize(rows.join(placed, (F.col("group_id") == F.col("of_group")) & (F.col("text_crc32") == F.col("of_crc32")))
                        .select("doc_id", "size", "text_crc32", "shard", "slice"))
    # Slots: count the rows of each slice, then number within slices. Fixed number of slices.
    counts = dealt.groupBy(F.col("shard").alias("in_shard"), F.col("slice").alias("in_slice")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("in_shard").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("in_shard", "in_slice", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1
    return (dealt.withColumn("own", own).join(F.broadcast(counts), (F.col("shard") == F.col("in_shard")) & (F.col("slice") == F.col("in_slice")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot")))
