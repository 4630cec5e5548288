"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlake.llm.components import connected_components
from reviewlake.llm.naming import unused
from reviewlake.session import materialize

BITS = 64
SEED = 42
BLOCK = 4096  # fingerprints compared with each other at once


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of their hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1]).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a long) of every whole text.

    A-Z are lower-cased; texts shorter than a shingle count as one, and texts without
    words, null ones included, have fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def within_radius(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints differ in at most ``radius`` bits, as a bit matrix (one row each).

    Bit k of all fingerprints forms one plane, so a machine word holds one bit of 64
    fingerprints. Differing planes are added up by carry-save counters of a few bits, and
    a fingerprint leaves the comparison once all others exceed the radius.
    """
    n = len(prints)
    levels = max(1, radius.bit_length())
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes = np.zeros((BITS, -(-n // 64) * 8), np.uint8)
    planes[:, :packed.shape[1]] = packed
    planes = planes.view("<u8")
    flips = np.where(bits, np.uint64(2**64 - 1), np.uint64(0))
    alive = np.arange(n)
    over = np.zeros((n, planes.shape[1]), np.uint64)
    counts = [np.zeros_like(over) for _ in range(levels)]
    for at in range(0, BITS, 1 << levels):
        adding = [planes[k] ^ flips[alive, k, None] for k in range(at, at + (1 << levels))]
        for level in range(levels):
            carries = []
            for x, y in zip(adding[::2], adding[1::2], strict=True):
                half = counts[level] ^ x
                carries.append((counts[level] & x) | (half & y))
                counts[level] = half ^ y
            adding = carries
        over |= adding[0]
        equal = ~over
        for level in reversed(range(levels)):
            if radius >> level & 1:
                equal &= counts[level]
            else:
                over |= equal & counts[level]
                equal &= ~counts[level]
        # Each is always within reach of itself; only others keep it in the comparison.
        left = np.bitwise_count(~over).sum(1) > 1 if at + (1 << levels) < BITS else slice(None)
        alive, over, counts = alive[left], over[left], [c[left] for c in counts]
        if not len(alive):
            break
    out = np.zeros((n, planes.shape[1]), np.uint64)
    out[alive] = ~over
    near = np.unpackbits(out.view(np.uint8), axis=1, count=n, bitorder="little").view(bool)
    np.fill_diagonal(near, True)
    return near


def _forest(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what ``near`` connects, at most one per fingerprint."""
    left, parents, children = near.any(1), [], []
    for root in np.flatnonzero(near.sum(1) > 1):
        if not left[root]:
            continue
        left[root], front = False, [root]
        while front:
            node = front.pop()
            found = np.flatnonzero(near[node] & left)
            left[found] = False
            parents += [node] * len(found)
            children += found.tolist()
            front += found.tolist()
    return parents, children


def near_duplicate_links(nodes: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within ``radius`` bits.

    ``nodes`` holds distinct fingerprints with a ``node`` id. Of ``radius`` + 1 pieces of two
    such fingerprints one is equal, so only nodes that share a piece are compared, and none
    is missed. Buckets of more than ``block`` nodes are cut into blocks that are compared
    two by two. A comparison gives a spanning forest, never all of its pairs.
    """
    pieces = max(radius + 1, 4)
    cuts = [BITS * k // pieces for k in range(pieces + 1)]
    keys = F.array(*[F.struct(F.lit(k).alias("piece"), F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.*")
    # At most 2**16 values for each piece, whatever the number of documents.
    sizes = keyed.groupBy("piece", "value").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partner = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)))
    groups = (keyed.join(F.broadcast(sizes), ["piece", "value"]).withColumn("partner", partner)
              .groupBy("piece", "value", F.least(own, "partner").alias("i"), F.greatest(own, "partner").alias("j"))
              .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for nodes, prints in zip(batch["nodes"], batch["prints"], strict=True):
                nodes = nodes.values.to_numpy()
                parents, children = _forest(within_radius(prints.values.to_numpy().view(np.uint64), radius))
                a.append(nodes[parents])
                b.append(nodes[children])
            yield pa.record_batch({"a": np.concatenate(a or [np.zeros(0, np.int64)]), "b": np.concatenate(b or [np.zeros(0, np.int64)])})

    return groups.select("nodes", "prints").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``radius`` differing bits.

    Needs ``doc_id`` (unique; rows where it is null are left out) and ``text``; other columns
    are ignored. Returns (doc_id, fingerprint as a long, component_id), where
    component_id is the smallest doc_id that links reach. Equal texts, texts without words
    and repeated rows share a fingerprint and so a group.
    """
    prints = materialize(fingerprints(docs.filter("doc_id is not null"), shingle))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_duplicate_links(nodes, radius)).withColumnRenamed("node", "linked")
    named = (nodes.join(groups, F.col("node") == F.col("linked"), "left")
             .select(F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest id of each group of ``simhash_groups``, all columns kept.

    Rows that share an id stay or go together. Documents without an id belong to no group
    and stay.
    """
    own = unused(docs, "kept_id")
    kept = simhash_groups(docs, shingle, radius).filter("doc_id = component_id").select(F.col("doc_id").alias(own)).distinct()
    return docs.join(kept, F.col("doc_id") == F.col(own), "left_semi").unionByName(docs.filter("doc_id is null"))
