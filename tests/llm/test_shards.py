"""Best-fit decreasing packing and the assignment of documents to shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from reviewlake.llm import shards


def plain_best_fit(sizes, capacity):
    bins, out = [], []
    for size, _ in sizes:
        fits = [(room, k) for k, room in enumerate(bins) if room >= size]
        if not fits:
            bins.append(max(capacity, size))
            fits = [(bins[-1], len(bins) - 1)]
        chosen = min(fits)[1]
        bins[chosen] -= size
        out.append(chosen)
    return out


def test_best_fit_equals_plain_search():
    rng = random.Random(3)
    for _ in range(50):
        sizes = sorted(((rng.randrange(1, 60), i) for i in range(rng.randrange(80))), reverse=True)
        assert shards.best_fit(sizes, 50) == plain_best_fit(sizes, 50)


def test_even_shards_with_whole_groups(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randrange(400))) for _ in range(3000)]
    texts += [None, "", *["copy" * 20] * 120, texts[0], texts[1]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shards.assign_shards(docs, 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    load, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[raw].add(r.shard)
    assert set(load) == set(range(10)) and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    assert shards.assign_shards(docs.limit(0)).count() == 0
