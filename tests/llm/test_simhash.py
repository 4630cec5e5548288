"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from reviewlake.llm import simhash
from reviewlake.llm.components import connected_components


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(("Ab", "cd", "É", "xyz", "Q1", "\x1fz")) * rng.randrange(1, 3) for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    texts = [None, "", " \n", "word", "Word", *base, *base[:10]]
    for text in base[:20]:
        words = text.split(" ")
        for _ in range(4):
            words[rng.randrange(len(words))] = "edited"
            texts.append("  ".join(words))
    rng.shuffle(texts)
    rows = list(enumerate(texts, 3))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, component int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert got == {i: (prints[i], g) for i, g in plain_groups(prints, 4).items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in got.values()}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_bit_sliced_distances():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for i in range(150):
        for bit in rng.integers(0, 64, rng.integers(0, 12)):
            prints[i + 150] = (prints[i + 150] if bit % 2 else prints[i]) ^ np.uint64(1 << int(bit))
    distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
    for radius in (0, 1, 3, 4, 7, 8, 20):
        assert (simhash.within_radius(prints, radius) == (distance <= radius)).all()


def test_large_buckets_are_cut_into_blocks(spark):
    rows = [(i, i * 2 + 1) for i in range(200)]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    groups = {r.node: r.component for r in connected_components(simhash.near_duplicate_links(nodes, 1, block=16)).collect()}
    assert groups == {i: 0 for i in range(1, 200)}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, None), (130, 129), (300, 301), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 131)} | {301: 300}
