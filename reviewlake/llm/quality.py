"""Document quality by attention over passages.

A document is a bag of passages with one label. Every passage is encoded, gated attention
weighs the passages by how much they tell, and the weighted mean gives the score (Ilse,
Tomczak and Welling, 2018). Passages have no labels: the weights are learnt from those of
the documents. The network is small and learns from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import mix, split_words, text_blocks, word_hashes

PASSAGE = 100  # words
WIDTH = 256 + 4  # features of a passage
SLICE = 1024  # passages whose features are held at once
HIDDEN, GATES = 32, 16


class Network(NamedTuple):
    """Scaling of features and weights; a network without weights gives ``share`` to every text."""

    share: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None


def passages(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text of each passage, features of each passage) for a block of texts.

    Passages are 100 successive words of a text, the last one shorter; a text without words
    has one empty passage. Features are roots of byte shares, then the share of distinct
    words, the share of words that repeat the one before, word length and fullness.
    """
    words = split_words(data, offsets)
    count = np.diff(words.first)
    per_text = np.maximum(-(-count // PASSAGE), 1)
    text_of = np.repeat(np.arange(len(count)), per_text)
    start = np.cumsum(per_text) - per_text
    nth = np.arange(len(text_of)) - start[text_of]
    edges = np.append(words.first[text_of] + nth * PASSAGE, len(words.starts))
    hashes = word_hashes(words)
    for low in range(0, len(text_of), SLICE):
        high = min(low + SLICE, len(text_of))
        first, last = edges[low], edges[high]
        size = np.diff(edges[low:high + 1])
        home = np.repeat(np.arange(high - low), size)
        out = np.zeros((high - low, WIDTH), np.float32)
        if len(home):
            # A passage reaches to the first word of the next one.
            cuts = np.append(words.starts, words.ends[last - 1])[np.append(edges[low:high], -1)]
            cuts[edges[low:high + 1] == last] = words.ends[last - 1]
            letters = data[cuts[0]:cuts[-1]]
            shares = np.bincount(np.repeat(np.arange(high - low), np.diff(cuts)) * 256 + letters, minlength=len(out) * 256).reshape(-1, 256)
            out[:, :256] = np.sqrt(shares / np.maximum(shares.sum(1, keepdims=True), 1))
            own = hashes[first:last]
            _, new = np.unique(own ^ mix(home.astype(np.uint64)), return_index=True)
            again = (own[1:] == own[:-1]) & (home[1:] == home[:-1])
            full = np.maximum(size, 1)
            out[:, 256] = np.bincount(home[new], minlength=len(out)) / full
            out[:, 257] = np.bincount(home[1:][again], minlength=len(out)) / full
            out[:, 258] = np.minimum(np.bincount(home, (words.ends - words.starts)[first:last], len(out)) / full, 50) / 10
            out[:, 259] = size / PASSAGE
        yield text_of[low:high], out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _encode(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Code, both halves of the gate, and attention before normalising, of scaled features."""
    code = np.tanh(x @ w["code"] + w["code_bias"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    return code, view, gate, (view * gate) @ w["attention"]


def _pool(attention: np.ndarray, heads: np.ndarray, bag: np.ndarray) -> np.ndarray:
    """Weights of passages that sum to one in every document."""
    weight = np.exp(attention - np.maximum.reduceat(attention, heads)[bag])
    return weight / np.add.reduceat(weight, heads)[bag]


def train(bags: list[np.ndarray], labels: np.ndarray, rounds: int = 40, rate: float = 0.003, decay: float = 1e-4) -> Network:
    """Fit the network to bags of passage features by Adam on the log loss."""
    share = float(np.mean(labels)) if len(labels) else 0.5
    if len(set(labels)) < 2:
        return Network(share)
    every = np.concatenate(bags)
    # Rare bytes keep a small scale of their own, or a single one would outweigh everything.
    mean, spread = every.mean(0), np.maximum(every.std(0), 0.02)
    bags = [(b - mean) / spread for b in bags]
    rng = np.random.default_rng(11)
    w = {"code": rng.normal(size=(WIDTH, HIDDEN)) / np.sqrt(WIDTH), "code_bias": np.zeros(HIDDEN), "view": rng.normal(size=(HIDDEN, GATES)) / np.sqrt(HIDDEN),
         "gate": rng.normal(size=(HIDDEN, GATES)) / np.sqrt(HIDDEN), "attention": np.zeros(GATES), "out": rng.normal(size=HIDDEN) / np.sqrt(HIDDEN),
         "out_bias": np.array(np.log(share / (1 - share)))}
    first, second, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(rounds):
        order = rng.permutation(len(bags))
        for chosen in np.array_split(order, -(-len(bags) // 64)):
            x = np.concatenate([bags[i] for i in chosen])
            size = np.array([len(bags[i]) for i in chosen])
            bag, heads = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
            code, view, gate, attention = _encode(w, x)
            weight = _pool(attention, heads, bag)
            pooled = np.add.reduceat(weight[:, None] * code, heads)
            wrong = (_sigmoid(pooled @ w["out"] + w["out_bias"]) - labels[chosen]) / len(chosen)
            on_code = np.outer(wrong, w["out"])[bag]
            gain = (on_code * code).sum(1)
            on_attention = weight * (gain - np.add.reduceat(weight * gain, heads)[bag])
            both = on_attention[:, None] * w["attention"]
            on_view, on_gate = both * gate * (1 - view**2), both * view * gate * (1 - gate)
            inner = (weight[:, None] * on_code + on_view @ w["view"].T + on_gate @ w["gate"].T) * (1 - code**2)
            slope = {"code": x.T @ inner, "code_bias": inner.sum(0), "view": code.T @ on_view, "gate": code.T @ on_gate,
                     "attention": (view * gate).T @ on_attention, "out": pooled.T @ wrong, "out_bias": wrong.sum()}
            step += 1
            for k, g in slope.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                w[k] = w[k] - rate * (move + decay * w[k])
    return Network(share, mean, spread, w)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2000, most_passages: int = 32) -> Network:
    """Fit on at most ``per_label`` documents of each quality, 0 and 1.

    The choice is by a hash of ``doc_id``; of a longer document ``most_passages`` passages at
    equal distances are learnt from. Both bounds hold what reaches the driver. Needs
    ``doc_id`` and ``text``, and labels with ``doc_id`` and ``quality``. If only one label
    occurs, every text gets it as its score; without labels the score is 0.5.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = known.filter("quality = 0").orderBy(*order).limit(per_label).unionByName(known.filter("quality = 1").orderBy(*order).limit(per_label))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, end, data, offsets in text_blocks(batch["text"], 200_000):
                found = list(passages(data, offsets))
                text_of, features = np.concatenate([t for t, _ in found]), np.concatenate([f for _, f in found])
                bags = np.split(features, np.searchsorted(text_of, np.arange(1, end - row)))
                kept = [b[np.unique(np.linspace(0, len(b) - 1, most_passages).astype(int))] for b in bags]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, end - row), "quality": batch["quality"].slice(row, end - row),
                                       "features": pa.array([b.tobytes() for b in kept], pa.binary())})
                row = end

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(encode, "doc_id long, quality int, features binary").collect())
    rows.sort()
    return train([np.frombuffer(r.features, np.float32).reshape(-1, WIDTH) for r in rows], np.array([r.quality for r in rows], float))


def score_block(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Scores of a block of texts."""
    if network.weights is None:
        return np.full(len(offsets) - 1, network.share)
    w, parts = network.weights, []
    for text_of, features in passages(data, offsets):
        code, _, _, attention = _encode(w, (features - network.mean) / network.spread)
        parts.append((text_of, code @ w["out"], attention))
    bag, vote, attention = map(np.concatenate, zip(*parts, strict=True))
    heads = np.searchsorted(bag, np.arange(len(offsets) - 1))
    return _sigmoid(np.add.reduceat(_pool(attention, heads, bag) * vote, heads) + w["out_bias"])


def score(network: Network, text: Column) -> Column:
    """Score of every text from 0 to 1, higher for better quality; null texts count as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[score_block(network, data, offsets) for _, _, data, offsets in text_blocks(texts, 1_000_000)]]))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)
