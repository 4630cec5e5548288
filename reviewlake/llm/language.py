"""Language identification with character language models.

One interpolated Kneser-Ney model per language over letters and word gaps. For every
order the n-grams of all languages are kept as one sorted array of keys with a column
of log-probabilities per language, so a text is scored by binary searches over arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.naming import unused
from reviewlake.llm.words import text_blocks

ORDER = 4
GAP = 32  # what stands for everything between words
LAST = np.uint64(0xFFFF)
UNKNOWN = 1 / 65536  # probability of a character that a language lacks
SLICE = 1 << 16  # characters scored at once
EVIDENCE = 50  # characters that the score takes as independent evidence at most
COMMON = 0.95  # share of the calibration texts that certainly are in their language
MARGIN = 4.5  # standard errors by which accepted text may exceed the loss of these
UNDETERMINED = "und"


class Level(NamedTuple):
    """n-grams of one order: log-probabilities, and what a context passes on to the lower order."""

    grams: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    passed: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]  # by order, from 1
    floor: float  # log-probability of a character that no language has
    fold: np.ndarray  # code point to lower-case letter or GAP
    usual: tuple[float, float]  # loss per character of known text, and its spread from one character to the next
    limit: float  # largest standardised loss of accepted text


def fold_table() -> np.ndarray:
    """Lower-case form of every letter by code point; GAP for all other characters."""
    table = np.full(0x110000, GAP, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single gaps of a block of texts, and where each text begins in them."""
    codes = fold[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    begins = np.zeros(len(codes) + 1, bool)
    begins[chars] = True
    keep = codes != GAP
    keep[1:] |= (codes[:-1] != GAP) & ~begins[1:-1]
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[chars]


def gram_keys(codes: np.ndarray, place: np.ndarray, low: int, high: int) -> np.ndarray:
    """For characters low..high, the ORDER characters that end there, 16 bits each, the last one lowest.

    ``place`` is each character's position in its text; texts are taken to begin after gaps.
    Letters beyond the first 65,536 code points are hashed to 16 bits.
    """
    out = codes[low:high].astype(np.uint64) & LAST
    for back in range(1, ORDER):
        own = np.full(high - low, GAP, np.uint64)
        skip = max(back - low, 0)
        own[skip:] = codes[low + skip - back:high - back]
        np.copyto(own, GAP, where=place[low:high] < back)
        out |= (own & LAST) << np.uint64(16 * back)
    return out


def _shortened(keys: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of n-gram keys."""
    return keys & np.uint64((1 << 16 * order) - 1)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def log_probabilities(model: Model, codes: np.ndarray, place: np.ndarray, low: int, high: int) -> np.ndarray:
    """Per character low..high and language, the log-probability after its ORDER - 1 predecessors."""
    keys = gram_keys(codes, place, low, high)
    at, known = _find(model.levels[-1].grams, keys)
    out = model.levels[-1].logp[at]
    left = np.flatnonzero(~known)
    out[left] = 0
    for order in range(ORDER, 0, -1):
        level, own = model.levels[order - 1], _shortened(keys[left], order)
        if order < ORDER:
            at, known = _find(level.grams, own)
            out[left[known]] += level.logp[at[known]]
            left, own = left[~known], own[~known]
        at, known = _find(level.contexts, own >> np.uint64(16))
        out[left[known]] += level.passed[at[known]]
    out[left] += model.floor
    return out


def _places(first: np.ndarray) -> np.ndarray:
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def _kneser_ney(keys: np.ndarray, wanted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order from 1, log-probabilities of the wanted n-grams and log-weights of their contexts."""
    lower = None
    for order, (grams, contexts) in enumerate(wanted, 1):
        # Below the highest order an n-gram counts once for each character that it follows.
        counted = keys if order == ORDER else np.unique(_shortened(keys, order + 1))
        seen, counts = np.unique(_shortened(counted, order), return_counts=True)
        ones, twos = (counts == 1).sum(), (counts == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        group, at = np.unique(seen >> np.uint64(16), return_inverse=True)
        totals = np.bincount(at, counts)
        found, known = _find(group, contexts)
        weight = np.where(known, discount * np.bincount(at)[found] / totals[found], 1.0)
        total = np.where(known, totals[found], np.inf)
        context_of = np.searchsorted(contexts, grams >> np.uint64(16))
        found, known = _find(seen, grams)
        p = np.where(known, np.maximum(counts[found] - discount, 0), 0) / total[context_of]
        p += weight[context_of] * (UNKNOWN if lower is None else lower[1][_find(lower[0], _shortened(grams, order - 1))[0]])
        lower = grams, p
        yield np.log(p), np.log(weight)


def train(samples: dict[str, list[str]], held: dict[str, list[str]]) -> Model:
    """Models of the sample texts by language; texts in ``held`` calibrate the rejection."""
    fold = fold_table()
    languages = sorted(samples)

    def prepared(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [t.encode() for t in texts]
        codes, first = letters(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64), fold)
        return codes, _places(first)

    texts = [prepared(samples[x]) for x in languages]
    keys = [gram_keys(codes, place, 0, len(codes)) for codes, place in texts]
    wanted = []  # n-grams and contexts of all languages, by order
    for order in range(1, ORDER + 1):
        grams = np.unique(_shortened(np.concatenate(keys), order))
        wanted.append((grams, np.unique(grams >> np.uint64(16))))
    columns = [list(_kneser_ney(k, wanted)) for k in keys]
    levels = [Level(grams, np.stack([c[k][0] for c in columns], 1), contexts, np.stack([c[k][1] for c in columns], 1))
              for k, (grams, contexts) in enumerate(wanted)]
    model = Model(languages, levels, float(np.log(UNKNOWN)), fold, (0.0, 1.0), np.inf)
    losses, sizes, swings = [], [], []
    for texts_held in held.values():
        for text in texts_held:
            codes, place = prepared([text])
            if (codes != GAP).any():
                logs = log_probabilities(model, codes, place, 0, len(codes))
                best = logs[:, logs.mean(0).argmax()]
                losses.append(-best.mean())
                sizes.append(len(codes))
                swings.append(best.std())
    if not losses:
        return model
    # Medians and a quantile, as some labelled texts are no prose or carry a wrong label.
    usual = float(np.median(losses)), float(np.median(swings)) or 1.0
    excess = (np.array(losses) - usual[0]) * np.sqrt(np.minimum(sizes, EVIDENCE)) / usual[1]
    return model._replace(usual=usual, limit=max(float(np.quantile(excess, COMMON, method="lower")), 0.0) + MARGIN)


def fit(docs: DataFrame, per_language: int = 400, longest: int = 20_000) -> Model | None:
    """Fit on labelled rows: per language, ``per_language`` texts of at most ``longest`` characters.

    The bounds hold what reaches the driver to that many texts per language; the choice
    is by a hash of ``doc_id``. One text in five is kept for calibration. Needs ``doc_id``,
    ``text`` and ``lang``; rows where any is null teach nothing. Without any labelled text
    with letters there is no model, and every text is undetermined.
    """
    usable = docs.filter("lang is not null and doc_id is not null").filter(F.length("text").between(1, longest))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select(F.col("doc_id").alias("chosen_id"), "lang", turn.alias("turn")).filter(F.col("turn") <= per_language)
    rows = (usable.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
            .select("lang", "turn", "text").collect())
    samples: dict[str, list[str]] = {}
    held: dict[str, list[str]] = {}
    for lang, turn_, text in sorted(rows):
        (held if turn_ % 5 == 0 else samples).setdefault(lang, []).append(text)
    if not any(c.isalpha() for texts in samples.values() for t in texts for c in t):
        return None
    return train({k: v for k, v in samples.items() if any(c.isalpha() for t in v for c in t)}, held)


def score_block(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language, score, whether accepted, and whether there is a letter, of a block of texts."""
    codes, first = letters(data, offsets, model.fold)
    n, place = len(offsets) - 1, _places(first)
    text_of = np.repeat(np.arange(n), np.diff(first))
    sums = np.zeros((n, len(model.languages)))
    for low in range(0, len(codes), SLICE):
        high = min(low + SLICE, len(codes))
        logs = log_probabilities(model, codes, place, low, high)
        heads = np.flatnonzero(np.diff(text_of[low:high], prepend=-1))
        sums[text_of[low + heads]] += np.add.reduceat(logs, heads)
    size = np.maximum(np.diff(first), 1)
    mean = sums / size[:, None]
    best = mean.argmax(1)
    top = mean[np.arange(n), best]
    score = 1 / np.exp((mean - top[:, None]) * np.minimum(size, EVIDENCE)[:, None]).sum(1)
    loss, spread = model.usual
    some = np.bincount(text_of[codes != GAP], minlength=n) > 0
    return best, score, (-top - loss) * np.sqrt(np.minimum(size, EVIDENCE)) / spread <= model.limit, some


def guess(model: Model | None, text: Column) -> Column:
    """Struct (lang, score, accepted) for a column of texts.

    The language is the one with the lowest loss per character, with a score from 0 to 1.
    Texts that are null or have no letter are ``und``, with score 0 and not accepted. Also
    not accepted are texts that fit none of the languages. Ties go to the language that
    sorts first.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for texts in batches:
            parts = [(np.zeros(0, object), np.zeros(0), np.zeros(0, bool))]
            for _, _, data, offsets in text_blocks(texts, 1_000_000):
                best, score, fits, some = score_block(model, data, offsets)
                parts.append((np.where(some, names[best], UNDETERMINED), np.where(some, score, 0.0), fits & some))
            lang, score, accepted = map(np.concatenate, zip(*parts, strict=True))
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "lang string, score double, accepted boolean")(text)


def keep_known_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Documents whose language is identified, with ``lang`` set to it; rejected ones go."""
    own = unused(docs, "guess")
    seen = docs.withColumn(own, guess(model, F.col("text"))).filter(F.col(own)["accepted"])
    return seen.select(*[F.col(own)["lang"].alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns])
