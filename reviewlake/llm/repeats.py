"""Remove passages that repeat across documents, by recompression of the word sequences.

Recompression replaces pairs of neighbouring symbols by new symbols, round by round,
where a symbol's name depends on its content alone. Equal passages are therefore parsed
alike except for at most one symbol at either edge per round, and what they have in
common shows as equal high-level symbols. Names are hashes of their two parts, which
makes them globally consistent without a dictionary that would have to be shuffled.
A run of one symbol never pairs with itself (a symbol is either a left or a right
part within a round), so runs of different lengths are parsed alike too.

Every window of ``window`` words is filed under one high-level symbol inside it, chosen
by the window's own content. Spark brings equal symbols together and compares the
hashes of their windows at equal distances from the symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.words import mix, range_hashes, split_words, text_blocks, word_hashes

ROUNDS = 3
MIN_WINDOW = 23  # each round leaves at least (n - 2) / 2 symbols of n that the window alone decides

_FILED = "symbol long, doc_id long, start int, skew int, windows array<long>, known int"


def _pair_rounds(symbols: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after all rounds, their first words, and for every word boundary how far the
    symbols that only depend on what lies right (left) of it reach towards it."""
    n = len(symbols)
    at = np.arange(n + 1)  # boundaries between symbols, as word positions
    inner_start, inner_end = np.arange(n + 1), np.arange(n + 1)
    for r in range(ROUNDS):
        left = (mix(symbols + np.uint64(r + 1)) & np.uint64(1)).astype(bool)
        # A right part at the start of a passage may pair with what stands before it, and a
        # left part at its end with what follows: both drop out of the passage's own symbols.
        step = np.arange(n + 1)
        step[at[:-1]] = np.where(left, at[:-1], at[1:])
        inner_start = step[inner_start]
        step[at[1:]] = np.where(left, at[:-1], at[1:])
        step[0] = 0
        inner_end = step[inner_end]
        joined = np.zeros(len(symbols), bool)
        joined[:-1] = left[:-1] & ~left[1:] & (text_of[at[:-2]] == text_of[at[1:-1]])
        absorbed = np.zeros(len(symbols), bool)
        absorbed[1:] = joined[:-1]
        heads = np.flatnonzero(joined)
        named = symbols.copy()
        named[heads] = mix(symbols[heads] * np.uint64(0x9FB21C651E98DF25) + mix(symbols[heads + 1] ^ np.uint64(r + 1)))
        symbols = named[~absorbed]
        at = np.append(at[:-1][~absorbed], n)
    return symbols, at, inner_start, inner_end


def _range_minima(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest key in keys[low:high] for every pair (low < high)."""
    length = high - low
    level = np.frexp(length)[1] - 1
    out = np.empty(len(low), np.uint64)
    table, width = keys, 1
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            table = np.minimum(table[:-width], table[width:])
            width *= 2
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[low[here]], table[high[here] - width])
    return out


def _file_windows(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray, window: int) -> pa.RecordBatch | None:
    """Windows of a block of documents, filed under their symbols.

    Windows that already occur in a document of the block with a smaller id are settled
    here (``known`` counts them from ``start`` on); a passage that very many documents
    share thus reaches Spark's shuffle once per block, not once per document.
    """
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    if not len(text_of) or counts.max() < window:
        return None
    text_of = np.append(text_of, len(counts))
    starts = np.flatnonzero(text_of[:-window] == text_of[window - 1:-1]) if len(hashes) >= window else []
    symbols, at, inner_start, inner_end = _pair_rounds(hashes, text_of)
    low = np.searchsorted(at, inner_start[starts])
    high = np.searchsorted(at, inner_end[starts + window])
    # The smallest hash decides; the leftmost of equal ones, by the position in the low bits.
    spot = np.uint64(0xFFFFFFFF)
    order = (mix(symbols ^ np.uint64(99)) & ~spot) | np.arange(len(symbols), dtype=np.uint64)
    chosen = (_range_minima(order, low, high) & spot).astype(np.int64)
    names = range_hashes(hashes, starts, starts + window)

    doc = ids[text_of[starts]]
    by_name = np.lexsort((doc, names))
    same = np.zeros(len(starts), bool)
    sorted_names, sorted_docs = names[by_name], doc[by_name]
    same[1:] = sorted_names[1:] == sorted_names[:-1]
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(starts))))
    known = np.empty(len(starts), bool)
    known[by_name] = sorted_docs != sorted_docs[leader]

    # Neighbouring windows with the same symbol (or all settled) make one row.
    breaks = np.ones(len(starts), bool)
    breaks[1:] = ((np.diff(starts) != 1) | (known[1:] != known[:-1]) | (np.diff(text_of[starts]) != 0)
                  | ((np.diff(chosen) != 0) & ~known[1:]))
    heads = np.flatnonzero(breaks)
    sizes = np.diff(np.append(heads, len(starts)))
    settled = known[heads]
    offsets = np.concatenate([[0], np.cumsum(np.where(settled, 0, sizes))]).astype(np.int32)
    values = names[~known].view(np.int64)
    begins = starts[heads] - first[text_of[starts[heads]]]
    symbol = np.where(settled, mix(starts[heads].astype(np.uint64)), symbols[chosen[heads]]).view(np.int64)
    return pa.record_batch({
        "symbol": symbol, "doc_id": doc[heads], "start": begins.astype(np.int32),
        "skew": (at[chosen[heads]] - starts[heads]).astype(np.int32),
        "windows": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
        "known": np.where(settled, sizes, 0).astype(np.int32)})


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Windows of ``window`` words that also occur in a document with a smaller ``doc_id``.

    Returns (doc_id, start, n): the n windows whose first words are start, start + 1, ...
    Texts that are null or shorter than the window have none.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"a window needs {MIN_WINDOW} words or more, so that it holds a symbol of its own")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                if (out := _file_windows(ids[row:end], word_hashes(words), words.first, window)) is not None:
                    yield out

    filed = docs.select("doc_id", "text").mapInArrow(file, _FILED)
    by_symbol = Window.partitionBy("symbol")
    shared = (filed.withColumn("least", F.min("doc_id").over(by_symbol)).withColumn("most", F.max("doc_id").over(by_symbol))
              .filter("known > 0 or least < most"))
    single = shared.select("symbol", "doc_id", "start", "skew", "known", F.posexplode_outer("windows").alias("i", "hash"))
    by_window = Window.partitionBy("symbol", F.col("skew") - F.coalesce("i", F.lit(0)), "hash", F.col("known") > 0)
    return (single.withColumn("least", F.min("doc_id").over(by_window)).filter("known > 0 or least < doc_id")
            .select("doc_id", (F.col("start") + F.coalesce("i", F.lit(0))).alias("start"), F.greatest("known", F.lit(1)).alias("n")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the words of windows that a document with a smaller id also has.

    Needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns doc_id,
    n_words, n_removed and ``kept_text``, the remaining words joined by one space. All
    windows are judged on the input. A null text has no words and an empty kept_text;
    of equal texts of ``window`` words or more, only the one with the smallest id keeps
    anything; repeats within one document stay. Documents without an id have no place in
    the order of ids: they stay whole and take nothing from others.
    """
    spans = (repeated_windows(docs.filter("doc_id is not null"), window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    joined = docs.select("doc_id", "text").join(spans.withColumnRenamed("doc_id", "repeated_id"),
                                                F.col("doc_id") == F.col("repeated_id"), "left")
    joined = joined.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.n").alias("ns"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts, ns in zip(batch["text"], batch["starts"], batch["ns"], strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                totals.append(len(words))
                if starts.is_valid:
                    low = starts.values.to_numpy()
                    high = low + ns.values.to_numpy() + window - 1
                    edges = np.subtract(*(np.bincount(np.minimum(x, len(words)), minlength=len(words) + 1) for x in (low, high)))
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(totals, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
