"""Vectorised words of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, the split that ``bytes.split()`` makes as well. All functions
work on whole texts; ``text_blocks`` only decides how many whole texts are held in
arrays at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_701).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a block of texts: byte range of each in ``data``, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than there are texts


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, text offsets) for runs of whole texts.

    A block ends once it holds ``block_bytes``, so one longer text forms a block of its
    own. Null texts count as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte ranges of the words of texts that lie one after the other in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] |= inside[cuts + 1]
    closes[cuts - 1] |= inside[cuts]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every range; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    back = powers(pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word."""
    out = range_hashes(_BYTE_VALUES[words.data], words.starts, words.ends)
    # Sums of powers can cancel in very long words of a regular make; hash those apart.
    for i in np.flatnonzero(words.ends - words.starts > 256):
        out[i] = xxhash.xxh64_intdigest(words.data[words.starts[i]:words.ends[i]].tobytes(), 7)
    return out
