"""Seeded pseudo-random order that any SQL engine with md5 can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Values of seeded_hash lie in [0, HASH_LIMIT).
HASH_LIMIT = 1 << 60


def seeded_hash(seed: int | str, *cols: Column) -> Column:
    """A non-negative 60-bit integer from md5 of ``seed:col1:col2...``.

    Ordering rows by it gives a uniform pseudo-random permutation that depends only
    on the seed and the key values, never on partitioning or arrival order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, *cols: Column) -> Column:
    """A pseudo-random double in [0, 1) from the same md5 hash."""
    return seeded_hash(seed, *cols).cast("double") / F.lit(float(1 << 60))
