"""Vectors in Arrow batches: which ones count, and their unit forms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all of them zero."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(ok & F.exists(vector, lambda x: x != 0), F.lit(False))


def most_common_length(vectors: DataFrame, column: str) -> int:
    """Components of most vectors; the smaller number on a tie, 0 if there are no vectors."""
    found = (vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first())
    return found["n"] if found else 0


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), width)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by the largest part first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
