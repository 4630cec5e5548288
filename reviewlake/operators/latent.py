"""Latent dimensions of a term table: the directions in which its rows differ most.

The rows' products with each other are never formed. Each task adds up the products of its
terms, a table of terms by terms; their sum has the right singular vectors of the whole table
as eigenvectors. Its size depends on the vocabulary alone, so the driver may decompose it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reviewlake.functions.workers import ship_by_value

ship_by_value(sys.modules[__name__])


def term_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum of every vector's outer product with itself, ``size`` by ``size``."""
    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                total += rows.T @ rows
        if total.any():
            yield pd.DataFrame({"term": np.arange(size), "products": list(total)})

    def over_tasks(of_term: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"term": of_term["term"].iloc[:1], "products": [np.sum(of_term["products"].to_numpy(), axis=0)]})

    shape = "term int, products array<double>"
    sums = vectors.select("vector").mapInPandas(within_task, shape).groupBy("term").applyInPandas(over_tasks, shape)
    found = np.zeros((size, size))
    for row in sums.toLocalIterator():
        found[row["term"]] = row["products"]
    return found


def latent_vectors(vectors: DataFrame, key: str, size: int, dimensions: int = 50) -> DataFrame:
    """(key, vector): each row in the ``dimensions`` that keep most of the table, at unit length.

    The dot product of two rows is the cosine of their rows in the nearest table of that rank.
    A row that has no part in these dimensions gets the zero vector.
    """
    _, directions = np.linalg.eigh(term_products(vectors, size))
    directions = directions[:, ::-1][:, :dimensions]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy()) @ directions
                length = np.linalg.norm(rows, axis=1, keepdims=True)
                yield pd.DataFrame({key: batch[key], "vector": list(np.where(length > 1e-9, rows / np.maximum(length, 1e-9), 0.0))})

    return vectors.select(key, "vector").mapInPandas(project, f"`{key}` string, vector array<double>")
