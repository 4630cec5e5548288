"""Whitening of embeddings by their leading principal components.

The eigenvectors of the covariance come from spectral divide and conquer: the polar factor
of the shifted matrix separates the eigenvalues above the shift from those below, and each
invariant subspace is split again until single components remain. The factor is found by
dynamically weighted Halley steps (Nakatsukasa and Higham, 2013).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from reviewlake.llm.vectors import matrix, most_common_length

STEPS = 256  # whole steps that a component of 1 is divided into
LOTS = 256  # groups in which partial sums are added before the last sum
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    x, low, eye = a / np.linalg.norm(a), EPS, np.eye(len(a))
    while abs(1 - low) > 4 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        x = (x + x.T) / 2
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces with larger and with smaller eigenvalues; None if all are equal."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / size
    if spread <= EPS * np.linalg.norm(a):
        return None
    start = np.random.default_rng(3).normal(size=(size, size))
    # Any shift less than ``spread`` from the mean has eigenvalues on both sides. One that is
    # an eigenvalue itself gives no projector, so the next is tried.
    for shift in mean + spread * np.arange(size + 1) / (size + 1):
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        count = round(np.trace(above))
        if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            basis = start
            for _ in range(2):
                basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :count], basis[:, count:] - above @ basis[:, count:]]))
            return basis[:, :count], basis[:, count:]
    return None


def leading_eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    halves = _halves(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in halves:
        if count > 0:
            inner = basis.T @ a @ basis
            found, turned = leading_eigenvectors((inner + inner.T) / 2, count)
            values.append(found)
            vectors.append(basis @ turned)
            count -= len(found)
    return np.concatenate(values), np.hstack(vectors)


def _steps(vector: Column) -> Column:
    """Components as whole numbers of steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def _covariance(rows: DataFrame, column: str, count: int, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Covariance of vectors less ``centre``, projected on the columns of ``turn``."""
    width = turn.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = (matrix(batch[column], len(centre)) - centre) @ turn
            total += x.T @ x
        lot = TaskContext.get().partitionId() % LOTS
        yield pa.record_batch({"line": np.arange(width), "lot": np.full(width, lot), "cells": pa.array(list(total))})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"line": table["line"][:1], "lot": table["lot"][:1], "cells": pa.array([matrix(table["cells"], width).sum(0)])})

    shape = "line long, lot long, cells array<double>"
    lots = rows.select(column).mapInArrow(partial, shape).groupBy("line", "lot").applyInArrow(add, shape)
    lines = lots.groupBy("line").applyInArrow(add, shape).collect()
    return np.array([r.cells for r in sorted(lines)]).reshape(width, width) / count


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Leading whitened components of every vector.

    Components are cut to whole steps of 1/256 first. Mean and covariance are those of the
    distinct vectors, so that copies have no weight. Returns per vector and component, from
    1 by falling variance: (vec_id, component, n, deviation, whitened, explained,
    identity_error). ``n`` is the number of distinct vectors and ``deviation`` the exact sum
    of squares of n times the vector less their sum, null where a long can't hold it;
    ``explained`` is the component's share of the variance. ``identity_error`` is measured
    over the distinct vectors after whitening.

    Vectors that are null or empty, hold null or non-finite entries or have another length than most
    are left out, as are components whose variance is zero or lost in rounding; if all vectors
    are equal there are no rows. Repeated rows and rows without an id are whitened like any other. Needs ``vec_id``
    and ``embedding``.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    good = vectors.filter(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False))).select("vec_id", _steps(F.col("embedding")).alias("x"))
    width = most_common_length(good, "x")
    good = good.filter(F.size("x") == width)
    distinct = good.select("x").distinct().checkpoint()
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("s")).collect()
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return vectors.sparkSession.createDataFrame([], shape)
    n, total = sums[0].n, [int(r.s) for r in sorted(sums)]
    centre = np.array([s / n for s in total])
    covariance = _covariance(distinct, "x", n, centre, np.eye(width))
    values, turn = leading_eigenvectors(covariance, min(components, width))
    some = values > 100 * EPS * width * max(np.trace(covariance), EPS)
    values, turn = values[some], turn[:, some] / np.sqrt(values[some])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], shape)
    error = float(np.abs(_covariance(distinct, "x", n, centre, turn) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            cells = batch["x"].flatten().to_numpy().reshape(len(batch), width)
            far = n * int(np.abs(cells.astype(float)).max(initial=0)) + max(map(abs, total))
            exact = np.int64 if width * far * far < 2**62 else object
            deviation = ((n * cells.astype(exact) - np.array(total, exact))**2).sum(1)
            deviation = pa.array([int(d) if d < 2**63 else None for d in deviation], pa.int64())
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(each), "component": pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()),
                "n": np.full(len(each), n), "deviation": deviation.take(each), "whitened": ((cells - centre) @ turn).reshape(-1),
                "explained": np.tile(explained, len(batch)), "identity_error": np.full(len(each), error)})

    return good.mapInArrow(project, shape)
