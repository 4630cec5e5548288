"""Rounding that does not depend on floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_round(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` after first rounding to 12 places,
    so sums taken in a different order (different partitioning, another engine)
    round the same way on exact half-way values."""
    return F.round(F.round(col, 12), places)
