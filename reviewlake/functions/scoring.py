"""Scoring arithmetic on factor arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def mf_logit(p: Column, q: Column, user_bias: Column, item_bias: Column, global_bias: Column) -> Column:
    """p·q + b_u + b_i + b, the matrix-factorization logit."""
    return dot(p, q) + user_bias + item_bias + global_bias
