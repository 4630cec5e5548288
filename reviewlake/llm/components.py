"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize


def _least(links: DataFrame, at: str, other: str) -> DataFrame:
    """Per node its smallest neighbour (combined before the shuffle, so hubs are no burden)."""
    return links.groupBy(F.col(at).alias("hub")).agg(F.min(other).alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.join(_least(both, "a", "b"), F.col("a") == F.col("hub")).filter("b > a")
    return joined.select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    joined = links.join(_least(links, "a", "b"), F.col("a") == F.col("hub"))
    hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
    return hung.unionByName(joined.select("a", F.col("least").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link to another one.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links of a node to
    itself do not matter, and links with a null end are ignored. Returns (node,
    component), where the component's own smallest node is left out: it stands for
    itself. Works by alternating stars, in a number of rounds that grows with the
    logarithm of the longest chain; each round is cut off at the shared checkpoint.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)))
        state, before = _state(links), state
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
