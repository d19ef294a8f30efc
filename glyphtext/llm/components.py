"""Connected components of a large graph, by edges alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.session import land

EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node: the root is the smallest node it can reach.

    ``edges`` has two comparable columns ``a`` and ``b``, in any order, repeated
    or not. Every round links each node's larger neighbours, then its smaller
    ones, to the smallest of all, until only stars are left. That takes about as
    many rounds as the logarithm of the longest path. Minima are aggregated
    before the shuffle and landed, so joins on a node with very many neighbours
    can be split.
    """
    both = lambda e: e.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(e.select(F.col("low"), F.col("high")))
    current = land(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    sign = _signature(current)
    # Rounds don't add edges, so the first count says how many tasks are worth starting.
    kept = lambda df: land(df.coalesce(1 + sign[0] // EDGES_PER_TASK), "edges")
    while sign[0]:
        smallest = kept(both(current).groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")))
        large = both(current).join(smallest, "node").where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = kept(large.distinct())
        smallest = kept(large.groupBy("high").agg(F.min("low").alias("least")))
        small = large.join(smallest, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        current = kept(small.unionAll(smallest.select("high", F.col("least").alias("low"))).distinct())
        before, sign = sign, _signature(current)
        if sign == before:
            break
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
        current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("high", "low")), F.lit(0))).first())
