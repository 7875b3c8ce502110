"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import Scratch


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a > b")


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest reachable node, for nodes that have a smaller one.

    ``edges`` has ids ``a`` and ``b``.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest; so paths shorten
    geometrically and end as stars.  A hub is reduced to one number before it
    is joined with its links, which the planner can split.  Each round is a
    written table; a lost executor costs one round.
    """
    links = scratch.write(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _links(both.join(_to_smallest(both), "a").filter("b > a"), "b", "smallest").distinct()
        large = scratch.write(large)
        hub = large.join(_to_smallest(large), "a")
        small = _links(hub, "b", "smallest").unionByName(_links(hub, "a", "smallest")).distinct()
        scratch.drop(links)
        links = scratch.write(small)
        scratch.drop(large)
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
