"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.storage import written


def _contract(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point every neighbour of a node at the smallest node of its neighbourhood.

    ``links`` holds each link once as (a, b) with a < b.  The large star uses
    all neighbours and moves the larger ones; the small star uses and moves
    the smaller ones and the node itself.
    """
    turned = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if not smaller_only:
        turned = turned.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    least = turned.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    joined = turned.join(least, "node")
    if smaller_only:
        moved = (joined.filter("other <> low").select(F.col("low").alias("a"), F.col("other").alias("b"))
                 .unionByName(least.select(F.col("low").alias("a"), F.col("node").alias("b"))))
    else:
        moved = joined.filter("other > node").select(F.col("low").alias("a"), F.col("other").alias("b"))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); root is the smallest node reachable.

    Each contraction is written to the shared scratch folder, so a lost
    executor repeats one step at most.  The steps end when the links no
    longer change, after about the logarithm of the longest chain.  Links of
    a node to itself are ignored.
    """
    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = written(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    before, now = None, state(links)
    while now != before:
        links = written(_contract(_contract(links, False), True), "links")
        before, now = now, state(links)
    return (links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()))
