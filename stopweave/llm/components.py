"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopweave.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) of every node in links ``a``, ``b``; one row per ``node``.

    Alternates two steps until links no longer change: every node points its
    larger neighbours at its smallest one, then its smaller neighbours. Chains
    shrink to stars, and the table never grows. Each round is checkpointed, so a
    lost executor costs no more than that round. No links give no rows.
    """
    checkpoint_root(links.sparkSession)

    def star(pairs: DataFrame) -> DataFrame:
        """``pairs`` of node and neighbour: the neighbours, pointed at each node's smallest."""
        least = pairs.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
        return pairs.join(least, "node").select(F.col("next").alias("a"), F.col("low").alias("b"))

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.selectExpr("a as node", "b as next").union(links.selectExpr("b as node", "a as next"))
        large = star(both).where("a > b").distinct()
        small = large.selectExpr("a as node", "b as next")
        least = small.groupBy("node").agg(F.min("next").alias("low"))
        pointed = small.join(least, "node")
        links = (
            pointed.selectExpr("next as a", "low as b").union(least.selectExpr("node as a", "low as b")).where("a <> b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.selectExpr("a as node", "b as component").union(links.selectExpr("b as node", "b as component").distinct())
