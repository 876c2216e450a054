"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import session


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of a link but the roots themselves.

    ``links`` has two columns ``a`` and ``b`` of one sortable type. Each step points nodes at
    smaller ones and keeps the components, so stars around their smallest nodes
    remain after a logarithmic number of steps. A step's result is checkpointed,
    and its stars are compared with the last step's by count and hash total.
    """
    stars = session.cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                             F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        larger = _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), "least")
        down = larger.select("node", F.col("least").alias("other"))
        # Each node and what it points at now point at the smallest of them.
        moved = _towards_smallest(down)
        stars = session.cut_lineage(
            moved.select(F.col("other").alias("node"), F.col("least").alias("root"))
            .union(moved.select("node", "least")).where("node <> root").distinct())
        now = stars.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return stars
        before = now


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair with the smallest of the node and all its partners: a partial minimum joined back, so a hub is split."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")
