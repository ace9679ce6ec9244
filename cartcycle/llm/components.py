"""Connected components of a graph that only the executors hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links between longs ``a`` and ``b``: each node with a smaller one in reach, and the smallest.

    Returns (node, root). Every pass ties all larger neighbours of a node to its
    smallest neighbour, then all smaller ones, so paths shorten until each
    component is a star around its smallest node. The links of a pass are written
    to the shared folder, which keeps the lineage short.
    """
    links = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.expr("CAST(xxhash64(a, b) AS DECIMAL(20))"))).first()
        if now == before or not now[0]:
            return links.selectExpr("a AS node", "b AS root")
        before = now
        both = links.union(links.selectExpr("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        larger = both.join(nearest, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(nearest, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        links = stored(smaller.union(nearest.selectExpr("a", "m")).distinct(), "links")
