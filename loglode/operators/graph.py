"""Connected components of an edge table by alternating large-star and small-star rounds.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond" (SoCC 2014).  Each round is a few joins
and grouped minimums; the edge table is checkpointed every round so lineage
stays short and a lost executor costs one round.  The loop stops when the
graph has become a set of stars around each component's smallest node,
never at a fixed round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are re-linked to the smallest node of its neighbourhood."""
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = sym.join(low, "u").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-linked to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(low, "a")
    own = linked.select("a", F.col("m").alias("b"))
    peers = linked.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return own.unionByName(peers).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: component = smallest node id reachable through the edges.

    Only nodes that appear in some edge are returned; isolated nodes are
    their own component.  Each round refers to the previous edge table
    several times, so the table is checkpointed every round; otherwise the
    query plan would grow geometrically with the rounds.
    """
    e = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()
    e = cut_lineage(e)
    while True:
        e = cut_lineage(_small_star(_large_star(e)))
        # Converged when every child has one parent and no parent is itself a child: a set of stars.
        children = e.groupBy("a").agg(F.count("*").alias("parents"))
        single = children.where("parents > 1").isEmpty()
        if single and e.select(F.col("b").alias("a")).join(children, "a", "left_semi").isEmpty():
            break
    centres = e.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    members = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(centres)
