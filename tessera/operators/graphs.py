"""Graphs given as edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import large, stage


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an edge list with columns ``a`` and ``b``.

    Nodes are of any type that can be ordered. Alternates two steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. Each turn is written to the shared folder, which keeps plans short and survives
    lost executors. Nodes without an edge to another node are left out.
    """
    def lowest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component-edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(large(lowest(both)), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = lowest(larger)
        smaller = larger.join(large(low), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stage(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "component-edges")
