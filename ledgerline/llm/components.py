"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node ``id`` that occurs in ``edges(a, b)`` the smallest node it can reach.

    Alternates two steps that hook each node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes.  Each step is an
    aggregation and a join, so a node with very many neighbours is spread over tasks.  Every
    result is written to the shared folder; a lost executor costs one step at most.
    Columns: ``id``, ``component_id``.  Loops and repeated edges change nothing.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "graph")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "graph")
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b"))
        edges = stored(larger.distinct(), "graph")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "graph")
        smaller = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", F.col("m").alias("b"))).where("a > b"))
        edges = stored(smaller.distinct(), "graph")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(edges.select(F.col("b"), F.col("b")).distinct()))
