"""Connected components of an undirected graph, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.config import reliable_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (longs ``a, b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round
    roughly halves the distances and leaves at most as many edges as before, so
    a long chain takes few rounds. Rounds are cut by reliable checkpoints.
    Edges with a null end are ignored; an edge from a node to itself adds the
    node.
    """
    reliable_checkpoints(edges.sparkSession)
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()) != before:
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a != b").distinct().checkpoint()
    return (nodes.join(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")), "node", "left")
            .select("node", F.coalesce("m", "node").alias("component")))
