"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgeflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph given by ``links`` (a, b: long).

    Returns (node, component), the component being its smallest node, for
    every node that has a link.  Each step first ties a node's larger
    neighbours to its smallest one and then all its smaller neighbours, which
    turns every component into a star in about log(n) steps.  Both use
    aggregates and joins only, so a node with very many links is no burden
    for a single task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a")
        tied = (near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        seen = Observation()
        edges = stored(tied.observe(seen, F.count(F.lit(1)).alias("n"),
                                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")), "links")
        if seen.get == state:
            break
        state = seen.get
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found`` (node, component) after further ``links`` (a, b) have joined some of them.

    Only the components that a link touches are worked through again.
    """
    links = stored(links, "remaining")
    if links.isEmpty():
        return found
    of = lambda s: found.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}"))
    joined = connected_components(links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    wider = joined.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    return (found.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
            .unionByName(joined.join(found, "node", "left_anti")))
