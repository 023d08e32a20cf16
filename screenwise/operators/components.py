"""Connected components of a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    Each round merges every node into its first neighbour, in an order that
    changes from round to round, and keeps only links between different
    merged nodes.  The links left shrink by a constant factor per round, also
    for long chains and for nodes with very many links.
    """
    spark = links.sparkSession
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    merged = spark.createDataFrame([], "node long, into long")
    rounds = 0
    while not edges.isEmpty():
        order = F.lit(random.Random(rounds).getrandbits(63))
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.col("a").bitwiseXOR(order), F.min(F.col("b").bitwiseXOR(order)))
        step = stored(near.groupBy("a").agg(first.bitwiseXOR(order).alias("to")), "merges")
        new = step.select(F.col("a").alias("node"), F.col("to").alias("into"))
        if rounds:
            old = merged.join(step, merged["into"] == step["a"], "left").select(
                "node", F.coalesce("to", "into").alias("into"))
            merged = stored(old, "merged")
        else:
            merged = new
        other = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = stored(
            edges.join(step, "a").join(other, "b")
            .select(F.col("to").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b").distinct(), "links")
        rounds += 1
    smallest = stored(merged.groupBy("into").agg(F.min("node").alias("component")), "smallest")
    return merged.join(smallest, "into").select("node", "component")
