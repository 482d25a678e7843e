"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stitchwork.llm import corpus


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b. Returns one row per linked node: node, component (the
    component's smallest node).

    Alternates two steps until nothing moves: every node's larger neighbours are hung on its
    smallest neighbour, then every node with its smaller neighbours is. Chains shorten by about
    half each time, and neighbourhoods are only ever reduced to their minimum, never gathered.
    Each pass is written to the shared folder, so a lost executor does not replay earlier ones.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node <> low").distinct()
    edges = corpus.keep_table(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        hung = (both.join(least, "node").where("low > node")
                .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        edges = (hung.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(least.withColumnRenamed("least", "low")).distinct())
        edges = corpus.keep_table(edges, "links")
        moved = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if moved == state:
            roots = edges.select(F.col("low").alias("node")).distinct().withColumn("low", F.col("node"))
            return edges.unionByName(roots).withColumnRenamed("low", "component")
        state = moved
