"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), where component
    is the smallest node that can be reached.

    Each pass ties every node's larger neighbours, then its smaller ones, to
    its smallest neighbour. Chains shrink by a constant factor per pass, every
    pass is written to the shared folder, and no node's neighbours are ever
    gathered: a hub costs rows, not memory. Links with a null end, and links
    of a node with itself, are ignored."""
    edges = keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("a is not null and b is not null and u > v").distinct(), "links")
    seen = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                                 F.col("m").alias("v")).distinct()
        edges = keep(smaller, "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
