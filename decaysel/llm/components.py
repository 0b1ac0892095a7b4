"""Connected components of a links table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.plans.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for each linked node.

    Alternates two steps until nothing changes: every node passes the
    smallest of its neighbours to its larger neighbours, then to its smaller
    ones.  Each link ends up pointing at the smallest node of its component
    after a number of passes that grows with the logarithm of the largest
    component.  Each pass groups by node with map-side minima, holds no
    neighbour lists, and is written to the checkpoint folder.  Repeated
    links and links of a node to itself change nothing; no links give an
    empty result.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    size = _signature(edges)
    while size[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = larger.where("u > v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(least, "u")
        edges = materialize(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
        )
        now = _signature(edges)
        if now == size:
            break
        size = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the set of links does (up to a hash collision)."""
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]
