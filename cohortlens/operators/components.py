"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps of Kiveris et al. (2014): every node's neighbours are
linked to the smallest node among them. The edge table never grows, and the number of rounds grows
with the logarithm of the longest path. Each round's edges are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.workspace import stored


def _to_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link all of each node's ``neighbours`` (u, v) to the smallest of them and the node."""
    # A minimum per node and a join, not a window: both split a node with very many neighbours.
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node on an edge.
    Edges with a NULL end are left out; a loop gives a component of one node."""
    ends = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    given = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component-edges")
    links, before = given.where("u > v"), None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large, large)
        links = stored(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct(),
            "component-links",
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
