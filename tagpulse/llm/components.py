"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import large, stored


def _star(edges: DataFrame) -> DataFrame:
    """Each neighbour in ``edges`` (node, near) with the smallest member of its node's star."""
    hubs = edges.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("hub"))
    return edges.join(large(hubs), "node")


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links as (node, near) with near < node."""
    return df.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(
        "node <> near").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node reachable from it.

    Smallest nodes themselves are left out, as are links of a node to itself.
    Each step keeps the components and moves links towards their smallest
    node; it ends when a step changes nothing.
    """
    current, before = stored(_links(edges, "a", "b"), "links"), None
    while True:
        both = current.unionByName(current.select(F.col("near").alias("node"),
                                                  F.col("node").alias("near")))
        large = _links(_star(both).where("near > node"), "near", "hub")
        small = _star(large)
        moved = small.select("near", "hub").union(small.select("node", "hub"))
        current = stored(_links(moved, "near", "hub"), "links")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return current.select("node", F.col("near").alias("root"))
        before = state
