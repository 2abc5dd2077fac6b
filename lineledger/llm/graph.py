"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineledger.llm.tables import Versions


def _edges(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.greatest(high, low).alias("u"), F.least(high, low).alias("v")).where("u != v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge; the component is the smallest node reachable.

    Edges with a null end are left out. Both steps attach neighbours to the smallest one; a hub's
    minimum is aggregated before the shuffle and its edges are joined back, never gathered in one row.
    The number of steps grows with the logarithm of the longest path.
    """
    versions = Versions(edges.sparkSession, "edges")
    current = versions.following(_edges(edges.select(left, right).dropna(), left, right))
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _edges(both.join(least, "u").where("v > u"), "v", "m")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
        current = versions.following(_edges(small, "v", "m"))
        before, state = state, current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before == state:
            break
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
