"""Ranks over results that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTS_IN_BLOCK = 10_000


def rank_by_amount(df: DataFrame, amount: str, name: str) -> DataFrame:
    """Rank rows by a sum of money in whole cents: highest first, NULL last, equal sums alike, gaps after ties.

    Rows are counted per sum, and sums in blocks of a hundred units, so no task has to sort all rows.
    """
    cents = F.coalesce(F.round(F.col(amount) * 100).cast("long"), F.lit(-(1 << 62)))
    rows = df.withColumn("_cents", cents)
    sums = rows.groupBy("_cents").agg(F.count(F.lit(1)).alias("_n")).withColumn("_block", F.floor(F.col("_cents") / CENTS_IN_BLOCK))
    higher = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.groupBy("_block").agg(F.sum("_n").alias("_size")).select("_block", F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_above"))
    inside = Window.partitionBy("_block").orderBy(F.desc("_cents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sums.join(blocks, "_block").select("_cents", (1 + F.col("_above") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias(name))
    return rows.join(ranks, "_cents").drop("_cents")
