"""Keyed upsert of the hand-kept spelling corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRECTION_KEYS = ["field", "bad_value"]


def upsert(target: DataFrame, updates: DataFrame, keys: list[str] = CORRECTION_KEYS
           ) -> tuple[DataFrame, DataFrame]:
    """Merge ``updates`` into ``target`` on ``keys``: update matches, insert new keys, delete nothing.

    Exact repeated update rows count once. A key whose updates disagree on any value is
    rejected: none of its rows apply (the target keeps its old row) and they are returned as
    the quarantine. Returns ``(merged, quarantine)``; applying the same batch twice is a no-op.
    """
    values = [c for c in updates.columns if c not in keys]
    distinct_updates = updates.distinct()
    conflicts = (
        distinct_updates.groupBy(*keys)
        .agg(F.count_distinct(F.struct(*values)).alias("n_values"))
        .filter(F.col("n_values") > 1)
        .select(*keys)
    )
    accepted = distinct_updates.join(conflicts, keys, "left_anti")
    quarantine = distinct_updates.join(conflicts, keys, "left_semi")
    kept = target.select(*keys, *values).distinct().join(accepted, keys, "left_anti")
    merged = kept.unionByName(accepted.select(*keys, *values))
    return merged, quarantine
