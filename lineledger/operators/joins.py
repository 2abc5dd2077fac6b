"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup we hint as a broadcast; anything bigger is left to the planner (sort-merge or
# AQE's runtime broadcast) so a dimension that grows with the data never floods executors.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only if it has at most ``max_rows`` rows (checked, reading at most max_rows + 1)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
