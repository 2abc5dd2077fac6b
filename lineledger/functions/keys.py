"""Hash surrogate keys for dimensions built without a lookup table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """XXH64 chained over the parts (seed 42), NULL taken as '', as signed decimal text.

    Spark's xxhash64 skips NULL inputs, so each part is coalesced to '' first; that keeps
    ('a', NULL, 'b') and ('a', 'b', NULL) apart.
    """
    return F.xxhash64(*[F.coalesce(p, F.lit("")) for p in parts]).cast("string")
