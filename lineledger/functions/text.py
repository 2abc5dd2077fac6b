"""Text standardisation and canonical matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of the United States that fold to the key 'USA' (exact, case-sensitive).
US_SPELLINGS = ("EE. UU.", "EE.UU.", "EE UU", "ESTADOS UNIDOS", "Estados Unidos", "United States", "USA")


def standardize(c: Column) -> Column:
    """Strip leading/trailing whitespace and squeeze inner whitespace runs to one space."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    # Most texts are tidy, so one search saves them both replacements.
    return F.when(c.rlike(r"^\s|\s$|\s\s|[^\S ]"), F.regexp_replace(trimmed, r"\s+", " ")).otherwise(c)


def canonical_key(c: Column, null_as_empty: bool = False) -> Column:
    """Keep Unicode letters, digits and spaces, squeeze spaces, uppercase (no second trim)."""
    kept = F.regexp_replace(c, r"[^\p{L}\p{N} ]", "")
    key = F.upper(F.when(c.rlike(r"[^\p{L}\p{N} ]|  "), F.regexp_replace(kept, r" +", " ")).otherwise(c))
    return F.coalesce(key, F.lit("")) if null_as_empty else key


def canonical_country_key(c: Column) -> Column:
    """canonical_key, except the known US spellings become 'USA'."""
    return F.when(c.isin(*US_SPELLINGS), F.lit("USA")).otherwise(canonical_key(c))
