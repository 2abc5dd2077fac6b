"""Null-safe arithmetic used by measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(a: Column, b: Column) -> Column:
    """a / b as double; NULL when b is 0 or NULL (never an error)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def nullif_zero(c: Column) -> Column:
    """A count over no rows is blank, not zero."""
    return F.when(c != 0, c)
