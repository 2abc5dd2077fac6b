"""Discount bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount band rows: key, label, lower bound (exclusive, except band 1), upper bound (inclusive).
DISCOUNT_BANDS = [
    (1, "0% (No Discount)", 0.00, 0.00),
    (2, ">0% to 5%", 0.00, 0.05),
    (3, ">5% to 10%", 0.05, 0.10),
    (4, ">10% to 15%", 0.10, 0.15),
    (5, ">15% to 20%", 0.15, 0.20),
    (6, ">20% to 25%", 0.20, 0.25),
]


def discount_band(rate: Column) -> Column:
    """Band key of a discount rate rounded to 4 places; out of range or NULL gives NULL."""
    r = F.round(rate, 4)
    expr = F.when(r == 0, F.lit(1))
    for key, _label, low, high in DISCOUNT_BANDS[1:]:
        expr = expr.when((r > low) & (r <= high), F.lit(key))
    return expr.cast("bigint")
