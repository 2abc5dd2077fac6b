"""Customer activity measures: active, repeat, new and returning customers per group.

Lines are first reduced to one row per (group, customer) - the distinct orders of that
customer in the group - and only then joined to the customer cohorts on customer_id, so the
shuffle join sees customers, not lines.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.functions.arith import nullif_zero, safe_div
from lineledger.operators.measures import LABELS, Slicer, Star, join_groups


def customer_activity(star: Star, by: list[str], slicers: Iterable[Slicer],
                      new_window: Callable[[], tuple[Column, Column]],
                      returning_before: Column) -> DataFrame:
    """Per group: active_customers, orders (distinct), repeat_customers, new_customers, returning_customers.

    ``new_window`` gives (start, end) date columns over the group labels: a customer is new when
    the all-time first purchase falls inside it. ``returning_before``: first purchase strictly
    before this date makes a customer returning.
    """
    if by and all(LABELS.get(b, ("",))[0] == "dim_customer" for b in by):
        # Customer attributes (segment): reduce lines to distinct (customer, order) pairs first,
        # so the customer dimension - too large to broadcast in a big deployment - is joined to
        # pairs, not to every line.
        pairs = star.lines("fact_sales", [], slicers, columns=["customer_id", "order_id"]) \
            .select("customer_id", "order_id").distinct()
        attrs = star.table("dim_customer").select(
            "customer_id", *[F.col(LABELS[b][3]).alias(b) for b in by])
        lines = pairs.join(attrs, "customer_id", "left")
    else:
        lines = star.lines("fact_sales", by, slicers, columns=["customer_id", "order_id"])
    per_customer = lines.groupBy(*by, "customer_id").agg(F.count_distinct("order_id").alias("_orders"))
    cohorts = star.table("customer_cohorts").select("customer_id", "first_purchase_date")
    start, end = new_window()
    fp = F.col("first_purchase_date")
    known = F.col("customer_id").isNotNull()
    joined = per_customer.join(cohorts, "customer_id", "left")
    activity = joined.groupBy(*by).agg(
        nullif_zero(F.count_if(known)).alias("active_customers"),
        nullif_zero(F.count_if(known & (F.col("_orders") >= 2))).alias("repeat_customers"),
        nullif_zero(F.count_if(known & (fp >= start) & (fp <= end))).alias("new_customers"),
        F.count_if(known & (fp < returning_before)).alias("returning_customers"),
    )
    orders = lines.groupBy(*by).agg(nullif_zero(F.count_distinct("order_id")).alias("orders"))
    out = join_groups(activity, orders, by, "left")
    return out.withColumns({
        "orders_per_customer": safe_div(F.col("orders"), F.col("active_customers")),
        "repeat_rate": safe_div(F.col("repeat_customers"), F.col("active_customers")),
        "returning_pct": F.coalesce(safe_div(F.col("returning_customers"), F.col("active_customers")), F.lit(0.0)),
    })


def year_window(year: int) -> Callable[[], tuple[Column, Column]]:
    return lambda: (F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))


def month_window(year_month_col: str = "year_month") -> Callable[[], tuple[Column, Column]]:
    def window() -> tuple[Column, Column]:
        start = F.to_date(F.concat(F.col(year_month_col), F.lit("-01")))
        return start, F.last_day(start)
    return window
