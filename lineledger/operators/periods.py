"""Time intelligence over the calendar: to-date, rolling and prior-year windows.

Additive measures (net sales) are summed per calendar month or day first and then run
through window functions over the calendar - a table bounded by the number of days, not
by the data. Distinct order counts cannot be added across months; they are counted with
interval events per order (see ``rolling_order_counts``), linear in order-months. The generic
``over_period`` instead maps each line to the windows that hold it, which works for any
measure; ``operators/windows.py`` gives the common ones without copying lines.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.functions.arith import nullif_zero, safe_div
from lineledger.operators.measures import Scenario, Slicer, Star, Want, summarize
from lineledger.operators.windows import calendar_units, period_values, window_days


def month_index(month_sort: Column) -> Column:
    """yyyyMM -> consecutive month number (year * 12 + month - 1)."""
    return ((month_sort / 100).cast("int") * 12 + (month_sort % 100) - 1).cast("int")


def calendar_months(star: Star) -> DataFrame:
    return (
        star.table("dim_date").groupBy("year_month", "month_sort").agg(F.min("date").alias("month_start"),
                                                                       F.max("date").alias("month_end"))
        .withColumn("m", month_index(F.col("month_sort")))
    )


def order_months(star: Star, fact: str, slicers: Iterable[Slicer] = (), late: bool = False) -> DataFrame:
    """One row per (order month, order_id), optionally with whether the order has a late line that month."""
    cols = ["order_id"] + (["late_delivery_risk"] if late else [])
    lines = star.lines(fact, ["month_sort"], slicers, columns=cols).filter(F.col("month_sort").isNotNull())
    aggs = [F.max(F.col("late_delivery_risk") == 1).alias("has_late")] if late else [F.lit(1).alias("_one")]
    return lines.groupBy(month_index(F.col("month_sort")).alias("m"), "order_id").agg(*aggs)


def rolling_order_counts(om: DataFrame, span: int, months: DataFrame, late: bool = False, same_year: bool = False,
                         prefix: str = "w") -> DataFrame:
    """Distinct orders (and late orders) per calendar month over the ``span`` months ending there.

    Counted without copying rows into every window: a window ending at month M counts an order
    when one of its months s satisfies M - span < s <= M, so each order covers the union of the
    intervals [s, s + span - 1]. With its months in order, month s adds the part of that union
    starting at max(s, previous + span) and ending before s + span - a +1 and a -1 event. The
    events are summed per month and run through a prefix sum over the (small) calendar, so the
    work is linear in order-months. ``same_year`` gives year-to-date windows instead: an order
    counts from its first month of a year to December. ``months`` lists the calendar month
    numbers ``m``.
    """
    def events(rows: DataFrame, name: str) -> DataFrame:
        if same_year:
            firsts = rows.groupBy("order_id", (F.col("m") / 12).cast("int").alias("_y")).agg(F.min("m").alias("m"))
            ev = firsts.select(F.explode(F.array(
                F.struct(F.col("m").alias("at"), F.lit(1).alias("d")),
                F.struct(((F.col("_y") + 1) * 12).alias("at"), F.lit(-1).alias("d")),
            )).alias("e"))
        else:
            with_prev = rows.withColumn("_prev", F.lag("m").over(Window.partitionBy("order_id").orderBy("m")))
            prev = F.col("_prev")
            start = F.when(prev.isNull(), F.col("m")).otherwise(F.greatest(F.col("m"), prev + span))
            ev = with_prev.select(F.explode(F.array(
                F.struct(start.alias("at"), F.lit(1).alias("d")),
                F.struct((F.col("m") + span).alias("at"), F.lit(-1).alias("d")),
            )).alias("e"))
        return ev.groupBy(F.col("e.at").alias("m")).agg(F.sum("e.d").alias(name))

    parts = [events(om.select("order_id", "m"), "_all")]
    if late:
        parts.append(events(om.filter(F.col("has_late")).select("order_id", "m"), "_late"))
    out = months.select("m")
    for p in parts:
        out = out.join(p, "m", "left")
    upto = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [nullif_zero(F.coalesce(F.sum("_all").over(upto), F.lit(0))).cast("bigint").alias(f"{prefix}_orders")]
    if late:
        cols.append(nullif_zero(F.coalesce(F.sum("_late").over(upto), F.lit(0))).cast("bigint")
                    .alias(f"{prefix}_late_orders"))
    return out.select("m", *cols)


def monthly_late_rates(star: Star, slicers: Iterable[Slicer] = ()) -> DataFrame:
    """Per calendar month: late_rate of the month and late_rate_3m over the 3 months ending it."""
    om = order_months(star, "fact_fulfilment", slicers, late=True)
    month = om.groupBy("m").agg(nullif_zero(F.count(F.lit(1))).alias("orders"),
                                nullif_zero(F.count_if(F.col("has_late"))).alias("late_orders"))
    cal = calendar_months(star)
    roll = rolling_order_counts(om, 3, cal, late=True, prefix="r3")
    out = cal.join(month, "m", "left").join(roll, "m", "left")
    return out.select(
        "year_month", "m",
        safe_div(F.col("late_orders"), F.col("orders")).alias("late_rate"),
        safe_div(F.col("r3_late_orders"), F.col("r3_orders")).alias("late_rate_3m"),
        F.col("orders").alias("_orders"),
    )


def regional_late_rates(star: Star) -> DataFrame:
    """Per order region and calendar month: late_rate, and late_rate_3m over the three months ending it.

    An order counts once in a window, however many of its months the window holds.
    """
    lines = star.lines("fact_fulfilment", ["order_region", "month_sort"], columns=["order_id", "late_delivery_risk"]).where("month_sort is not null")
    orders = (lines.groupBy("order_region", month_index(F.col("month_sort")).alias("m"), "order_id")
              .agg(F.max(F.col("late_delivery_risk") == 1).alias("late")))

    def rate(rows: DataFrame, name: str) -> DataFrame:
        share = safe_div(nullif_zero(F.count_if("late")), F.count(F.lit(1)))
        return rows.groupBy(F.col("order_region").alias("_region"), F.col("m").alias("_m")).agg(share.alias(name))

    windows = (orders.withColumn("m", F.explode(F.sequence("m", F.col("m") + 2)))
               .groupBy("order_region", "m", "order_id").agg(F.max("late").alias("late")))
    out = star.table("dim_channel").select("order_region").distinct().crossJoin(calendar_months(star).select("year_month", "m"))
    for rows, name in ((orders, "late_rate"), (windows, "late_rate_3m")):
        found = rate(rows, name)
        out = out.join(found, out["order_region"].eqNullSafe(found["_region"]) & (out["m"] == found["_m"]), "left").drop("_region", "_m")
    return out.select("order_region", "year_month", "late_rate", "late_rate_3m")


def monthly_comparison(star: Star) -> DataFrame:
    """Per calendar month: net sales and orders with YTD, same month last year, YoY and rolling 12 months."""
    values = period_values(star, ["net_sales", "orders"], "month", ["current", "ytd", "last_year", "rolling_12m"])

    def of(period: str, measure: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col(measure)))

    return values.groupBy(F.date_format("start", "yyyy-MM").alias("year_month")).agg(
        of("current", "net_sales").alias("net_sales"), of("current", "orders").alias("orders"),
        of("ytd", "net_sales").alias("net_sales_ytd"), of("ytd", "orders").alias("orders_ytd"), of("last_year", "net_sales").alias("net_sales_ly"),
        safe_div(of("current", "net_sales") - of("last_year", "net_sales"), of("last_year", "net_sales")).alias("yoy_pct"),
        of("rolling_12m", "net_sales").alias("net_sales_r12m"), of("rolling_12m", "orders").alias("orders_r12m"))


def daily_to_date(star: Star, slicers: Iterable[Slicer] = ()) -> DataFrame:
    """Per calendar day: net sales with month-to-date and year-to-date running sums."""
    lines = star.lines("fact_sales", ["date"], slicers, columns=["net_sales"]).filter(F.col("date").isNotNull())
    daily = lines.groupBy("date").agg(F.sum("net_sales").alias("net_sales"))
    cal = star.table("dim_date").select("date", "year", "month")
    df = cal.join(daily, "date", "left")
    upto = Window.unboundedPreceding, Window.currentRow
    mtd = Window.partitionBy("year", "month").orderBy("date").rowsBetween(*upto)
    ytd = Window.partitionBy("year").orderBy("date").rowsBetween(*upto)
    return df.select("date", "net_sales", F.sum("net_sales").over(mtd).alias("net_sales_mtd"),
                     F.sum("net_sales").over(ytd).alias("net_sales_ytd"))


class PeriodStar(Star):
    """A star whose lines carry ``period_month``: every calendar month whose window holds the line's day.

    Grouping by ``period_month`` evaluates any measure over the window, because each month sees exactly the lines of its
    window, once. Lines are copied for that; ``period_values`` gives the common measures without copies.
    """

    def __init__(self, base: Star, period: str):
        super().__init__(base._table, base._row_count, base.broadcast_rows)
        self.held = window_days(calendar_units(base, "month"), [period])

    def lines(self, fact, labels=(), slicers=(), columns=None):
        labels = [l for l in labels if l != "period_month"]
        df = super().lines(fact, labels, slicers, columns=None if columns is None else [*columns, "order_date_key"])
        held = self.held.select(F.col("day").alias("order_date_key"), F.explode(F.sequence("first", "last")).alias("_at"))
        month = F.format_string("%04d-%02d", F.floor(F.col("_at") / 12), F.col("_at") % 12 + 1)
        return df.join(held, "order_date_key").withColumn("period_month", month).drop("_at")


def over_period(star: Star, period: str, by: Iterable[str] = (), slicers: Iterable[Slicer] = (),
                scenario: Scenario = Scenario(), want: Want | None = None) -> DataFrame:
    """Any ``summarize`` measure per calendar month (``period_month``) over the chosen window.

    Periods: current, rolling_3m, rolling_12m, mtd, ytd and last_year (the same month a year before).
    Slicers on dates other than the window are applied to the lines first. Only months of the
    calendar are returned.
    """
    return summarize(PeriodStar(star, period), ["period_month", *by], slicers=slicers, scenario=scenario, want=want)
