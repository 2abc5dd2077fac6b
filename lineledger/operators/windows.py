"""Any measure over calendar windows that are exact to the day: to date, a year earlier, rolling twelve months.

Each window belongs to a week or month of the calendar. A link table says which of these units have a given day in
their window. As windows only move forward, these are always successive units, so first and last are enough.

Sums are added up by day and then by unit. Distinct counts can't be added, but counted without copying lines: an order
(or customer) is in a unit's window from the first unit that holds one of its days to the last. Its days in order give such
stretches, which don't overlap once each begins after the last unit of the day before. Only how often each pair of days
occurs leaves this step. All that follows has the size of the calendar, however large the facts are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.functions.arith import nullif_zero, safe_div
from lineledger.functions.times import date_key
from lineledger.operators.measures import Scenario, Star, Want, days_late, derive

SALES_SUMS = ["gross_sales", "net_sales", "profit", "quantity", "discount_amount"]
SALES = [*SALES_SUMS, "orders", "order_items", "effective_discount_rate", "avg_discount_rate", "gross_margin_pct", "aov",
         "avg_unit_price", "profit_per_order", "units_per_order"]
CUSTOMERS = ["active_customers", "orders_per_customer", "repeat_customers", "repeat_rate", "new_customers", "returning_customers",
             "returning_pct"]
DELIVERY = ["fulfilment_orders", "late_orders", "on_time_orders", "late_rate", "on_time_rate", "avg_days_real", "avg_days_scheduled",
            "avg_variance", "shipping_gap", "avg_late_days", "pct_orders_late_3plus"]
PERIODS = ["current", "mtd", "ytd", "last_year", "rolling_12m"]


def calendar_units(star: Star, unit: str) -> DataFrame:
    """The weeks (from Monday) or months of the calendar: their number ``at``, start, first and last calendar day.

    ``past`` has the days to compare it with: those of the week a year earlier, or the whole month a year before, even if
    the calendar ends within this one.
    """
    start = F.trunc("date", unit)
    number = F.floor(F.datediff(start, F.lit("1970-01-05").cast("date")) / 7) if unit == "week" else F.year(start) * 12 + F.month(start) - 1
    before = F.add_months("start", -12)
    return (star.table("dim_date").groupBy(number.cast("int").alias("at"), start.alias("start"))
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
            .withColumn("past", F.transform(F.sequence("first_day", "last_day"), lambda d: F.add_months(d, -12)) if unit == "week"
                        else F.sequence(before, F.last_day(before))))


def window_days(units: DataFrame, periods: Iterable[str] = PERIODS) -> DataFrame:
    """Each day (``day``, a date key) with the first and last unit whose window of a ``period`` holds it."""
    end = F.col("last_day")
    days = {
        "current": F.sequence("first_day", end),
        "mtd": F.sequence(F.trunc(end, "month").cast("date"), end),
        "ytd": F.sequence(F.trunc(end, "year").cast("date"), end),
        "last_year": F.col("past"),
        # As the monthly late rates have it: this month and the two before it, whole.
        "rolling_3m": F.sequence(F.add_months(F.trunc(end, "month"), -2), end),
        "rolling_12m": F.sequence(F.add_months(F.date_add(end, 1), -12), end),
    }
    held = F.array(*[F.struct(F.lit(p).alias("period"), days[p].alias("days")) for p in periods])
    rows = units.select("at", F.explode(held).alias("w")).select("at", "w.period", F.explode("w.days").alias("day"))
    return rows.groupBy("period", date_key(F.col("day"), "long").alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def _steps(name: str, days: Column) -> Column:
    """One entry for each day of a sorted array, with the day before it."""
    return F.transform(days, lambda day, i: F.struct(F.lit(name).alias("name"), F.get(days, i - 1).alias("before"), day.alias("day"),
                                                     day.alias("upto")))


def _step_counts(arrays: list[Column], rows: DataFrame) -> DataFrame:
    steps = rows.select(F.explode(F.concat(*arrays)).alias("s")).select("s.*").where("upto is not null")
    return steps.groupBy("name", "before", "day", "upto").agg(F.count(F.lit(1)).alias("n"))


def entity_steps(lines: DataFrame, entity: str, marks: dict[str, Column]) -> DataFrame:
    """How often an ``entity`` has a line on ``day`` and its previous one on ``before``, for lines that meet each mark."""
    days = lines.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        *[F.sort_array(F.collect_set(F.when(mark, F.col("order_date_key")))).alias(name) for name, mark in marks.items()])
    return _step_counts([_steps(name, F.col(name)) for name in marks], days)


def customer_steps(lines: DataFrame) -> DataFrame:
    """The same for active and new customers, and for those with a second order, which is in the window from ``upto`` on."""
    per_day = (lines.where("customer_id is not null").groupBy("customer_id", "order_date_key")
               .agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")))
    each = per_day.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("order_date_key").alias("day"), "low", "high"))).alias("orders"))
    orders, days = F.col("orders"), F.col("days")

    def second(day: Column, i: Column) -> Column:
        later = F.filter(F.slice(orders, i + 2, F.size(orders)), lambda o: (o["low"] != day["low"]) | (o["high"] != day["low"]))
        return F.when(day["low"] != day["high"], day["day"]).otherwise(F.get(later, F.lit(0))["day"])

    repeats = F.transform(orders, lambda day, i: F.struct(F.lit("repeat_customers").alias("name"), F.get(days, i - 1).alias("before"),
                                                          day["day"].alias("day"), second(day, i).alias("upto")))
    return _step_counts([_steps("active_customers", days), _steps("new_customers", F.slice(days, 1, 1)), repeats],
                        each.withColumn("days", orders["day"]))


def window_counts(steps: DataFrame, links: DataFrame, units: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Distinct counts by period and unit, one column for each ``name`` in ``steps``."""
    def link(day: str, column: str) -> DataFrame:
        return links.select("period", F.col("day").alias(day), F.col(column).alias(f"_{day}"))

    spans = (steps.join(link("upto", "first"), "upto").join(link("day", "last"), ["period", "day"])
             .join(link("before", "last"), ["period", "before"], "left")
             .withColumn("_from", F.greatest("_upto", F.col("_before") + 1)).where(F.col("_from") <= F.col("_day")))
    events = F.array(F.struct(F.col("_from").alias("at"), F.col("n").alias("d")), F.struct((F.col("_day") + 1).alias("at"), (-F.col("n")).alias("d")))
    changes = (spans.select("name", "period", F.explode(events).alias("e")).groupBy("name", "period", "e.at").agg(F.sum("e.d").alias("d"))
               .withColumn("shown", F.lit(False)))
    grid = units.select("at").crossJoin(steps.select("name").distinct()).withColumn("period", F.explode(F.array(*map(F.lit, periods))))
    upto = Window.partitionBy("name", "period").orderBy("at")
    running = (changes.unionByName(grid.select("name", "period", "at", F.lit(0).cast("long").alias("d"), F.lit(True).alias("shown")))
               .withColumn("n", F.sum("d").over(upto)).where("shown"))
    return running.groupBy("period", "at").pivot("name", COUNTS).agg(nullif_zero(F.first("n")))


COUNTS = ["orders", "order_items", "active_customers", "new_customers", "repeat_customers", "fulfilment_orders", "late_orders",
          "on_time_orders", "_late3_orders"]


def period_values(star: Star, measures: Iterable[str], unit: str, periods: Iterable[str] = PERIODS) -> DataFrame:
    """``measures`` by ``period`` and calendar unit (``at``, ``start``), each computed from all lines of its window.

    Lines count by order date; those without one stay out. A sum or count over no rows is NULL.
    """
    measures, periods = list(measures), list(periods)
    unknown = set(measures) - {*SALES, *CUSTOMERS, *DELIVERY}
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}; choose from {[*SALES, *CUSTOMERS, *DELIVERY]}")
    units = calendar_units(star, unit)
    links = window_days(units, periods)
    sales, delivery = (star.table(t).where("order_date_key is not null") for t in ("fact_sales", "fact_fulfilment"))
    sums, steps = [], []
    customers, has_sales, has_delivery = (bool(set(measures) & set(m)) for m in (CUSTOMERS, SALES, DELIVERY))
    if has_sales or customers:
        steps.append(entity_steps(sales, "order_id", {"orders": F.lit(True)}))
    if "order_items" in measures:
        steps.append(entity_steps(sales, "order_item_id", {"order_items": F.lit(True)}))
    if customers:
        steps.append(customer_steps(sales))
    if has_sales:
        sums.append(_window_sums(sales, {**{c: F.col(c) for c in SALES_SUMS}, "_rate": F.col("discount_rate")}, links))
    if has_delivery:
        late, depth = F.col("late_delivery_risk") == 1, days_late(F.col("shipping_days_variance"))
        steps.append(entity_steps(delivery, "order_id", {"fulfilment_orders": F.lit(True), "late_orders": late,
                                                         "on_time_orders": F.col("late_delivery_risk") == 0, "_late3_orders": depth >= 3}))
        sums.append(_window_sums(delivery, {"_real": F.col("days_for_shipping_real"), "_scheduled": F.col("days_for_shipment_scheduled"),
                                            "_variance": F.col("shipping_days_variance"), "_depth": F.when(late, depth)}, links))
    all_steps = steps[0]
    for more in steps[1:]:
        all_steps = all_steps.unionByName(more)
    out = window_counts(all_steps, links, units, periods).join(units.select("at", "start"), "at")
    for part in sums:
        out = out.join(part, ["period", "at"], "left")

    def mean(name: str) -> Column:
        return safe_div(F.col(name), F.col(f"{name}_n"))

    if has_sales:
        out = out.withColumn("avg_discount_rate", mean("_rate"))
    if has_delivery:
        out = out.withColumns({"avg_days_real": mean("_real"), "avg_days_scheduled": mean("_scheduled"), "avg_variance": mean("_variance"),
                               "avg_late_days": mean("_depth")})
    out = derive(out, Scenario(), Want(), has_sales, has_delivery)
    if customers:
        active, new = F.col("active_customers"), F.coalesce("new_customers", F.lit(0))
        out = out.withColumns({
            "orders_per_customer": safe_div(F.col("orders"), active), "repeat_rate": safe_div(F.col("repeat_customers"), active),
            # Whoever is active and didn't come first in the window came before it.
            "returning_customers": F.coalesce(active - new, F.lit(0)), "returning_pct": F.coalesce(safe_div(active - new, active), F.lit(0.0)),
        })
    return out.select("period", "at", "start", *measures)


def _window_sums(lines: DataFrame, values: dict[str, Column], links: DataFrame) -> DataFrame:
    """Sum and number of each value by period and unit, added up by day first."""
    sums = [a for name, value in values.items() for a in (F.sum(value).alias(name), F.count(value).alias(f"{name}_n"))]
    daily = lines.groupBy(F.col("order_date_key").alias("day")).agg(*sums)
    held = daily.join(links, "day").withColumn("at", F.explode(F.sequence("first", "last")))
    return held.groupBy("period", "at").agg(*[F.sum(c).alias(c) for c in daily.columns if c != "day"])


def weekly_periods(star: Star, measures: Iterable[str]) -> DataFrame:
    """One row per measure and week: its value in the week, to date, a year earlier with the change since, and over twelve months."""
    measures = list(measures)
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    long = period_values(star, measures, "week").select("period", F.col("start").cast("date").alias("week_start"), F.explode(each).alias("v"))
    wide = long.select("period", "week_start", "v.*").groupBy("measure", "week_start").pivot("period", PERIODS).agg(F.first("value"))
    change = F.coalesce("current", F.lit(0.0)) - F.col("last_year")
    return wide.select("measure", "week_start", "current", "mtd", "ytd", "last_year", safe_div(change, F.col("last_year")).alias("yoy_pct"), "rolling_12m")
