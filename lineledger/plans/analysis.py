"""Measure queries: sales, delivery, customers, cost-to-serve, risk, rebates, ranks, security, scenarios.

All take ``(spark, source_dir, ...)`` and read the Gold tables of that source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineledger.functions.arith import safe_div
from lineledger.operators.customers import customer_activity, year_window
from lineledger.operators.measures import (
    MOQ_PENALTY_PER_LINE, Scenario, Slicer, Star, Want, base_rebate, blank_add, distinct_count, join_groups,
    sales_sums, summarize, summarize_levels,
)
from lineledger.operators.presentation import group_average, trend, with_rank
from lineledger.operators.presentation import kpi_status as kpi_status_label
from lineledger.plans.warehouse import Warehouse

AXES = {"category": "category_name", "department": "department_name",
        "shipping_mode": "shipping_mode", "order_region": "order_region"}


def star_of(spark: SparkSession, source_dir: str) -> Star:
    """The star of ``source_dir``'s warehouse (tables built on first use)."""
    return Warehouse.open(spark, source_dir).star()


def axis_label(axis: str) -> str:
    """The label behind a switchable axis name (category, department, shipping_mode, order_region)."""
    if axis in AXES:
        return AXES[axis]
    if axis in AXES.values():
        return axis
    raise ValueError(f"unknown axis {axis!r}; choose one of {sorted(AXES)}")


def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and delivery measures by market and year, each fact aggregated on its own."""
    s = summarize(star_of(spark, source_dir), ["market", "year"], want=Want(fulfilment=True))
    return s.select("market", "year", "net_sales", "orders", "fulfilment_orders", "late_orders", "late_rate")


def sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core sales, discount and pricing measures by market and order year."""
    star = star_of(spark, source_dir)
    by = ["market", "year"]
    s = summarize(star, by)
    items = distinct_count(star, "fact_sales", "order_item_id", by, name="order_items")
    return join_groups(s, items, by).select(
        *by, "gross_sales", "net_sales", "profit", "quantity", "discount_amount", "orders", "order_items",
        "effective_discount_rate", "avg_discount_rate", "gross_margin_pct", "aov", "avg_unit_price",
        "profit_per_order", "units_per_order")


def delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery timeliness by shipping mode."""
    s = summarize(star_of(spark, source_dir), ["shipping_mode"], want=Want(sales=False, fulfilment=True))
    return s.select("shipping_mode", "fulfilment_orders", "late_orders", "on_time_orders", "late_rate",
                    "on_time_rate", "avg_days_real", "avg_days_scheduled", "avg_variance", "shipping_gap",
                    "avg_late_days", "pct_orders_late_3plus")


def ship_date_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate by ship month (the ship-date role of the calendar)."""
    s = summarize(star_of(spark, source_dir), ["ship_year_month"], want=Want(sales=False, fulfilment=True))
    return s.select(F.col("ship_year_month").alias("year_month"),
                    F.col("fulfilment_orders").alias("fulfilment_orders_ship"),
                    F.col("late_orders").alias("late_orders_ship"),
                    F.col("late_rate").alias("late_rate_ship"))


def customer_measures(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """Active, repeat, new and returning customers by market for one order year."""
    star = star_of(spark, source_dir)
    act = customer_activity(star, ["market"], [Slicer("year", include=(year,))], year_window(year),
                            F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    return act.select("market", "active_customers", "orders_per_customer", "repeat_customers", "repeat_rate",
                      "new_customers", "returning_customers", "returning_pct")


def cost_to_serve(spark: SparkSession, source_dir: str, surcharge: float = 0.0, moq: int = 0) -> DataFrame:
    """Activity-based cost-to-serve and net commercial margin by category."""
    s = summarize(star_of(spark, source_dir), ["category_id", "category_name"],
                  scenario=Scenario(surcharge=surcharge, moq=moq), want=Want(freight=True))
    return s.select("category_id", "category_name", "net_sales", "profit", "handling_cost", "freight_cost",
                    "moq_penalty", "total_cts", "cts_pct", "net_commercial_margin", "net_commercial_margin_pct")


def revenue_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate-based and order-matched revenue at risk by market, with the SLA penalty."""
    s = summarize(star_of(spark, source_dir), ["market"], want=Want(fulfilment=True, at_risk=True))
    return s.select("market", "net_sales", "late_rate", "revenue_at_risk_est", "revenue_at_risk_late_sla",
                    "sla_penalty")


def rebate_and_true_profit(spark: SparkSession, source_dir: str, surcharge: float = 0.0, moq: int = 0,
                           rebate_shift: float = 0.0) -> DataFrame:
    """Tiered rebate accrual and true net profit by market."""
    s = summarize(star_of(spark, source_dir), ["market"], scenario=Scenario(surcharge, moq, rebate_shift),
                  want=Want(fulfilment=True, at_risk=True, freight=True))
    return s.select("market", "net_sales", "base_rebate", "rebate_accrual", "net_commercial_margin", "sla_penalty",
                    "true_net_profit")


def net_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product name's share of its category name's net sales."""
    s = sales_sums(star_of(spark, source_dir), ["category_name", "product_name"])
    total = F.sum("net_sales").over(Window.partitionBy("category_name"))
    return s.select("category_name", "product_name", "net_sales", safe_div(F.col("net_sales"), total).alias("share"))


def product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of every product name by net sales within every market (no sales ranks as 0)."""
    star = star_of(spark, source_dir)
    sales = sales_sums(star, ["market", "product_name"])
    names = star.table("dim_product").select("product_name").distinct()
    grid = star.dim("dim_market").crossJoin(names)
    out = join_groups(grid, sales.select("market", "product_name", "net_sales"), ["market", "product_name"])
    ranked = with_rank(out, "net_sales", "product_rank", partition_by=("market",), blank_as_zero=True)
    return ranked.select("market", "product_name", "net_sales", "product_rank")


def rank_category_names(star: Star, slicers=(), measure: str = "discount_amount",
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Every category name of dim_category with ``measure`` (NULL when no lines) and its dense rank."""
    s = sales_sums(star, ["category_name"], slicers)
    names = star.table("dim_category").select("category_name").distinct()
    out = join_groups(names, s.select("category_name", measure, *[c for c in extra if c != measure]),
                      ["category_name"])
    return with_rank(out, measure, "discount_rank", dense=True, blank_as_zero=True)


def category_discount_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of category names by discount amount."""
    return rank_category_names(star_of(spark, source_dir)).select("category_name", "discount_amount",
                                                                   "discount_rank")


def market_secure_view(spark: SparkSession, source_dir: str, user: str = "", role: str = "Executive") -> DataFrame:
    """Net sales and late rate per market the user may see (row-level security on both facts)."""
    w = Warehouse.open(spark, source_dir)
    star = secured_star(w, user, role)
    s = summarize(star, ["market"], want=Want(fulfilment=True))
    return s.filter(F.col("orders").isNotNull() | F.col("fulfilment_orders").isNotNull()) \
        .select("market", "net_sales", "late_rate")


def visible_markets(w: Warehouse, user: str, role: str) -> DataFrame:
    """Markets of dim_market the user may see: all for executives, mapped ones for market managers."""
    markets = w.table("dim_market")
    if role == "Executive":
        return markets
    if role != "MarketManager":
        return markets.limit(0)
    access = w.source("market_access")

    def norm(c):
        return F.lower(F.trim(c))

    grants = access.filter((norm(F.col("UserEmail")) == norm(F.lit(user))) & F.col("MARKET").isNotNull()) \
        .select(norm(F.col("MARKET")).alias("_m")).distinct()
    return markets.join(F.broadcast(grants), norm(F.col("market")) == F.col("_m"), "left_semi")


def secured_star(w: Warehouse, user: str, role: str) -> Star:
    """A star whose two facts keep only lines of channels in the user's visible markets."""
    channels = w.table("dim_channel").join(F.broadcast(visible_markets(w, user, role)), "market", "left_semi") \
        .select("channel_key")
    base = w.star()

    def table(name: str) -> DataFrame:
        df = w.table(name)
        if name in ("fact_sales", "fact_fulfilment"):
            df = df.join(F.broadcast(channels), "channel_key", "left_semi")
        return df

    return Star(table, w.row_count, base.broadcast_rows)


def scenario_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost-to-serve, rebate and true net profit at all 2,541 what-if combinations, over all lines.

    The lines are aggregated once (with one line count per MOQ threshold); the grid is then
    evaluated on that single row, so the work does not grow with the grid.
    """
    return what_if_grid(spark, star_of(spark, source_dir), ())


def scenario_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """The what-if grid per market: how each market's true net profit responds to surcharge, MOQ
    and rebate shift (one aggregation per market, then the grid on those few rows)."""
    return what_if_grid(spark, star_of(spark, source_dir), ("market",))


def what_if_grid(spark: SparkSession, star: Star, by: tuple[str, ...]) -> DataFrame:
    """Scenario measures for every grid combination and group of ``by``."""
    moqs = list(range(0, 101, 5))
    base = summarize(star, list(by), want=Want(fulfilment=True, at_risk=True, freight=True))
    q = star.lines("fact_sales", list(by), columns=["quantity"])
    moq_counts = q.groupBy(*by).agg(*[F.count_if(F.col("quantity") < m).alias(f"_lt_{m}") for m in moqs])
    per_group = join_groups(base, moq_counts, list(by)) if by else base.crossJoin(moq_counts)
    grid = (
        spark.range(11).select((F.col("id").cast("decimal(10,3)") * F.lit(0.05).cast("decimal(10,3)"))
                               .cast("double").alias("surcharge"))
        .crossJoin(spark.range(21).select((F.col("id") * 5).cast("int").alias("moq")))
        .crossJoin(spark.range(11).select((F.col("id").cast("decimal(10,4)") * F.lit(0.005).cast("decimal(10,4)"))
                                          .cast("double").alias("rebate_shift")))
    )
    lt = F.lit(None).cast("bigint")
    for m in moqs:
        lt = F.when(F.col("moq") == m, F.col(f"_lt_{m}")).otherwise(lt)
    g = F.broadcast(grid).crossJoin(per_group)
    freight = F.col("_freight_units") * (1 + F.col("surcharge"))
    moq_penalty = F.when(F.col("moq") > 0, lt * MOQ_PENALTY_PER_LINE).otherwise(F.lit(0.0)).cast("double")
    total = blank_add(F.col("handling_cost"), freight, moq_penalty)
    ncm = F.col("profit") - total
    accrual = base_rebate(F.col("net_sales")) + F.col("net_sales") * F.col("rebate_shift")
    return g.select(
        *by, "surcharge", "moq", "rebate_shift", freight.alias("freight_cost"), moq_penalty.alias("moq_penalty"),
        total.alias("total_cts"), ncm.alias("net_commercial_margin"), accrual.alias("rebate_accrual"),
        (ncm - F.coalesce(F.col("sla_penalty"), F.lit(0.0)) - accrual).alias("true_net_profit"),
    )


def kpi_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate, effective discount, cost-to-serve share and margin of each market, labelled."""
    s = summarize(star_of(spark, source_dir), ["market"], want=Want(fulfilment=True, freight=True))
    return s.select(
        "market",
        "late_rate", kpi_status_label("late_rate").alias("late_status"),
        "effective_discount_rate", kpi_status_label("effective_discount_rate").alias("discount_status"),
        "cts_pct", kpi_status_label("cts_pct").alias("cts_status"),
        "net_commercial_margin", kpi_status_label("net_commercial_margin").alias("margin_status"),
    )


def axis_grouping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and gross margin for all four axes in one pass (grouping sets)."""
    star = star_of(spark, source_dir)
    labels = list(AXES.values())
    lines = star.lines("fact_sales", labels, columns=["net_sales", "profit"])
    sets = [[F.col(l)] for l in labels]
    g = lines.groupingSets(sets, *labels).agg(
        F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"),
        *[F.grouping(l).alias(f"_g_{l}") for l in labels])
    axis = None
    member = None
    for name, l in AXES.items():
        cond = F.col(f"_g_{l}") == 0
        axis = F.when(cond, F.lit(name)) if axis is None else axis.when(cond, F.lit(name))
        member = F.when(cond, F.col(l)) if member is None else member.when(cond, F.col(l))
    return g.select(axis.alias("axis"), member.alias("member"), "net_sales",
                    safe_div(F.col("profit"), F.col("net_sales")).alias("gross_margin_pct"))


def totals_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market x shipping mode with market subtotals and a grand total, all recomputed per level."""
    return levels(star_of(spark, source_dir), (), ["net_sales", "fulfilment_orders", "late_rate",
                                                  "revenue_at_risk_late_sla"])


def levels(star: Star, slicers, measures: list[str], scenario: Scenario = Scenario()) -> DataFrame:
    """Detail (market, mode), market subtotal and grand total rows, each recomputed from order-level rows."""
    want = Want(fulfilment=True, at_risk=True, freight=True)
    names = ["detail", "market", "total"]
    s = summarize_levels(star, [["market", "shipping_mode"], ["market"], []], slicers=slicers, scenario=scenario,
                         want=want)
    level = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_level") + 1)
    return s.select(level.alias("level"), "market", "shipping_mode", *measures)


def group_benchmark_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales with the plain mean across months and a least-squares trend."""
    s = sales_sums(star_of(spark, source_dir), ["year_month"]).filter(F.col("year_month").isNotNull())
    return with_benchmark_trend(s.select("year_month", "net_sales"), "net_sales")


def with_benchmark_trend(monthly: DataFrame, measure: str) -> DataFrame:
    """Adds group_average, t (1.. in month order) and trend_value over the (small) monthly result."""
    out = trend(group_average(monthly, measure, "group_average"), "year_month", measure)
    return out.select("year_month", measure, "group_average", "t", "trend_value")


def approx_distinct_by_month(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimates of distinct customers and orders per market and month.

    DataSketches HLL keeps exact coupon lists while a group is small and switches to a
    2^lg_config_k-bucket sketch when it grows (relative standard error 1.04 / 2^(lg_config_k/2),
    about 0.8% at 14), so every group - small or large - stays well inside 5%. Sketches merge
    map-side, so no group is ever collected in one place.
    """
    lines = star_of(spark, source_dir).lines("fact_sales", ["market", "year_month"],
                                             columns=["customer_id", "order_id"])
    return lines.groupBy("market", "year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders"))


def sliced_summary(spark: SparkSession, source_dir: str, year_include=None, year_exclude=None,
                   market_include=None, market_exclude=None, shipping_mode_include=None,
                   shipping_mode_exclude=None, category_include=None, category_exclude=None,
                   segment_include=None, segment_exclude=None) -> DataFrame:
    """Sales and delivery measures per market under include/exclude slicers (ANDed) on both facts.

    Without any year list, the incomplete year 2018 is left out.
    """
    if year_include is None and year_exclude is None:
        year_exclude = (2018,)
    spec = [("year", year_include, year_exclude), ("market", market_include, market_exclude),
            ("shipping_mode", shipping_mode_include, shipping_mode_exclude),
            ("category_name", category_include, category_exclude),
            ("customer_segment", segment_include, segment_exclude)]
    slicers = [Slicer(label, None if inc is None else tuple(inc), None if exc is None else tuple(exc))
               for label, inc, exc in spec if inc is not None or exc]
    s = summarize(star_of(spark, source_dir), ["market"], slicers=slicers, want=Want(fulfilment=True, freight=True))
    return s.filter(F.col("orders").isNotNull() | F.col("fulfilment_orders").isNotNull()) \
        .select("market", "net_sales", "orders", "late_rate", "net_commercial_margin")

