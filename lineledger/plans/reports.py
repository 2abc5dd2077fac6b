"""The report pages' datasets. All apply the report filter (order year 2018 excluded, lines
without an order date kept) to both facts before any measure, unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineledger.functions.arith import safe_div
from lineledger.operators import periods
from lineledger.operators.customers import customer_activity, month_window, year_window
from lineledger.operators.measures import REPORT_FILTER, Slicer, Want, sales_sums, summarize
from lineledger.operators.presentation import group_average, having, kpi_status, sort_result, top_n, with_rank
from lineledger.plans.analysis import axis_label, levels, rank_category_names, star_of

ALL = Want(fulfilment=True, at_risk=True, freight=True)


def _report(spark, source_dir, by, want=ALL, slicers=REPORT_FILTER):
    return summarize(star_of(spark, source_dir), by, slicers=slicers, want=want)


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline cards: gross and net sales, net commercial margin %, revenue at risk and true net profit."""
    return _report(spark, source_dir, []).select(
        "gross_sales", "net_sales", "net_commercial_margin_pct", "revenue_at_risk_late_sla", "true_net_profit")


def margin_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue -> discounts -> cost-to-serve -> SLA penalties -> rebates, with running totals."""
    s = _report(spark, source_dir, [])
    def step(order: int, bucket: str, amount: F.Column) -> F.Column:
        return F.struct(F.lit(order).alias("sort_order"), F.lit(bucket).alias("bucket"),
                        amount.cast("double").alias("amount"))

    steps = F.array(
        step(1, "Gross Revenue", F.col("gross_sales")),
        step(2, "Discounts", -F.col("discount_amount")),
        step(3, "Cost to Serve", -F.col("total_cts")),
        step(4, "SLA Penalties", -F.col("sla_penalty")),
        step(5, "Rebates", -F.col("rebate_accrual")),
    )
    rows = s.select(F.inline(steps))
    running = Window.orderBy("sort_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sort_result(rows.select("sort_order", "bucket", "amount",
                                   F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).over(running).alias("running_total")),
                       "sort_order")


def margin_vs_risk_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market: net commercial margin % against revenue at risk from late SLA."""
    return _report(spark, source_dir, ["market"]).select("market", "net_commercial_margin_pct",
                                                         "revenue_at_risk_late_sla")


def cts_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost-to-serve share of net sales per category name, ranked from the highest share."""
    s = _report(spark, source_dir, ["category_name"], Want(freight=True))
    order = Window.orderBy(F.col("cts_pct").desc_nulls_last(), F.col("category_name").asc_nulls_last())
    return sort_result(s.select("category_name", "net_sales", "total_cts", "cts_pct",
                                F.row_number().over(order).cast("int").alias("position")), "position")


def department_profit_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: profit, cost-to-serve and net commercial margin."""
    return _report(spark, source_dir, ["department_name"], Want(freight=True)).select(
        "department_name", "profit", "total_cts", "net_commercial_margin")


def top10_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Best product names by net sales, ties at the cut included."""
    s = _report(spark, source_dir, ["product_name"], Want(freight=True))
    ranked = having(with_rank(s, "net_sales", "sales_rank"), F.col("sales_rank") <= n)
    return sort_result(ranked.select("product_name", "net_sales", "profit", "gross_margin_pct", "total_cts",
                                     "net_commercial_margin", "sales_rank"), "sales_rank")


def top10_category_margins(spark: SparkSession, source_dir: str, axis: str = "category", n: int = 10) -> DataFrame:
    """Gross and net commercial margin % of the ``n`` axis members with the highest net sales."""
    label = axis_label(axis)
    s = _report(spark, source_dir, [label], Want(freight=True))
    kept = top_n(s, label, "net_sales", n)
    return kept.select(F.col(label).alias("member"), "gross_margin_pct", "net_commercial_margin_pct")


def sales_by_axis(spark: SparkSession, source_dir: str, axis: str = "category") -> DataFrame:
    """Net sales per member of the chosen axis."""
    label = axis_label(axis)
    return sales_sums(star_of(spark, source_dir), [label], REPORT_FILTER).select(F.col(label).alias("member"), "net_sales")


def cost_composition(spark: SparkSession, source_dir: str, axis: str = "category") -> DataFrame:
    """Handling and freight cost per member of the chosen axis (each recomputed per member)."""
    label = axis_label(axis)
    return _report(spark, source_dir, [label], Want(freight=True)).select(
        F.col(label).alias("member"), "handling_cost", "freight_cost")


def profitability_map(spark: SparkSession, source_dir: str, axis: str = "category") -> DataFrame:
    """Per axis member: sales, margins, orders, discount, order value, cost-to-serve and a loss flag."""
    label = axis_label(axis)
    s = _report(spark, source_dir, [label], Want(freight=True))
    return s.select(F.col(label).alias("member"), "net_sales", "net_commercial_margin", "orders", "gross_margin_pct",
                    "effective_discount_rate", "aov", "total_cts", "cts_pct",
                    kpi_status("net_commercial_margin").alias("profitability_flag"))


def discount_band_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales, profit and margins per discount band, in band order."""
    s = _report(spark, source_dir, ["discount_band_key", "discount_band_label"], Want(freight=True))
    return sort_result(s.select("discount_band_key", "discount_band_label", "net_sales", "profit", "gross_margin_pct",
                                "net_commercial_margin_pct"), F.col("discount_band_key").asc_nulls_last())


def discount_efficiency(spark: SparkSession, source_dir: str, axis: str = "category") -> DataFrame:
    """Effective discount and margins per axis member with the plain mean discount as benchmark."""
    label = axis_label(axis)
    s = _report(spark, source_dir, [label], Want(freight=True))
    out = group_average(s, "effective_discount_rate", "avg_discount_benchmark")
    return out.select(F.col(label).alias("member"), "effective_discount_rate", "gross_margin_pct", "net_sales",
                      "net_commercial_margin_pct", "avg_discount_benchmark")


def discount_leakage(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Top category names by discount given away (dense rank), with sales, rates, margin and rebate."""
    ranked = rank_category_names(star_of(spark, source_dir), REPORT_FILTER,
                                 extra=("net_sales", "effective_discount_rate", "gross_margin_pct", "rebate_accrual"))
    return having(ranked, F.col("discount_rank") <= n).select(
        "category_name", "net_sales", "discount_amount", "effective_discount_rate", "gross_margin_pct",
        "rebate_accrual", F.col("discount_rank").cast("int").alias("discount_rank"))


def discount_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount amount and effective rate per market with its status."""
    s = sales_sums(star_of(spark, source_dir), ["market"], REPORT_FILTER)
    return s.select("market", "discount_amount", "effective_discount_rate",
                    kpi_status("effective_discount_rate").alias("discount_status"))


def trade_spend_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly discount and rebate accrual with the mean monthly rebate as benchmark."""
    s = sales_sums(star_of(spark, source_dir), ["year_month"], REPORT_FILTER).filter(F.col("year_month").isNotNull())
    out = group_average(s, "rebate_accrual", "avg_rebate_benchmark")
    return out.select("year_month", "discount_amount", "rebate_accrual", "avg_rebate_benchmark")


def late_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly late rate, its three-month rolling rate and the mean monthly rate as benchmark."""
    rates = periods.monthly_late_rates(star_of(spark, source_dir), REPORT_FILTER).filter(F.col("_orders").isNotNull())
    out = group_average(rates, "late_rate", "avg_late_benchmark")
    return out.select("year_month", "late_rate", "late_rate_3m", "avg_late_benchmark")


def shipping_mode_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipping mode: real and scheduled days, their gap, mean variance and freight cost."""
    s = _report(spark, source_dir, ["shipping_mode"], Want(fulfilment=True, freight=True))
    return s.select("shipping_mode", "avg_days_real", "avg_days_scheduled", "shipping_gap", "avg_variance",
                    "freight_cost")


def revenue_at_risk_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at risk from late SLA and late rate per market, and per category."""
    want = Want(fulfilment=True, at_risk=True)
    m = _report(spark, source_dir, ["market"], want)
    c = _report(spark, source_dir, ["category_name"], want)
    return m.select(F.lit("market").alias("dimension"), F.col("market").alias("member"), "revenue_at_risk_late_sla",
                    "late_rate").unionByName(
        c.select(F.lit("category").alias("dimension"), F.col("category_name").alias("member"),
                 "revenue_at_risk_late_sla", "late_rate"))


def operations_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market x mode matrix with market subtotals and a total.

    Columns: sales, revenue at risk, orders, late rate, variance, freight and SLA penalty.
    """
    return levels(star_of(spark, source_dir), REPORT_FILTER,
                  ["net_sales", "revenue_at_risk_late_sla", "fulfilment_orders", "late_rate", "avg_variance",
                   "freight_cost", "sla_penalty"])


def new_returning_trend(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """New and returning customers per month of ``year``, with the returning share."""
    star = star_of(spark, source_dir)
    act = customer_activity(star, ["year_month"], [Slicer("year", include=(year,))], month_window("year_month"),
                            F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    return act.select("year_month", "active_customers", "new_customers", "returning_customers", "returning_pct")


def cohort_retention(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """All-time cohort size, customers retained into ``year`` and retention, per cohort month and in total."""
    star = star_of(spark, source_dir)
    cohorts = star.table("customer_cohorts").filter(F.col("cohort_month").isNotNull()) \
        .select("customer_id", "cohort_month")
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    active = star.lines("fact_sales", [], [Slicer("year", include=(year,))], columns=["customer_id"]) \
        .filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    retained = cohorts.filter(F.col("cohort_month") < start).join(active, "customer_id", "left_semi")
    size = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    kept = retained.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("retained_customers"))
    per = size.join(kept, "cohort_month", "left").select(
        "cohort_month", F.lit(False).alias("is_total"), "cohort_size", "retained_customers")
    total = cohorts.agg(F.count(F.lit(1)).alias("cohort_size")).crossJoin(
        retained.agg(F.count(F.lit(1)).alias("retained_customers"))
    ).select(F.lit(None).cast("date").alias("cohort_month"), F.lit(True).alias("is_total"), "cohort_size",
             F.when(F.col("retained_customers") > 0, F.col("retained_customers")).alias("retained_customers"))
    return per.unionByName(total).withColumn("retention",
                                             safe_div(F.col("retained_customers"), F.col("cohort_size")))


def segment_loyalty(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """Per segment in ``year``: returning share, active customers, orders per customer and a loyalty flag."""
    star = star_of(spark, source_dir)
    act = customer_activity(star, ["customer_segment"], [Slicer("year", include=(year,))], year_window(year),
                            F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    return act.select("customer_segment", "returning_pct", "active_customers", "orders_per_customer",
                      kpi_status("returning_pct").alias("loyalty_status"))


def data_trust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volumes, last refresh, fact row counts and total missing foreign keys, as (metric, value)."""
    from lineledger.plans.checks import fk_coverage_long
    star = star_of(spark, source_dir)
    sales = star.lines("fact_sales", [], REPORT_FILTER,
                       columns=["order_id", "order_item_id", "customer_id", "_ingest_ts"])
    s = sales.agg(
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.count_distinct("order_item_id").cast("double").alias("order_items"),
        F.count_distinct("customer_id").cast("double").alias("active_customers"),
        F.max(F.unix_timestamp("_ingest_ts")).cast("double").alias("last_refresh_sales"),
        F.count(F.lit(1)).cast("double").alias("rows_fact_sales"),
    )
    f = star.lines("fact_fulfilment", [], REPORT_FILTER, columns=["order_id"]) \
        .agg(F.count(F.lit(1)).cast("double").alias("rows_fact_fulfilment"))
    fk = fk_coverage_long(spark, source_dir).agg(F.sum("missing_keys").cast("double").alias("fk_missing_keys_total"))
    one = s.crossJoin(f).crossJoin(fk)
    names = ["orders", "order_items", "active_customers", "last_refresh_sales", "rows_fact_sales",
             "rows_fact_fulfilment", "fk_missing_keys_total"]
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                         for n in names])))


def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single-value cards: sales, margin, discount, cost-to-serve, delivery and customer measures."""
    star = star_of(spark, source_dir)
    s = summarize(star, [], slicers=REPORT_FILTER, want=Want(fulfilment=True, freight=True))
    cust = star.lines("fact_sales", [], REPORT_FILTER, columns=["customer_id", "order_id"]) \
        .filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count_distinct("order_id").alias("_n")) \
        .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("_n") >= 2).alias("repeat"))
    one = s.crossJoin(cust)
    return one.select(
        "net_sales", "profit", "gross_margin_pct", "discount_amount", "effective_discount_rate", "total_cts",
        "cts_pct", "fulfilment_orders", "late_rate", "avg_days_real",
        F.when(F.col("active") > 0, F.col("active")).alias("active_customers"),
        safe_div(F.when(F.col("repeat") > 0, F.col("repeat")), F.col("active")).alias("repeat_rate"),
    )

