"""Enrichment tables and the logistics, delivery, rebate and retention queries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.functions.arith import safe_div
from lineledger.operators import enrich
from lineledger.operators.joins import bounded_broadcast
from lineledger.operators.measures import base_rebate
from lineledger.operators.star import channel_key
from lineledger.plans.warehouse import Warehouse


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.open(spark, source_dir)


def product_physicals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mock unit weight, volume and storage type per product (written enrichment table)."""
    return _wh(spark, source_dir).table("product_physicals")


def fulfilment_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery line: delivery type, costs, SLA terms, resolved and derived dates, pipeline status."""
    return _wh(spark, source_dir).table("fulfilment_logistics")


def line_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales line: its logistics cost, cost-to-serve and net margin (written enrichment table)."""
    return _wh(spark, source_dir).table("sales_margin")


def contract_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebate and service terms per segment and spend tier (written enrichment table)."""
    return _wh(spark, source_dir).table("contract_terms")


def shipment_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery lines per operational pipeline status."""
    return _wh(spark, source_dir).table("fulfilment_logistics").groupBy("pipeline_status") \
        .agg(F.count(F.lit(1)).alias("line_count"))


def promotional_orders(spark: SparkSession, source_dir: str, seed: int = 42, share: float = 0.25) -> DataFrame:
    """About ``share`` of orders flagged promotional, a function of (seed, order_id) only."""
    return enrich.promotional_orders(_wh(spark, source_dir).table("fact_sales"), seed, share)


def rebate_by_contract_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual spend per customer and order year, its contract tier and the accrued rebate."""
    w = _wh(spark, source_dir)
    lines = w.star().lines("fact_sales", ["year"], columns=["customer_id", "net_sales"]) \
        .filter(F.col("year").isNotNull())
    spend = lines.groupBy("customer_id", "year").agg(F.sum("net_sales").alias("annual_spend"))
    seg = w.table("dim_customer").select("customer_id", "customer_segment")
    terms = bounded_broadcast(w.table("contract_terms").select(
        F.col("customer_segment").alias("_seg"), "tier_label", "rebate_pct", "annual_spend_min_usd",
        "annual_spend_max_usd"))
    joined = spend.join(seg, "customer_id", "left")
    tiered = joined.join(
        terms,
        (F.col("customer_segment") == F.col("_seg")) & (F.col("annual_spend_min_usd") <= F.col("annual_spend"))
        & (F.col("annual_spend") < F.col("annual_spend_max_usd")),
        "left",
    )
    return tiered.select("customer_id", F.col("year").cast("int").alias("year"), "customer_segment", "annual_spend",
                         "tier_label", "rebate_pct",
                         (F.col("annual_spend") * F.col("rebate_pct")).alias("rebate_amount"))


def customer_rebate_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market, the rebate from customers' contract tiers next to the report's volume-tiered accrual.

    A tier follows the customer's spend of the year in all markets. Sales without an order date or a tier earn nothing.
    """
    rates = rebate_by_contract_tier(spark, source_dir).select("customer_id", "year", "rebate_pct")
    sales = _wh(spark, source_dir).star().lines("fact_sales", ["market", "year"], columns=["customer_id", "net_sales"]) \
        .groupBy("market", "customer_id", F.col("year").cast("int").alias("year")).agg(F.sum("net_sales").alias("net_sales"))
    out = sales.join(rates, ["customer_id", "year"], "left").groupBy("market").agg(
        F.sum("net_sales").alias("net_sales"),
        F.coalesce(F.sum(F.col("net_sales") * F.col("rebate_pct")), F.lit(0.0)).alias("contract_rebate"))
    out = out.withColumn("report_rebate", base_rebate(F.col("net_sales")))
    return out.withColumn("difference", F.col("contract_rebate") - F.col("report_rebate"))


def otif_lite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders per order month with no late and no cancelled line."""
    lines = _wh(spark, source_dir).star().lines("fact_fulfilment", ["year_month"],
                                                columns=["order_id", "late_delivery_risk", "delivery_status"]) \
        .filter(F.col("year_month").isNotNull())
    bad = F.coalesce((F.col("late_delivery_risk") == 1) | (F.col("delivery_status") == "Shipping canceled"),
                     F.lit(False))
    per_order = lines.groupBy("year_month", "order_id").agg(F.max(bad).alias("_bad"))
    out = per_order.groupBy("year_month").agg(F.count(F.lit(1)).alias("orders"),
                                              F.count_if(~F.col("_bad")).alias("otif_orders"))
    return out.select(F.to_date(F.concat("year_month", F.lit("-01"))).alias("order_month"), "orders", "otif_orders",
                      safe_div(F.col("otif_orders"), F.col("orders")).alias("otif_rate"))


def delivery_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days from order to actual delivery per shipping mode (cancelled lines have no delivery)."""
    w = _wh(spark, source_dir)
    fl = enrich.fulfilment_logistics(w.table("fact_fulfilment"), w.table("dim_date"), keep=("shipping_mode",))
    both = F.col("order_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    days = F.when(both, F.datediff("actual_delivery_date", "order_date"))
    return fl.groupBy("shipping_mode").agg(F.count_if(both).alias("lines"), F.avg(days).alias("avg_lead_days"))


def sla_penalty_by_day(spark: SparkSession, source_dir: str, grace_days: int = 1,
                       rates: enrich.LogisticsRates = enrich.LogisticsRates()) -> DataFrame:
    """Day-accurate SLA penalty per market: 2% of net sales per day beyond the target plus grace.

    Evaluated on the Silver line that feeds both facts, so each line's net sales meets its own
    delivery days without joining the facts.
    """
    w = _wh(spark, source_dir)
    s = w.table("silver")
    target = enrich.lookup(rates.sla_days, F.col("shipping_mode_std"), rates.sla_days_default)
    real = F.coalesce(F.col("days_for_shipping_real"), F.lit(0))
    late_days = F.when(F.col("delivery_status") == "Shipping canceled", F.lit(0)) \
        .otherwise(F.greatest(F.lit(0), real - target - grace_days))
    lines = s.select(channel_key().alias("channel_key"), "net_sales", late_days.alias("late_days"))
    channels = w.star().dim("dim_channel").select("channel_key", "market")
    labelled = lines.join(channels, "channel_key", "left")
    penalty = F.col("net_sales") * rates.sla_penalty_per_day * F.col("late_days")
    return labelled.groupBy("market").agg(
        F.count_if(F.col("late_days") > 0).alias("penalised_lines"),
        F.coalesce(F.sum(penalty), F.lit(0.0)).alias("penalty_amount"),
        F.sum("net_sales").alias("net_sales"))


def cohort_activity_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each acquisition cohort active in each later month."""
    w = _wh(spark, source_dir)
    cohorts = w.table("customer_cohorts").filter(F.col("cohort_month").isNotNull()) \
        .select("customer_id", "cohort_month")
    active = w.star().lines("fact_sales", ["year_month"], columns=["customer_id"]) \
        .filter(F.col("year_month").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id", F.to_date(F.concat("year_month", F.lit("-01"))).alias("activity_month")).distinct()
    joined = active.join(cohorts, "customer_id").filter(F.col("activity_month") >= F.col("cohort_month"))
    counts = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select("cohort_month", "activity_month",
                      F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                      "cohort_size", "active_customers",
                      safe_div(F.col("active_customers"), F.col("cohort_size")).alias("retention"))


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per acquisition cohort and later activity month, with active customers and
    net sales per active customer - the revenue side of cohort retention.

    Lines are first summed per (customer, month), so the join to the cohorts sees customers,
    not lines.
    """
    w = _wh(spark, source_dir)
    cohorts = w.table("customer_cohorts").filter(F.col("cohort_month").isNotNull()) \
        .select("customer_id", "cohort_month")
    per_customer = w.star().lines("fact_sales", ["year_month"], columns=["customer_id", "net_sales"]) \
        .filter(F.col("year_month").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", F.to_date(F.concat("year_month", F.lit("-01"))).alias("activity_month")) \
        .agg(F.sum("net_sales").alias("net_sales"))
    joined = per_customer.join(cohorts, "customer_id").filter(F.col("activity_month") >= F.col("cohort_month"))
    out = joined.groupBy("cohort_month", "activity_month").agg(
        F.sum("net_sales").alias("net_sales"), F.count(F.lit(1)).alias("active_customers"))
    return out.select("cohort_month", "activity_month",
                      F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                      "net_sales", "active_customers",
                      safe_div(F.col("net_sales"), F.col("active_customers")).alias("net_sales_per_customer"))
