"""Logistics, delivery-date, promotion and margin attributes for the Gold tables.

All rates are parameters with the defaults below. Every draw is a hash of a business key
and a seed, never of row order, so reruns and repartitioning give the same output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.functions.times import date_key
from lineledger.operators.joins import bounded_broadcast

# Mock unit weights (kg) and their probabilities.
UNIT_WEIGHTS = [0.2, 0.3, 0.5, 0.8, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 12.0, 20.0]
WEIGHT_PROBABILITIES = [0.08, 0.10, 0.15, 0.15, 0.15, 0.12, 0.10, 0.07, 0.04, 0.02, 0.01, 0.01]

# Contract terms per segment and spend tier:
# segment, tier, annual spend min, max (USD), rebate, payment days, service level target.
CONTRACT_TERMS = [
    ("Consumer", "Bronze", 0, 100_000, 0.010, 30, 0.90),
    ("Consumer", "Silver", 100_000, 500_000, 0.020, 30, 0.92),
    ("Consumer", "Gold", 500_000, 9_999_999, 0.030, 45, 0.95),
    ("Corporate", "Bronze", 0, 200_000, 0.020, 30, 0.92),
    ("Corporate", "Silver", 200_000, 1_000_000, 0.030, 45, 0.95),
    ("Corporate", "Gold", 1_000_000, 9_999_999, 0.050, 60, 0.98),
    ("Home Office", "Bronze", 0, 50_000, 0.010, 30, 0.90),
    ("Home Office", "Silver", 50_000, 200_000, 0.020, 30, 0.92),
    ("Home Office", "Gold", 200_000, 9_999_999, 0.030, 45, 0.95),
]
CONTRACT_PENALTY_PER_DAY = 0.02
CONTRACT_GRACE_HOURS = 24


@dataclass(frozen=True)
class LogisticsRates:
    """Per-line logistics tariffs, keyed by shipping mode or delivery type."""

    freight: dict = field(default_factory=lambda: {
        "Same Day": 8.50, "First Class": 5.00, "Second Class": 3.00, "Standard Class": 1.75})
    freight_default: float = 2.00
    fuel_share: float = 0.08
    delivery_type: dict = field(default_factory=lambda: {
        "Same Day": "Same-Day Express", "First Class": "Major DC Pallet Drop"})
    delivery_type_default: str = "Regional Fragmented Delivery"
    handling: dict = field(default_factory=lambda: {
        "Same-Day Express": 4.00, "Major DC Pallet Drop": 2.50, "Regional Fragmented Delivery": 1.50})
    sla_days: dict = field(default_factory=lambda: {
        "Same Day": 1, "First Class": 3, "Second Class": 5, "Standard Class": 7})
    sla_days_default: int = 7
    sla_penalty_per_day: float = 0.02


# Delivery status -> operational pipeline status.
PIPELINE_STATUS = {
    "Late delivery": "In Transit - Late",
    "Advance shipping": "In Transit - On Time",
    "Shipping on time": "In Transit - On Time",
    "Shipping canceled": "Backordered / Canceled",
}


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Literal map lookup with a default (stays inside generated code)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, key)
    return found if default is None else F.coalesce(found, F.lit(default))


def unit_draw(seed: int, salt: str, key: Column) -> Column:
    """Uniform value in [0, 1) from a hash of (seed, salt, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40))


def product_physicals(products: DataFrame, seed: int = 42) -> DataFrame:
    """Mock unit weight, volume and storage type per product, a function of (seed, product) only."""
    u = unit_draw(seed, "weight", F.col("product_card_id"))
    weight = None
    cumulative = 0.0
    for w, p in zip(UNIT_WEIGHTS[:-1], WEIGHT_PROBABILITIES[:-1]):
        cumulative += p
        weight = F.when(u < cumulative, F.lit(w)) if weight is None else weight.when(u < cumulative, F.lit(w))
    weight = weight.otherwise(F.lit(UNIT_WEIGHTS[-1]))
    factor = 0.7 + 0.7 * unit_draw(seed, "volume", F.col("product_card_id"))
    return (
        products.select("product_card_id")
        .withColumn("unit_weight_kg", weight)
        .withColumn("unit_volume_m3", F.round(F.col("unit_weight_kg") * 0.0015 * factor, 5))
        .withColumn("storage_type", F.when(F.col("unit_weight_kg") >= 5, "Pallet").otherwise("Carton"))
    )


def _logistics_columns(mode: Column, rates: LogisticsRates) -> dict[str, Column]:
    dtype = lookup(rates.delivery_type, mode, rates.delivery_type_default)
    freight = lookup(rates.freight, mode, rates.freight_default).cast("double")
    fuel = F.round(freight * rates.fuel_share, 4)
    handling = lookup(rates.handling, dtype).cast("double")
    return {"delivery_type": dtype, "base_freight_cost": freight, "fuel_surcharge": fuel,
            "warehouse_handling_fee": handling}


def _calendar_lookup(calendar: DataFrame, key_col: str, out: str) -> DataFrame:
    return bounded_broadcast(calendar.select(F.col("date_key").cast("bigint").alias(key_col),
                                             F.col("date").alias(out)))


def fulfilment_logistics(fulfilment: DataFrame, calendar: DataFrame,
                         rates: LogisticsRates = LogisticsRates(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Per delivery line: type, freight, fuel, handling, SLA terms, resolved and derived dates, status.

    ``keep`` names fact columns to carry along for summaries (e.g. shipping_mode).
    """
    mode = F.col("shipping_mode")
    cols = _logistics_columns(mode, rates)
    lines = (
        fulfilment
        .join(_calendar_lookup(calendar, "order_date_key", "order_date"), "order_date_key", "left")
        .join(_calendar_lookup(calendar, "ship_date_key", "ship_date"), "ship_date_key", "left")
    )
    sla = lookup(rates.sla_days, mode, rates.sla_days_default).cast("int")
    actual = F.when(~F.col("delivery_status").eqNullSafe("Shipping canceled"),
                    F.date_add("ship_date", F.coalesce(F.col("days_for_shipping_real"), F.lit(0)).cast("int")))
    return lines.select(
        "order_item_id",
        cols["delivery_type"].alias("delivery_type"),
        cols["base_freight_cost"].alias("base_freight_cost"),
        cols["fuel_surcharge"].alias("fuel_surcharge"),
        cols["warehouse_handling_fee"].alias("warehouse_handling_fee"),
        (cols["base_freight_cost"] + cols["fuel_surcharge"] + cols["warehouse_handling_fee"]).alias("total_logistics_cost"),
        sla.alias("sla_target_days"),
        F.lit(rates.sla_penalty_per_day).cast("double").alias("sla_penalty_pct_per_day"),
        "order_date",
        "ship_date",
        F.date_add("ship_date", sla).alias("expected_delivery_date"),
        actual.alias("actual_delivery_date"),
        lookup(PIPELINE_STATUS, F.col("delivery_status"), "Unknown").alias("pipeline_status"),
        *keep,
    )


def promotional_flag(order_id: Column, seed: int = 42, share: float = 0.25) -> Column:
    """0/1 flag that depends only on (seed, order_id): all lines of an order agree."""
    return (unit_draw(seed, "promo", order_id) < share).cast("int")


def promotional_orders(sales: DataFrame, seed: int = 42, share: float = 0.25) -> DataFrame:
    return sales.select("order_item_id", "order_id",
                        promotional_flag(F.col("order_id"), seed, share).alias("is_promotional"))


def line_margin(silver: DataFrame, calendar: DataFrame, rates: LogisticsRates = LogisticsRates(),
                seed: int = 42, share: float = 0.25) -> DataFrame:
    """Per sales line: its own logistics cost, cost-to-serve and net margin.

    Computed from the Silver line that feeds both facts, so a repeated line takes its own
    costs and nothing fans out (order_item_id alone is not unique).
    """
    cols = _logistics_columns(F.col("shipping_mode_std"), rates)
    cts = cols["base_freight_cost"] + cols["fuel_surcharge"] + cols["warehouse_handling_fee"]
    keyed = silver.withColumn("order_date_key", date_key(F.col("order_date"), "bigint"))
    lines = keyed.join(_calendar_lookup(calendar, "order_date_key", "_order_date"), "order_date_key", "left")
    return lines.select(
        "order_item_id",
        F.col("_order_date").alias("order_date"),
        promotional_flag(F.col("order_id"), seed, share).alias("is_promotional"),
        cols["delivery_type"].alias("delivery_type"),
        cols["base_freight_cost"].alias("base_freight_cost"),
        cols["fuel_surcharge"].alias("fuel_surcharge"),
        cols["warehouse_handling_fee"].alias("warehouse_handling_fee"),
        F.col("gross_sales").alias("gross_revenue"),
        cols["fuel_surcharge"].alias("base_fuel_cost"),
        cts.alias("cost_to_serve_amount"),
        F.round(F.col("profit") - cts, 4).alias("net_margin"),
    )


CONTRACT_TERMS_SCHEMA = T.StructType([
    T.StructField("customer_segment", T.StringType()),
    T.StructField("tier_label", T.StringType()),
    T.StructField("annual_spend_min_usd", T.IntegerType()),
    T.StructField("annual_spend_max_usd", T.IntegerType()),
    T.StructField("rebate_pct", T.DoubleType()),
    T.StructField("payment_terms_days", T.IntegerType()),
    T.StructField("sla_service_level_target_pct", T.DoubleType()),
    T.StructField("sla_penalty_pct_per_day", T.DoubleType()),
    T.StructField("grace_period_hours", T.IntegerType()),
])


def contract_terms(spark: SparkSession) -> DataFrame:
    """Rebate and service terms by segment and annual spend tier (9 rows)."""
    rows = [(*r, CONTRACT_PENALTY_PER_DAY, CONTRACT_GRACE_HOURS) for r in CONTRACT_TERMS]
    return spark.createDataFrame(rows, CONTRACT_TERMS_SCHEMA)
