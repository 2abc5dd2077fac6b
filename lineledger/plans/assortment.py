"""What customers buy together, and what moves the sales of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.plans.analysis import star_of
from lineledger.sources.files import read_source


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that an order holds, with how much more often than by chance (``lift``).

    Orders count once for a product, however many lines they have. Lines without a product name no pair, but their
    orders count among all orders. Orders with one product are left out before products are paired.
    """
    lines = read_source(spark, source_dir, "order_lines_raw").select("order_id", F.col("product_card_id").alias("product"))
    all_orders = lines.agg(F.count_distinct("order_id")).first()[0]
    held = lines.dropna().distinct()
    orders = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    several = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("order_id")
    mixed = held.join(several, "order_id")
    pairs = (mixed.withColumnRenamed("product", "product_a").join(mixed.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def sales_change_drivers(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """Change in net sales from the year before to ``year`` by market and category, split into its causes.

    For products sold in both years: more or fewer units (volume), another list price (price) and another discount
    (discount). Sales of products sold in one of the years only are the change of range. The four add up to the change.
    """
    star = star_of(spark, source_dir)
    this_year = F.col("order_date_key") >= year * 10000
    facts = {"q": "quantity", "g": "gross_sales", "n": "net_sales"}
    sums = [F.sum(F.when(this_year if when else ~this_year, F.col(fact)).otherwise(0)).alias(f"{short}{when}")
            for short, fact in facts.items() for when in (0, 1)]
    names = [f"{short}{when}" for short in facts for when in (0, 1)]
    by_channel = (star.table("fact_sales").where(F.col("order_date_key").between((year - 1) * 10000, year * 10000 + 1231))
                  .dropna(subset=list(facts.values())).groupBy("channel_key", "category_id", "product_card_id").agg(*sums))
    products = (by_channel.join(star.table("dim_channel").select("channel_key", "market"), "channel_key", "left")
                .groupBy("market", "category_id", "product_card_id").agg(*[F.sum(n).alias(n) for n in names]))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    effects = {
        "volume_effect": F.when(both, F.expr("(q1 - q0) * n0 / q0")),
        "price_effect": F.when(both, F.expr("g1 - q1 * g0 / q0")),
        "discount_effect": F.when(both, F.expr("(n1 - g1) - q1 * (n0 - g0) / q0")),
        "range_effect": F.when(~both, F.expr("n1 - n0")),
    }
    return products.groupBy("market", "category_id").agg(
        F.sum("n0").alias("net_sales_before"), F.sum("n1").alias("net_sales_now"),
        *[F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 2).alias(name) for name, effect in effects.items()])
