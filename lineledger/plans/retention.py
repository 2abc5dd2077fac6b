"""Customers and channels that buy less than they used to."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.operators.ranking import rank_by_amount
from lineledger.plans.analysis import star_of


def _months_before(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def _key(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def customers_at_risk(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers with fewer orders in the twelve months up to ``as_of`` than in the twelve before, most valuable first in rank.

    ``as_of`` is the latest order date unless given. ``value_rank`` goes by the sales of the earlier year.
    """
    star = star_of(spark, source_dir)
    sales = star.table("fact_sales")
    if as_of is None:
        latest = sales.agg(F.max("order_date_key")).first()[0]
        as_of = dt.datetime.strptime(str(latest or 19700101), "%Y%m%d").date()
    after = as_of + dt.timedelta(days=1)
    day = F.col("order_date_key")
    recent = day >= _key(_months_before(after, 12))
    orders = (sales.where(day.between(_key(_months_before(after, 24)), _key(as_of)) & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "order_id").agg(
                  F.max(~recent).alias("_before"), F.max(recent).alias("_recent"), F.max(day).alias("_last"),
                  F.sum(F.when(~recent, F.col("net_sales"))).alias("_sales_before"),
                  F.sum(F.when(recent, F.col("net_sales"))).alias("_sales_recent")))
    fewer = orders.groupBy("customer_id").agg(
        F.count_if("_before").alias("orders_before"), F.count_if("_recent").alias("orders_recent"),
        F.sum("_sales_before").alias("net_sales_before"), F.sum("_sales_recent").alias("net_sales_recent"),
        F.to_date(F.max("_last").cast("string"), "yyyyMMdd").alias("last_order_date")).where("orders_recent < orders_before")
    segments = star.table("dim_customer").select("customer_id", "customer_segment")
    return rank_by_amount(fewer, "net_sales_before", "value_rank").join(segments, "customer_id", "left").select(
        "customer_id", "customer_segment", "orders_before", "orders_recent", "net_sales_before", "net_sales_recent",
        "last_order_date", "value_rank")


def underperforming_channels(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How far each channel's last three months fall short of the same months a year ago, carried forward by the overall trend.

    ``as_of`` is the latest order date unless given. Channels ahead of the trend have a negative shortfall. Without any sales
    a year ago there is no trend, and expectation, shortfall and rank are null.
    """
    star = star_of(spark, source_dir)
    sales = star.table("fact_sales")
    if as_of is None:
        latest = sales.agg(F.max("order_date_key")).first()[0]
        as_of = dt.datetime.strptime(str(latest or 19700101), "%Y%m%d").date()
    after = as_of + dt.timedelta(days=1)
    day = F.col("order_date_key")
    recent = day.between(_key(_months_before(after, 3)), _key(as_of))
    before = (day >= _key(_months_before(after, 15))) & (day < _key(_months_before(after, 12)))
    channels = sales.where(recent | before).groupBy("channel_key").agg(
        F.sum(F.when(before, F.coalesce("net_sales", F.lit(0.0))).otherwise(0.0)).alias("net_sales_before"),
        F.sum(F.when(recent, F.coalesce("net_sales", F.lit(0.0))).otherwise(0.0)).alias("net_sales_recent"))
    total_before, total_recent = channels.agg(F.sum("net_sales_before"), F.sum("net_sales_recent")).first()
    trend = F.lit(total_recent / total_before if total_before else None).cast("double")
    compared = (channels.withColumn("expected_net_sales", F.col("net_sales_before") * trend)
                .withColumn("shortfall", F.round(F.col("expected_net_sales") - F.col("net_sales_recent"), 2)))
    labels = star.table("dim_channel").select("channel_key", "market", "order_region", "shipping_mode")
    return rank_by_amount(compared, "shortfall", "_rank").join(labels, "channel_key", "left").select(
        "channel_key", "market", "order_region", "shipping_mode", "net_sales_before", "net_sales_recent", "expected_net_sales",
        "shortfall", F.when(F.col("shortfall").isNotNull(), F.col("_rank")).cast("long").alias("shortfall_rank"))
