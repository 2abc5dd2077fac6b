"""Gold star schema: dimensions, line facts, the wide fact and customer cohorts.

Facts are a join-free projection of Silver (hash keys are computed in place), so building
them never shuffles. Each dimension is one aggregation on its key; where a key's lines
disagree, the line with the latest order time (NULL last), then the highest order_item_id,
wins - an associative max, so it combines map-side and survives a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.functions.bands import DISCOUNT_BANDS, discount_band
from lineledger.functions.keys import surrogate_key
from lineledger.functions.times import date_key, parse_timestamp


def line_rank(ts: F.Column, tie: F.Column) -> F.Column:
    """Lexicographic (has time, time, tie id) packed into one decimal(38,0), NULL time lowest.

    Seconds since 1970 (shifted to be non-negative) take 12 digits and the id (shifted) 20, so
    the packing keeps the order exactly for second-precision times. A fixed-width decimal keeps
    the aggregation hash-based instead of sort-based.
    """
    d = "decimal(38,0)"

    def big(n: int) -> F.Column:
        return F.lit(Decimal(n)).cast(d)

    has_ts = F.when(ts.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast(d)
    secs = F.coalesce(F.unix_seconds(ts) + F.lit(300_000_000_000), F.lit(0)).cast(d)
    ident = F.coalesce(tie.cast(d) + big(10 ** 19), big(0))
    return (has_ts * big(10 ** 32) + secs * big(10 ** 20) + ident).cast(d)


def latest_per_key(df: DataFrame, key: str | list[str], values: dict[str, object],
                   ts: str = "order_ts", tie: str = "order_item_id") -> DataFrame:
    """One row per non-null key with the values of its latest line (ts NULL last, then highest tie).

    Two steps: a hash aggregation to one row per distinct (key, values) with the best rank of
    its lines - this pass sees every line and combines map-side - then, over that small set, the
    values with the highest rank (ties broken by the values, so every run picks the same row).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = {n: (F.col(c) if isinstance(c, str) else c) for n, c in values.items()}
    keyed = df.filter(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    combos = (
        keyed.select(*keys, *[c.alias(f"_v_{n}") for n, c in cols.items()],
                     line_rank(F.col(ts), F.col(tie)).alias("_rank"))
        .groupBy(*keys, *[f"_v_{n}" for n in cols]).agg(F.max("_rank").alias("_rank"))
    )
    best = F.max(F.struct(F.col("_rank"), F.struct(*[F.col(f"_v_{n}").alias(n) for n in cols]).alias("_v")))
    return combos.groupBy(*keys).agg(best.alias("_m")).select(*keys, *[F.col(f"_m._v.{n}").alias(n) for n in cols])


def geo_key() -> F.Column:
    return surrogate_key(F.col("order_country_clean_key"), F.col("order_state_key"), F.col("order_city_clean_key"))


def channel_key() -> F.Column:
    return surrogate_key(F.col("market_key"), F.col("order_region_key"), F.col("shipping_mode_key"))


def dim_date(silver: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest order or ship date."""
    bounds = silver.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    )
    d = F.col("date")
    return (
        bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
        .select(
            date_key(d, "int").alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
            (F.year(d) * 100 + F.month(d)).cast("int").alias("month_sort"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter_label"),
            F.weekofyear(d).alias("week_of_year"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.dayofweek(d).alias("day_of_week"),
        )
    )


def dim_customer(silver: DataFrame) -> DataFrame:
    return latest_per_key(silver, "customer_id", {
        "customer_segment": "customer_segment",
        "customer_country": "customer_country_clean",
        "customer_state": "customer_state_std",
        "customer_city": "customer_city_clean",
        "customer_zipcode": "customer_zipcode_std",
        "latitude": "latitude",
        "longitude": "longitude",
        "customer_country_key": "customer_country_clean_key",
        "customer_state_key": "customer_state_key",
        "customer_city_key": "customer_city_clean_key",
        "customer_zipcode_key": "customer_zipcode_key",
    })


def dim_product(silver: DataFrame) -> DataFrame:
    return latest_per_key(silver, "product_card_id", {
        "product_name": "product_name",
        "product_category_id": "product_category_id",
        "category_id": "category_id",
        "department_id": "department_id",
        "catalog_price": "catalog_price",
        "product_description": "product_description",
        "product_status": "product_status",
    })


def _bronze_timed(bronze: DataFrame) -> DataFrame:
    """Bronze ids typed (a text landing keeps text in Bronze) and the order time parsed."""
    return bronze.withColumns({
        "category_id": F.col("category_id").try_cast("bigint"),
        "department_id": F.col("department_id").try_cast("bigint"),
        "order_item_id": F.col("order_item_id").try_cast("bigint"),
        "order_ts": parse_timestamp(F.col("order_date_dateorders")),
    })


def dim_category(bronze: DataFrame) -> DataFrame:
    """Category names come from Bronze because Silver drops them; names are kept as landed."""
    return latest_per_key(_bronze_timed(bronze).select("category_id", "category_name", "order_ts", "order_item_id"),
                          "category_id", {"category_name": "category_name"})


def dim_department(bronze: DataFrame) -> DataFrame:
    return latest_per_key(_bronze_timed(bronze).select("department_id", "department_name", "order_ts", "order_item_id"),
                          "department_id", {"department_name": "department_name"})


def dim_geo(silver: DataFrame) -> DataFrame:
    """Delivery places keyed by the hash of the repaired country, state and city keys."""
    return latest_per_key(silver.withColumn("geo_key", geo_key()), "geo_key", {
        "country": "order_country_clean",
        "state": "order_state_std",
        "city": "order_city_clean",
    })


def dim_channel(silver: DataFrame) -> DataFrame:
    return latest_per_key(silver.withColumn("channel_key", channel_key()), "channel_key", {
        "market": "market_std",
        "order_region": "order_region_std",
        "shipping_mode": "shipping_mode_std",
        "market_key": "market_key",
        "order_region_key": "order_region_key",
        "shipping_mode_key": "shipping_mode_key",
    })


def dim_discount_band(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("discount_band_key", T.IntegerType()),
        T.StructField("discount_band_label", T.StringType()),
        T.StructField("rate_min", T.DoubleType()),
        T.StructField("rate_max", T.DoubleType()),
    ])
    return spark.createDataFrame(DISCOUNT_BANDS, schema)


def dim_market(channel: DataFrame) -> DataFrame:
    return channel.filter(F.col("market").isNotNull()).select("market").distinct()


IDS = ["order_item_id", "order_id", "customer_id", "product_card_id", "category_id", "department_id"]


def fact_sales(silver: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """The sales side of each line; ``also`` names Silver columns to keep at the end, as in the other facts."""
    return silver.select(
        *IDS,
        date_key(F.col("order_date"), "bigint").alias("order_date_key"),
        geo_key().alias("geo_key"),
        channel_key().alias("channel_key"),
        discount_band(F.col("discount_rate")).alias("discount_band_key"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "gross_sales", "net_sales", "discount_amount", "discount_rate", "profit", "unit_price",
        "order_status", "_ingest_ts", "_batch_id", *also,
    )


def fact_fulfilment(silver: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    return silver.select(
        *IDS,
        date_key(F.col("order_date"), "bigint").alias("order_date_key"),
        date_key(F.col("ship_date"), "bigint").alias("ship_date_key"),
        geo_key().alias("geo_key"),
        channel_key().alias("channel_key"),
        real.cast("bigint").alias("days_for_shipping_real"),
        sched.cast("bigint").alias("days_for_shipment_scheduled"),
        (real - sched).cast("bigint").alias("shipping_days_variance"),
        F.col("late_delivery_risk").cast("bigint").alias("late_delivery_risk"),
        F.col("is_late_by_days").cast("bigint").alias("is_late_by_days"),
        "delivery_status",
        F.col("shipping_mode_std").alias("shipping_mode"),
        "order_status", "order_zipcode", "_ingest_ts", "_batch_id", *also,
    )


def fact_order_item(silver: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Wide line fact with sales and delivery columns and the labels as landed."""
    return silver.select(
        *IDS,
        date_key(F.col("order_date"), "int").alias("order_date_key"),
        date_key(F.col("ship_date"), "int").alias("ship_date_key"),
        "gross_sales", "net_sales", "discount_amount", "discount_rate", "profit", "quantity", "unit_price",
        "days_for_shipping_real", "days_for_shipment_scheduled", "late_delivery_risk", "is_late_by_days",
        "delivery_status", "shipping_mode", "order_status", "market", "order_region", "order_country",
        "order_state", "order_city", "order_zipcode", "_ingest_ts", "_batch_id", *also,
    )


def by_order_date(fact: DataFrame) -> DataFrame:
    """Sort each output file of a fact by order date (no shuffle), so Parquet row-group statistics
    let date slicers skip most of a file."""
    return fact.sortWithinPartitions("order_date_key")


def key_to_date(key: F.Column) -> F.Column:
    """yyyyMMdd integer back to a date."""
    return F.make_date((key / 10000).cast("int"), ((key % 10000) / 100).cast("int"), (key % 100).cast("int"))


def customer_cohorts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """All-time first purchase per customer; independent of any report filter."""
    first = (
        sales.filter(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
        .groupBy("customer_id").agg(F.min("order_date_key").alias("first_key"))
    )
    fp = key_to_date(F.col("first_key"))
    return (
        customers.select("customer_id").join(first, "customer_id", "left")
        .select(
            "customer_id",
            fp.alias("first_purchase_date"),
            F.col("first_key").cast("int").alias("first_order_date_key"),
            F.trunc(fp, "month").alias("cohort_month"),
            F.date_format(fp, "yyyy-MM").alias("first_purchase_year_month"),
            (F.year(fp) * 100 + F.month(fp)).cast("int").alias("first_purchase_year_month_sort"),
        )
    )
