"""Data-quality reports over Silver, the written star and the enriched tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.functions.arith import safe_div
from lineledger.operators import quality
from lineledger.operators.silver import STANDARDISED
from lineledger.plans.warehouse import Warehouse
from lineledger.schemas import ENRICHED_TABLES, GOLD_TABLES

DIM_KEYS = [
    ("dim_date", "date_key"), ("dim_customer", "customer_id"), ("dim_product", "product_card_id"),
    ("dim_category", "category_id"), ("dim_department", "department_id"), ("dim_geo", "geo_key"),
    ("dim_channel", "channel_key"), ("dim_discount_band", "discount_band_key"), ("dim_market", "market"),
]
FACTS = ["fact_sales", "fact_fulfilment"]


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.open(spark, source_dir)


def _dims(w: Warehouse) -> dict[str, DataFrame]:
    return {d: w.table(d) for d, _k in DIM_KEYS}


def layer_count_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, Bronze, Silver and the three line facts must hold the same number of rows."""
    w = _wh(spark, source_dir)
    names = ["bronze", "silver", "fact_sales", "fact_fulfilment", "fact_order_item"]
    counts = [w.source("order_lines_raw").count()] + [w.table(n).count() for n in names]
    cols = ["raw_rows", "bronze_rows", "silver_rows", "fact_sales_rows", "fact_fulfilment_rows",
            "fact_order_item_rows"]
    row = spark.range(1).select(*[F.lit(c).cast("bigint").alias(n) for c, n in zip(counts, cols)])
    return row.withColumn("all_equal", F.lit(len(set(counts)) == 1))


def table_row_counts(spark: SparkSession, source_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Row count of every Silver, Gold and enriched table, optionally against expected counts."""
    w = _wh(spark, source_dir)
    names = ["silver"] + GOLD_TABLES + ENRICHED_TABLES
    counts = [("silver_build" if name == "silver" else name, n) for name, n in w.build(names)]
    return quality.table_counts(spark, counts, expected)


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys and duplicates for Silver's and both facts' line grain and every dimension key."""
    w = _wh(spark, source_dir)
    parts = [quality.key_uniqueness(w.table("silver"), "silver_build", "order_item_id")]
    parts += [quality.key_uniqueness(w.table(f), f, "order_item_id") for f in FACTS]
    parts += [quality.key_uniqueness(w.table(d), d, k) for d, k in DIM_KEYS]
    return quality.union_all(parts)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of identifiers, parsed times, zips and fact keys, one row per (table, column)."""
    w = _wh(spark, source_dir)
    return quality.union_all([
        quality.null_counts(w.table("silver"), "silver_build",
                            ["order_item_id", "order_id", "customer_id", "product_card_id", "order_ts", "ship_ts",
                             "order_zipcode", "customer_zipcode"]),
        quality.null_counts(w.table("fact_sales"), "fact_sales",
                            ["order_date_key", "geo_key", "channel_key", "discount_band_key"]),
        quality.null_counts(w.table("fact_fulfilment"), "fact_fulfilment", ["order_date_key", "ship_date_key"]),
    ])


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct time texts that did not parse, with how many rows carry each."""
    s = _wh(spark, source_dir).table("silver")
    both = s.select(
        F.explode(F.array(
            F.struct(F.lit("order_ts").alias("column_name"), F.col("order_ts_raw").alias("raw_text"),
                     F.col("order_ts").isNull().alias("failed")),
            F.struct(F.lit("ship_ts").alias("column_name"), F.col("ship_ts_raw").alias("raw_text"),
                     F.col("ship_ts").isNull().alias("failed")),
        )).alias("t")
    ).select("t.*").filter("failed")
    return both.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("failures"))


def standardization_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed by whitespace standardisation, per standardised column (NULLs not counted)."""
    s = _wh(spark, source_dir).table("silver")
    return quality.changed_rows(s, [(c, f"{c}_std") for c in STANDARDISED])


def corruption_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with U+FFFD in country and city values before and after repair."""
    s = _wh(spark, source_dir).table("silver")
    cols = ["order_country", "order_city", "customer_country", "customer_city"]
    one = s.agg(*[F.count_if(quality.corrupt(f"{c}_std")).alias(f"b_{c}") for c in cols],
                *[F.count_if(quality.corrupt(f"{c}_clean")).alias(f"a_{c}") for c in cols])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("before"), F.col(f"a_{c}").alias("after"),
                 (F.col(f"b_{c}") - F.col(f"a_{c}")).alias("fixed_rows")) for c in cols])).alias("r")).select("r.*")


def value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes of discount rate, gross sales, profit and shipping variance, and the late line count."""
    w = _wh(spark, source_dir)
    sales = w.table("fact_sales").agg(
        F.min("discount_rate").alias("min_discount_rate"), F.max("discount_rate").alias("max_discount_rate"),
        F.min("gross_sales").alias("min_gross_sales"), F.max("gross_sales").alias("max_gross_sales"),
        F.min("profit").alias("min_profit"), F.max("profit").alias("max_profit"))
    ful = w.table("fact_fulfilment").agg(
        F.min("shipping_days_variance").alias("min_variance"), F.max("shipping_days_variance").alias("max_variance"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"))
    return sales.crossJoin(ful)


def fk_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing foreign keys per path (NULL counts as missing) with the sorted orphan values."""
    w = _wh(spark, source_dir)
    dims = _dims(w)
    keys = quality.union_all([quality.fk_keys(f, w.table(f), dims) for f in FACTS])
    return keys.groupBy("fact", "fk_column").agg(
        F.sum(F.when(F.col("found"), 0).otherwise(F.col("lines"))).alias("missing"),
        F.array_sort(F.collect_list(F.when(~F.col("found"), F.col("key")))).alias("orphan_keys"))


def fk_coverage_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen rows of fact, dimension, fk, rows, missing keys (NULL not missing) and coverage."""
    w = _wh(spark, source_dir)
    dims = _dims(w)
    counts = quality.union_all([quality.fk_missing_counts(f, w.table(f), dims, null_is_missing=False) for f in FACTS])
    return counts.select("fact", "dimension", "fk_column", "rows", F.col("missing").alias("missing_keys"),
                         (1 - safe_div(F.col("missing"), F.col("rows"))).alias("coverage"))


def gold_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long report: (check, object, value) for row counts, duplicate keys, missing fks and null keys."""
    w = _wh(spark, source_dir)
    dims = _dims(w)
    rows = spark.createDataFrame([("rows", n, int(c)) for n, c in w.build(GOLD_TABLES)],
                                 "check string, object string, value bigint")
    dup_parts = [quality.key_uniqueness(w.table(d), d, k) for d, k in DIM_KEYS]
    dup_parts += [quality.key_uniqueness(w.table(f), f, "order_item_id") for f in FACTS]
    dups = quality.union_all(dup_parts).select(F.lit("duplicate_keys").alias("check"),
                                               F.col("table_name").alias("object"),
                                               F.col("duplicates").alias("value"))
    missing = quality.union_all([quality.fk_missing_counts(f, w.table(f), dims, null_is_missing=True) for f in FACTS]) \
        .select(F.lit("missing_fk").alias("check"), F.concat_ws(".", "fact", "fk_column").alias("object"),
                F.col("missing").alias("value"))
    null_cols = {"fact_sales": ["order_item_id", "order_id", "customer_id", "order_date_key"],
                 "fact_fulfilment": ["order_item_id", "order_id", "customer_id", "order_date_key", "ship_date_key"]}
    nulls = quality.union_all([quality.null_counts(w.table(f), f, cols) for f, cols in null_cols.items()]) \
        .select(F.lit("null_key").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("object"),
                F.col("null_count").alias("value"))
    return quality.union_all([rows, dups, missing, nulls])


# ---------------------------------------------------------------- enrichment integrity

def cost_exceeds_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose per-line logistics cost exceeds their gross sales, and their share."""
    m = _wh(spark, source_dir).table("sales_margin")
    return m.agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("cost_to_serve_amount") > F.col("gross_revenue")).alias("exceeding")) \
        .withColumn("share", safe_div(F.col("exceeding"), F.col("lines")))


def date_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated after their expected delivery, and deliveries without a ship date."""
    f = _wh(spark, source_dir).table("fulfilment_logistics")
    return f.agg(
        F.count_if(F.col("order_date") > F.col("expected_delivery_date")).alias("order_after_expected"),
        F.count_if(F.col("actual_delivery_date").isNotNull() & F.col("ship_date").isNull())
        .alias("delivery_without_ship"))


def discount_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose discount exceeds the gross sales."""
    s = _wh(spark, source_dir).table("fact_sales")
    return s.agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("discount_amount") > F.col("gross_sales")).alias("discount_above_gross"))


def bridge_integrity(spark: SparkSession, source_dir: str, tol: float = 0.02) -> DataFrame:
    """Sales lines where gross minus discount misses net sales by more than ``tol``."""
    s = _wh(spark, source_dir).table("fact_sales")
    gap = F.abs(F.col("gross_sales") - F.col("discount_amount") - F.col("net_sales"))
    return s.agg(F.lit(float(tol)).alias("tol"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(gap > tol).alias("mismatches"))


def negative_margin_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with a negative net margin after cost-to-serve, and their share."""
    m = _wh(spark, source_dir).table("sales_margin")
    return m.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("net_margin") < 0).alias("negative")) \
        .withColumn("share", safe_div(F.col("negative"), F.col("lines")))
