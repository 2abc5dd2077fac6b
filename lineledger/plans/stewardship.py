"""Work lists for people who keep the landed data clean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.operators.quality import REPLACEMENT_CHAR
from lineledger.plans.warehouse import Warehouse

PLACES = [("country", "order_country_clean"), ("country", "customer_country_clean"),
          ("city", "order_city_clean"), ("city", "customer_city_clean")]


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items that landed more than once: how their rows differ, and what the repeats add to sales and profit.

    Only rows of repeated items are compared. Exact copies are counted first, so an item with very many stays small.
    """
    lines = Warehouse.open(spark, source_dir).source("order_lines_raw")
    repeated = lines.where("order_item_id is not null").groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    versions = lines.join(repeated, "order_item_id", "left_semi").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def differs(name: str) -> Column:
        filled = F.count(name)
        return (F.min(name) != F.max(name)) | ((filled > 0) & (filled < F.count(F.lit(1))))

    def beyond_one(name: str) -> Column:
        total = F.sum(F.col(name) * F.col("_copies"))
        return total - total / F.sum(F.when(F.col(name).isNotNull(), F.col("_copies")))

    return versions.groupBy("order_item_id").agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(lines.columns) if c != "order_item_id"])).alias("differing_columns"),
        beyond_one("order_item_total").alias("extra_net_sales"), beyond_one("order_profit_per_order").alias("extra_profit"))


def text_fix_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names that are still garbled, each with the known names that it may stand for.

    A known name fits if it is as long and differs only where a character was lost. Known names are given the gaps
    of garbled ones of their length and then looked up, so names are never compared pair by pair.
    """
    w = Warehouse.open(spark, source_dir)
    garbled = F.col("value").contains(REPLACEMENT_CHAR)
    length = F.char_length("value")
    each = F.sequence(F.lit(1), F.greatest(length, F.lit(1)))
    character = lambda at: F.col("value").substr(at, F.lit(1))

    places = (w.table("silver").select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in PLACES])))
              .where("value is not null").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))
    bad = places.where(garbled).withColumns({"length": length, "gaps": F.filter(each, lambda at: character(at) == REPLACEMENT_CHAR)})
    corrections = w.table("text_fixes").select("field", F.col("good_value").alias("value"), F.lit(0).cast("long").alias("n"))
    known = (places.unionByName(corrections).where(~garbled).groupBy("field", "value").agg(F.sum("n").alias("candidate_count"))
             .withColumn("length", length))
    fitting = known.join(bad.select("field", "length", "gaps").distinct(), ["field", "length"]).select(
        "field", F.col("value").alias("candidate"), "candidate_count",
        F.array_join(F.transform(each, lambda at: F.when(F.array_contains("gaps", at), REPLACEMENT_CHAR).otherwise(character(at))), "").alias("bad_value"))
    return bad.select("field", F.col("value").alias("bad_value"), F.col("n").alias("bad_count")).join(fitting, ["field", "bad_value"], "left").select(
        "field", "bad_value", "candidate", "bad_count", "candidate_count")
