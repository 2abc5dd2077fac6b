"""Data-quality checks. Each returns a small DataFrame of counts; checks on one table share one scan."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


REPLACEMENT_CHAR = "�"

# Foreign-key paths of each fact: (fk column, dimension, dimension key).
FK_PATHS = {
    "fact_sales": [
        ("customer_id", "dim_customer", "customer_id"),
        ("product_card_id", "dim_product", "product_card_id"),
        ("category_id", "dim_category", "category_id"),
        ("department_id", "dim_department", "department_id"),
        ("order_date_key", "dim_date", "date_key"),
        ("geo_key", "dim_geo", "geo_key"),
        ("channel_key", "dim_channel", "channel_key"),
        ("discount_band_key", "dim_discount_band", "discount_band_key"),
    ],
    "fact_fulfilment": [
        ("customer_id", "dim_customer", "customer_id"),
        ("product_card_id", "dim_product", "product_card_id"),
        ("category_id", "dim_category", "category_id"),
        ("department_id", "dim_department", "department_id"),
        ("order_date_key", "dim_date", "date_key"),
        ("geo_key", "dim_geo", "geo_key"),
        ("channel_key", "dim_channel", "channel_key"),
        ("ship_date_key", "dim_date", "date_key"),
    ],
}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fk_keys(fact_name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every key that a fact uses: fact, dimension, fk_column, key (text), its lines, and whether the dimension has it.

    The fact is read once and its keys are counted before they meet the dimensions. Each path also has a row for a
    NULL key of no lines, so that an empty fact shows its paths.
    """
    paths = FK_PATHS[fact_name]

    def each(key) -> F.Column:
        return F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(fk).alias("fk_column"), key(fk).cast("string").alias("key"))
                                  for fk, d, _k in paths]))

    used = (fact.select(each(F.col)).groupBy("dimension", "fk_column", "key").agg(F.count(F.lit(1)).alias("lines"))
            .unionByName(fact.sparkSession.range(1).select(each(lambda _fk: F.lit(None))).withColumn("lines", F.lit(0).cast("long"))))
    known = union_all([dims[d].select(F.lit(d).alias("_dimension"), F.col(k).cast("string").alias("_key")).distinct()
                       for d, k in sorted({(d, k) for _fk, d, k in paths})])
    joined = used.join(known, (F.col("dimension") == F.col("_dimension")) & (F.col("key") == F.col("_key")), "left")
    return joined.select(F.lit(fact_name).alias("fact"), "dimension", "fk_column", "key", "lines", F.col("_key").isNotNull().alias("found"))


def fk_missing_counts(fact_name: str, fact: DataFrame, dims: dict[str, DataFrame],
                      null_is_missing: bool) -> DataFrame:
    """One row per path: fact, dimension, fk_column, rows, missing."""
    missing = ~F.col("found") if null_is_missing else ~F.col("found") & F.col("key").isNotNull()
    return fk_keys(fact_name, fact, dims).groupBy("fact", "dimension", "fk_column").agg(
        F.sum("lines").alias("rows"), F.sum(F.when(missing, F.col("lines")).otherwise(0)).alias("missing"))


def fk_orphans(fact_name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null fk values absent from their dimension: fact, fk_column, orphan (text)."""
    return fk_keys(fact_name, fact, dims).where("not found and key is not null").select("fact", "fk_column", F.col("key").alias("orphan"))


def key_uniqueness(df: DataFrame, table: str, key: str) -> DataFrame:
    """rows, distinct non-null keys and duplicates = rows - distinct (NULL keys count as duplicates)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
    )


def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, rows, null_count (one scan)."""
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    return one.select(
        F.lit(table).alias("table_name"), "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"))
                            for c in cols])).alias("_c"),
    ).select("table_name", "_c.column_name", "rows", "_c.null_count")


def changed_rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows where both values are non-null and differ, per (original, standardised) pair."""
    one = df.agg(*[F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).alias(a)
                   for a, b in pairs])
    return one.select(F.explode(F.array(*[F.struct(F.lit(a).alias("column_name"),
                                                   F.col(a).alias("changed_rows")) for a, _b in pairs]))
                      .alias("_c")).select("_c.*")


def corrupt(c: str) -> F.Column:
    return F.col(c).contains(REPLACEMENT_CHAR)


def table_counts(spark: SparkSession, counts: list[tuple[str, int]], expected: dict[str, int] | None = None
                 ) -> DataFrame:
    """One row per table with its count, optionally checked against an expected count."""
    expected = expected or {}
    rows = [(n, int(c), expected.get(n), None if n not in expected else int(c) == int(expected[n]))
            for n, c in counts]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
        T.StructField("expected_count", T.LongType()), T.StructField("matches", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)

