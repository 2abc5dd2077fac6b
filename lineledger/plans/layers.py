"""Layer jobs (Bronze, corrections, Silver, Gold, enrichment, export, refresh) and their tables.

Every function takes ``(spark, source_dir, ...)``: ``source_dir`` holds the landed Parquet
inputs ``order_lines_raw``, ``text_fixes`` and ``text_fix_updates``.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.functions.names import normalize_names
from lineledger.operators import quality
from lineledger.operators.bronze import DEFAULT_BATCH_ID
from lineledger.operators.silver import KEYED, REPAIRED, STANDARDISED, ZIPS
from lineledger.plans.warehouse import ALL_TABLES, Warehouse
from lineledger.schemas import ENRICHED_TABLES, GOLD_TABLES, contract, schema_differences
from lineledger.sources.files import export_csv, read_csv
from lineledger.sources.releases import Part, Releases, Table
from lineledger.sources.store import new_run_id


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.open(spark, source_dir, recheck=True)


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, int(c)) for n, c in rows], schema)


# ---------------------------------------------------------------- Bronze and Silver

def bronze_ingest(spark: SparkSession, source_dir: str, batch_id: str = DEFAULT_BATCH_ID,
                  ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Land the raw export as Bronze (clean names, audit columns) and check no row was lost."""
    if batch_id == DEFAULT_BATCH_ID and ingest_ts is None:
        w = _wh(spark, source_dir)
    else:
        w = Warehouse(spark, source_dir, batch_id=batch_id, ingest_ts=ingest_ts)
    landed = w.row_count("bronze")
    raw = w.source("order_lines_raw").count()
    if landed != raw:
        raise RuntimeError(f"bronze has {landed} rows, the raw export {raw}")
    return w.table("bronze")


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw header with its position and cleaned snake_case name."""
    raw = _wh(spark, source_dir).source("order_lines_raw").columns
    rows = [(i + 1, r, c) for i, (r, c) in enumerate(zip(raw, normalize_names(raw)))]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("raw_name", T.StringType()),
                           T.StructField("clean_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def text_fixes_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correction table after merging the update batch (conflicting keys quarantined)."""
    return _wh(spark, source_dir).table("text_fixes")


def text_fixes_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update rows rejected because their key carried conflicting corrections."""
    return _wh(spark, source_dir).table("text_fixes_quarantine")


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Silver lines: typed, PII-free, standardised, keyed and repaired."""
    return _wh(spark, source_dir).table("silver")


def parse_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order and ship time texts with their parsed timestamps and dates, one row per line."""
    return silver_build(spark, source_dir).select(
        "order_item_id", "order_ts_raw", "ship_ts_raw", "order_ts", "ship_ts", "order_date", "ship_date")


def standardize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whitespace-standardised *_std forms of the market, region, mode and place texts."""
    order = ["market", "order_region", "shipping_mode", "order_country", "order_state", "order_city",
             "order_zipcode", "customer_country", "customer_state", "customer_city", "customer_zipcode"]
    assert set(order) == set(STANDARDISED) | set(ZIPS)
    return silver_build(spark, source_dir).select("order_item_id", *[f"{c}_std" for c in order])


def location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical *_key matching keys (US spellings folded to USA, NULL zip as '')."""
    return silver_build(spark, source_dir).select("order_item_id", *[f"{c}_key" for c in KEYED])


def apply_text_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired country and city names (*_clean) and their keys (*_clean_key)."""
    cols = list(REPAIRED)
    return silver_build(spark, source_dir).select(
        "order_item_id", *[f"{c}_clean" for c in cols], *[f"{c}_clean_key" for c in cols])


def silver_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row Silver report: reconciliation, parse failures, null ids, changes, corruption, null zips."""
    w = _wh(spark, source_dir)
    s = w.table("silver")
    std4 = ["order_country_std", "order_city_std", "customer_country_std", "customer_city_std"]
    clean4 = ["order_country_clean", "order_city_clean", "customer_country_clean", "customer_city_clean"]

    def any_of(cols: list[str]) -> F.Column:
        return F.greatest(*[F.coalesce(quality.corrupt(c), F.lit(False)) for c in cols])

    raw_rows = w.source("order_lines_raw").count()
    return s.agg(
        F.lit(raw_rows).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("order_ts").isNull()).alias("null_order_ts"),
        F.count_if(F.col("ship_ts").isNull()).alias("null_ship_ts"),
        F.count_if(F.col("order_item_id").isNull() | F.col("order_id").isNull() | F.col("customer_id").isNull()
                   | F.col("product_card_id").isNull()).alias("null_ids"),
        F.count_distinct("order_item_id").alias("distinct_order_items"),
        F.count_if(F.col("order_region").isNotNull() & F.col("order_region_std").isNotNull()
                   & (F.col("order_region") != F.col("order_region_std"))).alias("region_changed"),
        F.count_if(any_of(std4)).alias("corrupt_before"),
        F.count_if(any_of(clean4)).alias("corrupt_after"),
        F.count_if(F.col("order_zipcode").isNull()).alias("null_order_zip"),
        F.count_if(F.col("customer_zipcode").isNull()).alias("null_customer_zip"),
    )


# ---------------------------------------------------------------- Gold

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar over every order and ship date."""
    return _wh(spark, source_dir).table("dim_date")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer with repaired home location and keys."""
    return _wh(spark, source_dir).table("dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product id."""
    return _wh(spark, source_dir).table("dim_product")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per category id with its name as landed."""
    return _wh(spark, source_dir).table("dim_category")


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per department id with its name as landed."""
    return _wh(spark, source_dir).table("dim_department")


def dim_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery place hash key."""
    return _wh(spark, source_dir).table("dim_geo")


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales channel hash key (market, region, mode)."""
    return _wh(spark, source_dir).table("dim_channel")


def dim_discount_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six discount bands."""
    return _wh(spark, source_dir).table("dim_discount_band")


def dim_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct markets of the channel dimension."""
    return _wh(spark, source_dir).table("dim_market")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales line fact."""
    return _wh(spark, source_dir).table("fact_sales")


def fact_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery line fact."""
    return _wh(spark, source_dir).table("fact_fulfilment")


def fact_order_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide line fact with sales and delivery columns."""
    return _wh(spark, source_dir).table("fact_order_item")


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First purchase and acquisition cohort per customer."""
    return _wh(spark, source_dir).table("customer_cohorts")


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the thirteen Gold tables (each checked against its contract); one row per table."""
    return _counts(spark, _wh(spark, source_dir).build(GOLD_TABLES))


def gold_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched tables next to (never over) Gold, then print the integrity counts."""
    from lineledger.plans import checks
    w = _wh(spark, source_dir)
    written = w.build(ENRICHED_TABLES)
    for check in (checks.cost_exceeds_sales, checks.date_integrity, checks.discount_integrity,
                  checks.bridge_integrity, checks.negative_margin_share):
        row = check(spark, source_dir).first()
        print(f"{check.__name__}: {row.asDict()}")
    return _counts(spark, written)


def gold_csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export every Gold and enriched table to one header-CSV folder each; verify the round trip.

    The round trip is checked with an order-free checksum (row count and the sum of a
    per-row hash) of the table and of the files read back and cast by the contract.
    """
    w = _wh(spark, source_dir)
    target = (target or f"{w.root}/export/run={new_run_id()}").rstrip("/")
    w.build(GOLD_TABLES + ENRICHED_TABLES)

    def export(name: str) -> tuple[str, int]:
        table = w.table(name)
        export_csv(table, f"{target}/{name}")
        back = read_csv(spark, f"{target}/{name}", contract(name))
        if _checksum(table) != _checksum(back):
            raise RuntimeError(f"CSV round trip of {name} differs from the table")
        return name, w.row_count(name)

    with ThreadPoolExecutor(max_workers=8) as pool:
        written = list(pool.map(export, GOLD_TABLES + ENRICHED_TABLES))
    return _counts(spark, written)


def _checksum(df: DataFrame) -> tuple:
    """Row count and the sum of a hash of each row's typed values."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        parts += [c.isNull(), c]  # a hash skips NULL
        if isinstance(field.dataType, T.DoubleType):
            parts.append(F.when(c == 0, c.cast("string")))  # and takes -0.0 for 0.0
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*parts).cast("decimal(38,0)")).alias("h")).first()
    return row.n, row.h


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines to Bronze, merged corrections, Silver, Gold, enrichment and checks; the data-trust rows.

    Tables are committed one by one; a refresh started again after a stop keeps the complete
    ones and builds the rest, so it ends with the same tables as an uninterrupted run. The validation report is written
    as table ``gold_validation``; faults it finds are for the reader to judge and don't stop the refresh.
    """
    from lineledger.plans import checks, reports
    w = _wh(spark, source_dir)
    w.build(ALL_TABLES)
    w.store.write("gold_validation", checks.gold_validation(spark, source_dir))
    return reports.data_trust(spark, source_dir)


def publish_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish Silver, Gold and the enriched tables under stable names; the rows found when reading by name.

    Any later session reads them with ``lineledger.sources.releases.published``. All names switch together, and only
    once every table is complete. Without new input, nothing is published again.
    """
    w = _wh(spark, source_dir)
    names = {"silver_build": "silver", **{n: n for n in GOLD_TABLES + ENRICHED_TABLES}}
    w.build(list(names.values()))
    releases = Releases(spark)
    releases.publish({name: Table(w.table(t).schema.json(), [Part("", w.store.path(t), w.row_count(t))]) for name, t in names.items()})
    tables = releases.newest()[2]
    counts = [releases.read_parts(table).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each written Gold/enriched table's columns against its contract."""
    w = _wh(spark, source_dir)
    rows = []
    for name in GOLD_TABLES + ENRICHED_TABLES:
        for col, e, a, status in schema_differences(name, w.table(name).schema):
            rows.append((name, col, e, a, status))
    bad = [r for r in rows if r[1] in ("geo_key", "channel_key") and r[4] != "ok"]
    if bad:
        raise RuntimeError(f"hash keys must be strings: {bad}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("table_name", "column_name", "expected_type", "actual_type", "status")])
    return spark.createDataFrame(rows, schema)
