"""Queries without a reference statement, checked by their laws or against brute force."""

import pytest
from pyspark.sql import functions as F

from lineledger.operators import quality
from lineledger.plans import analysis, checks, enrichment, layers, reports
from lineledger.plans.warehouse import Warehouse
from tests.support import data_dir


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark, src):
    approx = analysis.approx_distinct_by_month(spark, src)
    lines = Warehouse.open(spark, src).star().lines("fact_sales", ["market", "year_month"],
                                                    columns=["customer_id", "order_id"])
    exact = lines.groupBy("market", "year_month").agg(F.count_distinct("customer_id").alias("c"),
                                                      F.count_distinct("order_id").alias("o"))
    rows = approx.join(exact, [approx.market.eqNullSafe(exact.market), approx.year_month.eqNullSafe(exact.year_month)],
                       "full_outer").collect()
    assert rows
    for r in rows:
        assert abs(r.approx_customers - r.c) <= 0.05 * r.c
        assert abs(r.approx_orders - r.o) <= 0.05 * r.o


def test_promotional_flags(spark):
    src = data_dir("sf0.1")
    flags = enrichment.promotional_orders(spark, src)
    per_order = flags.groupBy("order_id").agg(F.min("is_promotional").alias("lo"), F.max("is_promotional").alias("hi"))
    assert per_order.filter("lo <> hi").count() == 0
    share = per_order.agg(F.avg("hi")).first()[0]
    assert per_order.count() >= 10_000 and abs(share - 0.25) <= 0.02
    again = enrichment.promotional_orders(spark, src).repartition(7)
    assert flags.exceptAll(again).count() == 0


def test_product_physicals(spark, src):
    p = enrichment.product_physicals(spark, src)
    weights = {0.2, 0.3, 0.5, 0.8, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 12.0, 20.0}
    rows = p.collect()
    assert {r.unit_weight_kg for r in rows} <= weights
    for r in rows:
        assert (r.storage_type == "Pallet") == (r.unit_weight_kg >= 5)
        assert r.unit_weight_kg * 0.0015 * 0.7 - 1e-5 <= r.unit_volume_m3 <= r.unit_weight_kg * 0.0015 * 1.4 + 1e-5
    assert p.count() == Warehouse.open(spark, src).row_count("dim_product")


def test_fk_coverage_counts_nulls_only_in_the_strict_form(spark):
    odd = data_dir("odd")
    w = Warehouse.open(spark, odd)
    strict = {(r.fact, r.fk_column): r for r in checks.fk_coverage(spark, odd).collect()}
    long = {(r.fact, r.fk_column): r for r in checks.fk_coverage_long(spark, odd).collect()}
    assert len(strict) == 16 and len(long) == 16
    for (fact, fk), r in strict.items():
        nulls = w.table(fact).filter(F.col(fk).isNull()).count()
        assert r.missing == nulls + long[(fact, fk)].missing_keys
        assert long[(fact, fk)].coverage == pytest.approx(1 - long[(fact, fk)].missing_keys / long[(fact, fk)].rows)


def test_fk_orphans_are_listed(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (2,)], "customer_id bigint")
    dims = {"dim_customer": spark.createDataFrame([(1,)], "customer_id bigint")}
    paths = quality.FK_PATHS["fact_sales"][:1]
    original = quality.FK_PATHS["fact_sales"]
    quality.FK_PATHS["fact_sales"] = paths
    try:
        strict = quality.fk_missing_counts("fact_sales", fact, dims, null_is_missing=True).first()
        loose = quality.fk_missing_counts("fact_sales", fact, dims, null_is_missing=False).first()
        orphans = [r.orphan for r in quality.fk_orphans("fact_sales", fact, dims).collect()]
    finally:
        quality.FK_PATHS["fact_sales"] = original
    assert (strict.missing, loose.missing) == (3, 2)
    assert orphans == ["2"]


def test_key_uniqueness_and_nulls(spark):
    odd = data_dir("odd")
    w = Warehouse.open(spark, odd)
    rows = {(r.table_name, r.key_column): r for r in checks.key_uniqueness(spark, odd).collect()}
    silver = w.table("silver")
    r = rows[("silver_build", "order_item_id")]
    assert r.rows == silver.count() and r.distinct_keys == silver.select("order_item_id").distinct().count()
    for dim in ("dim_customer", "dim_product", "dim_geo", "dim_channel", "dim_date", "dim_market"):
        assert [v.duplicates for k, v in rows.items() if k[0] == dim] == [0]
    nulls = {(r.table_name, r.column_name): r.null_count for r in checks.null_counts(spark, odd).collect()}
    assert nulls[("silver_build", "order_ts")] == silver.filter("order_ts IS NULL").count()
    assert nulls[("fact_sales", "geo_key")] == 0


def test_schema_check_and_counts(spark, src):
    statuses = {r.status for r in layers.schema_check(spark, src).collect()}
    assert statuses == {"ok"}
    counts = checks.table_row_counts(spark, src, expected={"silver_build": 1, "dim_discount_band": 6}).collect()
    by_name = {r.table_name: r for r in counts}
    assert by_name["silver_build"].matches is False and by_name["dim_discount_band"].matches is True
    assert by_name["fact_sales"].expected_count is None and by_name["fact_sales"].matches is None


def test_gold_validation_and_data_trust(spark, src):
    report = {(r.check, r.object): r.value for r in checks.gold_validation(spark, src).collect()}
    w = Warehouse.open(spark, src)
    assert report[("rows", "fact_sales")] == w.row_count("fact_sales")
    assert report[("duplicate_keys", "dim_channel")] == 0
    assert ("missing_fk", "fact_fulfilment.ship_date_key") in report
    trust = {r.metric: r.value for r in reports.data_trust(spark, src).collect()}
    kpis = reports.kpi_cards(spark, src).first()
    assert trust["rows_fact_sales"] >= trust["orders"] > 0
    assert trust["active_customers"] == kpis.active_customers
    assert trust["fk_missing_keys_total"] == sum(r.missing_keys for r in checks.fk_coverage_long(spark, src).collect())


def test_scenario_grid_values_are_exact(spark, src):
    grid = analysis.scenario_grid(spark, src)
    assert grid.count() == 2541
    surcharges = sorted({r.surcharge for r in grid.select("surcharge").distinct().collect()})
    shifts = sorted({r.rebate_shift for r in grid.select("rebate_shift").distinct().collect()})
    assert surcharges == [round(i * 0.05, 2) for i in range(11)]
    assert shifts == [round(i * 0.005, 3) for i in range(11)]
    assert 0.15 in surcharges


def test_text_fix_upsert_job_is_idempotent(spark, src):
    merged = layers.text_fixes_upsert(spark, src)
    quarantine = layers.text_fixes_quarantine(spark, src)
    assert merged.groupBy("field", "bad_value").count().filter("count > 1").count() == 0
    assert quarantine.join(merged, ["field", "bad_value", "good_value"], "left_semi").count() == 0


def test_retention_is_a_share(spark, src):
    for r in reports.cohort_retention(spark, src).collect():
        assert r.retention is None or 0 <= r.retention <= 1
    for r in enrichment.cohort_activity_retention(spark, src).collect():
        assert 0 < r.retention <= 1
        assert r.months_since >= 0 and (r.months_since > 0 or r.retention == 1)


def test_enrichment_rerun_is_identical(spark):
    import tempfile
    src = data_dir("sf0.001")
    first = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="enrich-a-"))
    second = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="enrich-b-"))
    for name in ("product_physicals", "fulfilment_logistics", "sales_margin", "contract_terms"):
        a, b = first.table(name), second.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_scenario_by_market_matches_the_market_query(spark, src):
    grid = analysis.scenario_by_market(spark, src)
    markets = analysis.rebate_and_true_profit(spark, src, surcharge=0.25, moq=15, rebate_shift=0.01).collect()
    point = {r.market: r for r in grid.filter("surcharge = 0.25 AND moq = 15 AND rebate_shift = 0.01").collect()}
    assert grid.count() == 2541 * len(markets)
    for m in markets:
        assert point[m.market].true_net_profit == pytest.approx(m.true_net_profit)
        assert point[m.market].rebate_accrual == pytest.approx(m.rebate_accrual)


def test_cohort_revenue_adds_up(spark, src):
    rows = enrichment.cohort_revenue(spark, src).collect()
    retention = {(r.cohort_month, r.activity_month): r.active_customers
                 for r in enrichment.cohort_activity_retention(spark, src).collect()}
    assert {(r.cohort_month, r.activity_month): r.active_customers for r in rows} == retention
    total = sum(r.net_sales for r in rows if r.net_sales is not None)
    w = Warehouse.open(spark, src)
    dated = w.star().lines("fact_sales", ["year_month"], columns=["customer_id", "net_sales"]) \
        .filter("year_month IS NOT NULL AND customer_id IS NOT NULL").agg(F.sum("net_sales")).first()[0]
    assert total == pytest.approx(dated)


def test_normalize_column_names_matches_bronze(spark, src):
    rows = sorted(layers.normalize_column_names(spark, src).collect(), key=lambda r: r.position)
    raw = spark.read.parquet(f"{src}/order_lines_raw.parquet").columns
    bronze = layers.bronze_ingest(spark, src).columns
    assert [r.position for r in rows] == list(range(1, len(raw) + 1))
    assert [r.raw_name for r in rows] == raw
    assert [r.clean_name for r in rows] == bronze[:-2]
    assert bronze[-2:] == ["_ingest_ts", "_batch_id"]
    assert len({r.clean_name for r in rows}) == len(rows)
