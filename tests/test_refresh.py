"""Refresh resumption: complete tables are kept, half-written ones are ignored and rebuilt."""

import os
import tempfile

from lineledger.plans.warehouse import ALL_TABLES, Warehouse
from tests.support import data_dir


def without_audit(df):
    return df.drop("_ingest_ts", "_batch_id")


def test_stopped_refresh_resumes_to_the_same_tables(spark):
    src = data_dir("sf0.001")
    whole = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="whole-"))
    whole.build(ALL_TABLES)

    root = tempfile.mkdtemp(prefix="resumed-")
    first = Warehouse(spark, src, root=root)
    first.build(["bronze", "text_fixes", "silver"])
    # a stop in the middle of writing fact_sales leaves files but no commit-log entry
    spark.range(3).write.parquet(os.path.join(root, "fact_sales", "run=interrupted"))

    again = Warehouse(spark, src, root=root)
    again.build(ALL_TABLES)
    assert again.store.path("silver") == first.store.path("silver")
    assert "interrupted" not in again.store.path("fact_sales")
    for name in ("fact_sales", "fact_fulfilment", "dim_customer", "dim_channel", "sales_margin"):
        a, b = without_audit(whole.table(name)), without_audit(again.table(name))
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_a_table_is_built_without_writing_the_wide_ones_before_it(spark):
    src, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="narrow-")
    w = Warehouse(spark, src, root=root)
    w.build(["product_physicals", "fact_sales"])
    assert not w.store.exists("bronze") and not w.store.exists("silver")
    # Products take no repaired place, so no correction is joined to their lines.
    assert "Join" not in w.rows("silver").select("product_card_id", "product_name")._jdf.queryExecution().optimizedPlan().toString()
    # A later session builds the rest with the same audit time.
    later = Warehouse(spark, src, root=root)
    times = [t.select("_ingest_ts").distinct().collect() for t in (w.table("fact_sales"), later.table("fact_fulfilment"), later.table("bronze"))]
    assert len(times[0]) == 1 and times[0] == times[1] == times[2]


def test_bronze_ingest_with_explicit_audit_values(spark):
    import datetime as dt

    from lineledger.plans import layers
    ts = dt.datetime(2020, 5, 6, 7, 8, 9)
    bronze = layers.bronze_ingest(spark, data_dir("sf0.001"), batch_id="day2", ingest_ts=ts)
    audit = bronze.select("_batch_id", "_ingest_ts").distinct().collect()
    assert [(r._batch_id, r._ingest_ts) for r in audit] == [("day2", ts)]
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines_raw.parquet")
    assert bronze.columns[:-2] == raw.columns
    assert bronze.drop("_ingest_ts", "_batch_id").exceptAll(raw).count() == 0


def test_full_refresh_writes_its_validation(spark):
    from lineledger.plans import checks, layers
    src = data_dir("sf0.001")
    assert layers.full_refresh(spark, src).count() > 0
    written = Warehouse.open(spark, src).store.read("gold_validation")
    assert sorted(map(str, written.collect())) == sorted(map(str, checks.gold_validation(spark, src).collect()))
