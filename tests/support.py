"""Helpers for tests: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ["order_lines_raw", "text_fixes", "text_fix_updates", "market_access"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "__float__") and not isinstance(v, int):
        return _norm(float(v), digits)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, digits: int = 9):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a, e = normalize(actual_rows, digits), normalize(expected_rows, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


def raw_schema(spark):
    """The landed export's schema, taken from the smallest test folder."""
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines_raw.parquet")).schema


def line(order_item_id, order_id, customer_id, date, mode, category, qty, gross, discount, net, profit, late,
         **extra):
    """One raw export row (made up for tests) with consistent ids, texts and day counts."""
    scheduled = {"Same Day": 0, "First Class": 1, "Second Class": 2, "Standard Class": 4}.get(mode, 4)
    real = scheduled + (2 if late else 0)
    y, m, d = date.split("-")
    row = {
        "order_item_id": order_item_id, "order_id": order_id, "customer_id": customer_id,
        "order_customer_id": customer_id, "product_card_id": category * 100, "order_item_cardprod_id": category * 100,
        "category_id": category, "product_category_id": category, "department_id": 1,
        "category_name": f"Cat{category}", "department_name": "Dept", "product_name": f"Prod{category}",
        "order_item_quantity": qty, "sales": float(gross), "order_item_discount": float(discount),
        "order_item_discount_rate": round(discount / gross, 4) if gross else 0.0,
        "order_item_total": float(net), "sales_per_customer": float(net), "order_profit_per_order": float(profit),
        "benefit_per_order": float(profit), "order_item_product_price": gross / qty if qty else None,
        "product_price": gross / qty if qty else None,
        "order_date_dateorders": f"{int(m)}/{int(d)}/{y} 10:00", "shipping_date_dateorders": f"{int(m)}/{int(d)}/{y} 12:00",
        "days_for_shipping_real": real, "days_for_shipment_scheduled": scheduled,
        "late_delivery_risk": late, "delivery_status": "Late delivery" if late else "Shipping on time",
        "shipping_mode": mode, "order_status": "COMPLETE", "type": "DEBIT", "market": "Europe",
        "order_region": "Western Europe", "order_country": "Francia", "order_state": "IDF", "order_city": "Paris",
        "customer_segment": "Consumer", "customer_country": "EE. UU.", "customer_state": "NY",
        "customer_city": "New York", "customer_zipcode": "10001", "latitude": 40.7, "longitude": -74.0,
        "product_status": 0, "product_image": "img",
    }
    row.update(extra)
    return row


def write_source(spark, folder, lines, fixes=(), updates=(), access=()):
    """Write a landed source folder (order_lines_raw, text_fixes, text_fix_updates, market_access)."""
    schema = raw_schema(spark)
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in lines]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "order_lines_raw.parquet"))
    fx = "field string, bad_value string, good_value string"
    spark.createDataFrame(list(fixes), fx).coalesce(1).write.parquet(os.path.join(folder, "text_fixes.parquet"))
    spark.createDataFrame(list(updates), fx).coalesce(1).write.parquet(os.path.join(folder, "text_fix_updates.parquet"))
    spark.createDataFrame(list(access), "UserEmail string, MARKET string").coalesce(1) \
        .write.parquet(os.path.join(folder, "market_access.parquet"))
    return folder
