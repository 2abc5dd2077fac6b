"""Hash-keyed tables against brute-force DuckDB statements, with the hash columns left out.

DuckDB has no XXH64, so the keys themselves are checked by the golden value in
test_functions and by foreign-key coverage; everything else is compared row for row.
"""

import pytest

from lineledger.plans import layers
from lineledger.plans.reference_sql import reference_sql
from tests.support import assert_same_rows, data_dir, duckdb_rows

BAND = """CASE WHEN round(order_item_discount_rate, 4) = 0 THEN 1
  WHEN round(order_item_discount_rate, 4) > 0 AND round(order_item_discount_rate, 4) <= 0.05 THEN 2
  WHEN round(order_item_discount_rate, 4) > 0.05 AND round(order_item_discount_rate, 4) <= 0.10 THEN 3
  WHEN round(order_item_discount_rate, 4) > 0.10 AND round(order_item_discount_rate, 4) <= 0.15 THEN 4
  WHEN round(order_item_discount_rate, 4) > 0.15 AND round(order_item_discount_rate, 4) <= 0.20 THEN 5
  WHEN round(order_item_discount_rate, 4) > 0.20 AND round(order_item_discount_rate, 4) <= 0.25 THEN 6 END"""

STATEMENTS = {
    "fact_sales": (layers.fact_sales, f"""
SELECT order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
       CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS order_date_key, CAST({BAND} AS BIGINT) AS discount_band_key,
       CAST(order_item_quantity AS BIGINT) AS quantity, sales AS gross_sales, order_item_total AS net_sales,
       order_item_discount AS discount_amount, order_item_discount_rate AS discount_rate, order_profit_per_order AS profit,
       order_item_product_price AS unit_price, order_status
FROM silver""", ["geo_key", "channel_key", "_ingest_ts", "_batch_id"]),
    "fact_fulfilment": (layers.fact_fulfilment, """
SELECT order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
       CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS order_date_key,
       CAST(strftime(ship_date, '%Y%m%d') AS BIGINT) AS ship_date_key,
       CAST(days_for_shipping_real AS BIGINT) AS days_for_shipping_real,
       CAST(days_for_shipment_scheduled AS BIGINT) AS days_for_shipment_scheduled,
       CAST(days_for_shipping_real - days_for_shipment_scheduled AS BIGINT) AS shipping_days_variance,
       CAST(late_delivery_risk AS BIGINT) AS late_delivery_risk, CAST(is_late_by_days AS BIGINT) AS is_late_by_days,
       delivery_status, shipping_mode_std AS shipping_mode, order_status, order_zipcode
FROM silver""", ["geo_key", "channel_key", "_ingest_ts", "_batch_id"]),
    "fact_order_item": (layers.fact_order_item, """
SELECT order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
       sales AS gross_sales, order_item_total AS net_sales, order_item_discount AS discount_amount,
       order_item_discount_rate AS discount_rate, order_profit_per_order AS profit, order_item_quantity AS quantity,
       order_item_product_price AS unit_price, days_for_shipping_real, days_for_shipment_scheduled, late_delivery_risk,
       is_late_by_days, delivery_status, shipping_mode, order_status, market, order_region, order_country,
       order_state, order_city, order_zipcode
FROM silver""", ["_ingest_ts", "_batch_id"]),
    "dim_channel": (layers.dim_channel, """
SELECT market, order_region, ch_mode AS shipping_mode, market_key, order_region_key, shipping_mode_key FROM chan""",
                    ["channel_key"]),
    "dim_geo": (layers.dim_geo, """
, g AS (
  SELECT *, coalesce(CASE WHEN order_country_clean IN ('EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos',
                                                       'United States', 'USA') THEN 'USA'
               ELSE upper(regexp_replace(regexp_replace(order_country_clean, '[^\\p{L}\\p{N} ]', '', 'g'), ' +', ' ', 'g')) END, '') AS k1,
         coalesce(upper(regexp_replace(regexp_replace(order_state_std, '[^\\p{L}\\p{N} ]', '', 'g'), ' +', ' ', 'g')), '') AS k2,
         coalesce(upper(regexp_replace(regexp_replace(order_city_clean, '[^\\p{L}\\p{N} ]', '', 'g'), ' +', ' ', 'g')), '') AS k3
  FROM silver)
SELECT order_country_clean AS country, order_state_std AS state, order_city_clean AS city FROM (
  SELECT *, row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) AS rn
  FROM g) WHERE rn = 1""", ["geo_key"]),
}


def _sql(body: str) -> str:
    prefix = reference_sql("text_fixes_upsert").rsplit("SELECT field, bad_value, good_value FROM fixes", 1)[0]
    return prefix + body


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_hash_keyed_table_without_keys(spark, name, sf):
    fn, body, hashed = STATEMENTS[name]
    source = data_dir(sf)
    df = fn(spark, source).drop(*hashed)
    cols, expected = duckdb_rows(_sql(body), source)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, expected)
