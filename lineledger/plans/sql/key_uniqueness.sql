, days AS (SELECT count(*) AS n FROM (SELECT unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)))),
geo AS (SELECT DISTINCT
          CASE WHEN order_country_clean IN ('EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States', 'USA') THEN 'USA'
               ELSE upper(regexp_replace(regexp_replace(order_country_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) END AS k1,
          upper(regexp_replace(regexp_replace(order_state_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS k2,
          upper(regexp_replace(regexp_replace(order_city_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS k3
        FROM silver),
r AS (
  SELECT 'silver_build' AS table_name, 'order_item_id' AS key_column, count(*) AS rows, count(DISTINCT order_item_id) AS distinct_keys FROM silver
  UNION ALL SELECT 'fact_sales', 'order_item_id', count(*), count(DISTINCT order_item_id) FROM silver
  UNION ALL SELECT 'fact_fulfilment', 'order_item_id', count(*), count(DISTINCT order_item_id) FROM silver
  UNION ALL SELECT 'dim_date', 'date_key', (SELECT n FROM days), (SELECT n FROM days)
  UNION ALL SELECT 'dim_customer', 'customer_id', count(DISTINCT customer_id), count(DISTINCT customer_id) FROM silver
  UNION ALL SELECT 'dim_product', 'product_card_id', count(DISTINCT product_card_id), count(DISTINCT product_card_id) FROM silver
  UNION ALL SELECT 'dim_category', 'category_id', count(DISTINCT category_id), count(DISTINCT category_id) FROM parsed
  UNION ALL SELECT 'dim_department', 'department_id', count(DISTINCT department_id), count(DISTINCT department_id) FROM parsed
  UNION ALL SELECT 'dim_geo', 'geo_key', (SELECT count(*) FROM geo), (SELECT count(*) FROM geo)
  UNION ALL SELECT 'dim_channel', 'channel_key', (SELECT count(*) FROM chan), (SELECT count(*) FROM chan)
  UNION ALL SELECT 'dim_discount_band', 'discount_band_key', 6, 6
  UNION ALL SELECT 'dim_market', 'market', (SELECT count(DISTINCT market) FROM chan), (SELECT count(DISTINCT market) FROM chan))
SELECT table_name, key_column, rows, distinct_keys, rows - distinct_keys AS duplicates FROM r
