, days AS (SELECT count(*) AS n FROM (SELECT unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)))),
geo AS (SELECT DISTINCT
          coalesce(CASE WHEN order_country_clean IN ('EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States', 'USA') THEN 'USA'
               ELSE upper(regexp_replace(regexp_replace(order_country_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) END, '') AS k1,
          coalesce(upper(regexp_replace(regexp_replace(order_state_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')), '') AS k2,
          coalesce(upper(regexp_replace(regexp_replace(order_city_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')), '') AS k3
        FROM silver),
ch AS (SELECT DISTINCT coalesce(market_key, '') AS a, coalesce(order_region_key, '') AS b, coalesce(shipping_mode_key, '') AS c FROM silver)
SELECT * FROM (VALUES
  ('dim_date', (SELECT n FROM days)),
  ('dim_customer', (SELECT count(DISTINCT customer_id) FROM silver)),
  ('dim_product', (SELECT count(DISTINCT product_card_id) FROM silver)),
  ('dim_category', (SELECT count(DISTINCT category_id) FROM parsed)),
  ('dim_department', (SELECT count(DISTINCT department_id) FROM parsed)),
  ('dim_geo', (SELECT count(*) FROM geo)),
  ('dim_channel', (SELECT count(*) FROM ch)),
  ('dim_discount_band', 6),
  ('dim_market', (SELECT count(DISTINCT market) FROM chan)),
  ('fact_sales', (SELECT count(*) FROM silver)),
  ('fact_fulfilment', (SELECT count(*) FROM silver)),
  ('fact_order_item', (SELECT count(*) FROM silver)),
  ('customer_cohorts', (SELECT count(DISTINCT customer_id) FROM silver))) t(table_name, row_count)
