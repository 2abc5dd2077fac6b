SELECT * FROM (
  SELECT 'silver_build' AS table_name, 'order_item_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM silver
  UNION ALL SELECT 'silver_build', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'product_card_id', count(*), count(*) FILTER (WHERE product_card_id IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'order_ts', count(*), count(*) FILTER (WHERE order_ts IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'ship_ts', count(*), count(*) FILTER (WHERE ship_ts IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'order_zipcode', count(*), count(*) FILTER (WHERE order_zipcode IS NULL) FROM silver
  UNION ALL SELECT 'silver_build', 'customer_zipcode', count(*), count(*) FILTER (WHERE customer_zipcode IS NULL) FROM silver
  UNION ALL SELECT 'fact_sales', 'order_date_key', count(*), count(*) FILTER (WHERE order_date IS NULL) FROM lines
  UNION ALL SELECT 'fact_sales', 'geo_key', count(*), 0 FROM lines
  UNION ALL SELECT 'fact_sales', 'channel_key', count(*), 0 FROM lines
  UNION ALL SELECT 'fact_sales', 'discount_band_key', count(*), count(*) FILTER (WHERE discount_band_key IS NULL) FROM lines
  UNION ALL SELECT 'fact_fulfilment', 'order_date_key', count(*), count(*) FILTER (WHERE order_date IS NULL) FROM lines
  UNION ALL SELECT 'fact_fulfilment', 'ship_date_key', count(*), count(*) FILTER (WHERE ship_date IS NULL) FROM lines)
