SELECT * FROM (
  SELECT 'market' AS column_name, count(*) FILTER (WHERE market <> market_std) AS changed_rows FROM silver
  UNION ALL SELECT 'order_region', count(*) FILTER (WHERE order_region <> order_region_std) FROM silver
  UNION ALL SELECT 'shipping_mode', count(*) FILTER (WHERE shipping_mode <> shipping_mode_std) FROM silver
  UNION ALL SELECT 'order_country', count(*) FILTER (WHERE order_country <> order_country_std) FROM silver
  UNION ALL SELECT 'order_state', count(*) FILTER (WHERE order_state <> order_state_std) FROM silver
  UNION ALL SELECT 'order_city', count(*) FILTER (WHERE order_city <> order_city_std) FROM silver
  UNION ALL SELECT 'customer_country', count(*) FILTER (WHERE customer_country <> customer_country_std) FROM silver
  UNION ALL SELECT 'customer_state', count(*) FILTER (WHERE customer_state <> customer_state_std) FROM silver
  UNION ALL SELECT 'customer_city', count(*) FILTER (WHERE customer_city <> customer_city_std) FROM silver)
