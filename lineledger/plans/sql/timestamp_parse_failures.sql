SELECT column_name, raw_text, count(*) AS failures FROM (
  SELECT 'order_ts' AS column_name, order_date_dateorders AS raw_text FROM silver WHERE order_ts IS NULL
  UNION ALL SELECT 'ship_ts', shipping_date_dateorders FROM silver WHERE ship_ts IS NULL)
GROUP BY column_name, raw_text
