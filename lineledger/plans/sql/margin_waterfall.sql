, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
late AS (SELECT DISTINCT order_id FROM f WHERE late_delivery_risk = 1),
g AS (SELECT sum(gross_sales) AS gross, sum(discount_amount) AS disc, sum(net_sales) AS n,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0) AS cts,
             sum(net_sales) FILTER (WHERE order_id IN (SELECT order_id FROM late)) * 0.03 AS pen FROM f),
steps AS (
  SELECT 1 AS sort_order, 'Gross Revenue' AS bucket, gross AS amount FROM g
  UNION ALL SELECT 2, 'Discounts', -disc FROM g
  UNION ALL SELECT 3, 'Cost to Serve', -cts FROM g
  UNION ALL SELECT 4, 'SLA Penalties', -pen FROM g
  UNION ALL SELECT 5, 'Rebates', -(CASE WHEN n > 5000000 THEN n * 0.05 WHEN n > 1000000 THEN n * 0.03 ELSE n * 0.01 END) FROM g)
SELECT sort_order, bucket, amount, sum(coalesce(amount, 0)) OVER (ORDER BY sort_order) AS running_total FROM steps
