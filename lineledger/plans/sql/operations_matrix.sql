, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                             WHEN 'Second Class' THEN 3 ELSE 1.5 END AS freight_units
        FROM lines WHERE year IS NULL OR year <> 2018),
lv AS (
  SELECT 'detail' AS level, market AS m, shipping_mode AS sm, * FROM f
  UNION ALL SELECT 'market', market, NULL, * FROM f
  UNION ALL SELECT 'total', NULL, NULL, * FROM f),
late AS (SELECT DISTINCT level, m, sm, order_id FROM lv WHERE late_delivery_risk = 1),
g AS (
  SELECT l.level, l.m AS market, l.sm AS shipping_mode, sum(net_sales) AS net_sales,
         sum(net_sales) FILTER (WHERE EXISTS (
           SELECT 1 FROM late x WHERE x.level = l.level AND x.m IS NOT DISTINCT FROM l.m
             AND x.sm IS NOT DISTINCT FROM l.sm AND x.order_id = l.order_id)) AS rar,
         nullif(count(DISTINCT order_id), 0) AS fulfilment_orders,
         nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate,
         avg(shipping_days_variance) AS avg_variance, sum(freight_units) AS freight_cost
  FROM lv l GROUP BY l.level, l.m, l.sm)
SELECT level, market, shipping_mode, net_sales, rar AS revenue_at_risk_late_sla, fulfilment_orders, late_rate,
       avg_variance, freight_cost, rar * 0.03 AS sla_penalty
FROM g
