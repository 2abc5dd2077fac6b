, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
d AS (SELECT 'market' AS dimension, market AS member, * FROM f UNION ALL SELECT 'category', category_name, * FROM f),
late AS (SELECT DISTINCT dimension, member, order_id FROM d WHERE late_delivery_risk = 1)
SELECT l.dimension, l.member,
       sum(net_sales) FILTER (WHERE EXISTS (SELECT 1 FROM late x WHERE x.dimension = l.dimension
           AND x.member IS NOT DISTINCT FROM l.member AND x.order_id = l.order_id)) AS revenue_at_risk_late_sla,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate
FROM d l GROUP BY l.dimension, l.member
