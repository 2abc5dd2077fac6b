, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
late AS (SELECT DISTINCT market, order_id FROM f WHERE late_delivery_risk = 1)
SELECT l.market,
       (sum(profit) - (2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0)))
         / nullif(sum(net_sales), 0) AS net_commercial_margin_pct,
       sum(net_sales) FILTER (WHERE EXISTS (SELECT 1 FROM late x WHERE x.market IS NOT DISTINCT FROM l.market
                                                                   AND x.order_id = l.order_id)) AS revenue_at_risk_late_sla
FROM f l GROUP BY l.market
