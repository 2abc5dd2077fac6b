, late AS (SELECT DISTINCT market, order_id FROM lines WHERE late_delivery_risk = 1),
g AS (
  SELECT l.market, sum(net_sales) AS net_sales,
         nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate,
         sum(net_sales) FILTER (WHERE EXISTS (SELECT 1 FROM late x WHERE x.market IS NOT DISTINCT FROM l.market
                                                                   AND x.order_id = l.order_id)) AS rar
  FROM lines l GROUP BY l.market)
SELECT market, net_sales, late_rate, net_sales * late_rate AS revenue_at_risk_est,
       rar AS revenue_at_risk_late_sla, rar * 0.03 AS sla_penalty
FROM g
