, late AS (SELECT DISTINCT market, order_id FROM lines WHERE late_delivery_risk = 1),
g AS (
  SELECT l.market, sum(net_sales) AS net_sales, sum(profit) AS profit,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0)
           + coalesce(sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                                        WHEN 'Second Class' THEN 3 ELSE 1.5 END), 0) AS total_cts,
         sum(net_sales) FILTER (WHERE EXISTS (SELECT 1 FROM late x WHERE x.market IS NOT DISTINCT FROM l.market
                                                                   AND x.order_id = l.order_id)) AS rar
  FROM lines l GROUP BY l.market),
r AS (
  SELECT *, CASE WHEN net_sales > 5000000 THEN net_sales * 0.05 WHEN net_sales > 1000000 THEN net_sales * 0.03
                 ELSE net_sales * 0.01 END AS base_rebate FROM g)
SELECT market, net_sales, base_rebate, base_rebate AS rebate_accrual, profit - total_cts AS net_commercial_margin,
       rar * 0.03 AS sla_penalty, profit - total_cts - coalesce(rar * 0.03, 0) - base_rebate AS true_net_profit
FROM r
