, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018),
late AS (SELECT DISTINCT order_id FROM f WHERE late_delivery_risk = 1),
g AS (
  SELECT sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales, sum(profit) AS profit,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0)
           + coalesce(sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                                        WHEN 'Second Class' THEN 3 ELSE 1.5 END), 0) AS total_cts,
         sum(net_sales) FILTER (WHERE order_id IN (SELECT order_id FROM late)) AS rar
  FROM f)
SELECT gross_sales, net_sales, (profit - total_cts) / nullif(net_sales, 0) AS net_commercial_margin_pct,
       rar AS revenue_at_risk_late_sla,
       profit - total_cts - coalesce(rar * 0.03, 0)
         - CASE WHEN net_sales > 5000000 THEN net_sales * 0.05 WHEN net_sales > 1000000 THEN net_sales * 0.03
                ELSE net_sales * 0.01 END AS true_net_profit
FROM g
