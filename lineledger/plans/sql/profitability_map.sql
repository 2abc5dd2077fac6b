, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018),
g AS (
  SELECT category_name AS member, sum(net_sales) AS net_sales, sum(profit) AS profit, sum(gross_sales) AS gross,
         sum(discount_amount) AS disc, nullif(count(DISTINCT order_id), 0) AS orders,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0)
           + coalesce(sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                                        WHEN 'Second Class' THEN 3 ELSE 1.5 END), 0) AS total_cts
  FROM f GROUP BY category_name)
SELECT member, net_sales, profit - total_cts AS net_commercial_margin, orders, profit / nullif(net_sales, 0) AS gross_margin_pct,
       disc / nullif(gross, 0) AS effective_discount_rate, net_sales / orders AS aov, total_cts,
       total_cts / nullif(net_sales, 0) AS cts_pct,
       CASE WHEN profit - total_cts < 0 THEN 'alert' WHEN profit - total_cts >= 0 THEN 'ok' END AS profitability_flag
FROM g
