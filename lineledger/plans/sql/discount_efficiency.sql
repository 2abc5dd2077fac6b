, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT category_name AS member, sum(net_sales) AS net_sales, sum(profit) AS profit, sum(gross_sales) AS gross,
             sum(discount_amount) AS disc,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0) AS total_cts
      FROM f GROUP BY category_name)
SELECT member, disc / nullif(gross, 0) AS effective_discount_rate, profit / nullif(net_sales, 0) AS gross_margin_pct,
       net_sales, (profit - total_cts) / nullif(net_sales, 0) AS net_commercial_margin_pct,
       avg(disc / nullif(gross, 0)) OVER () AS avg_discount_benchmark
FROM g
