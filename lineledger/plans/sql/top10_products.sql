, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT product_name, sum(net_sales) AS net_sales, sum(profit) AS profit,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0) AS total_cts
      FROM f GROUP BY product_name),
r AS (SELECT *, CAST(rank() OVER (ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM g)
SELECT product_name, net_sales, profit, profit / nullif(net_sales, 0) AS gross_margin_pct, total_cts,
       profit - total_cts AS net_commercial_margin, sales_rank
FROM r WHERE sales_rank <= 10
