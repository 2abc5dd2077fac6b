, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT category_name, sum(net_sales) AS net_sales,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0) AS total_cts
      FROM f GROUP BY category_name)
SELECT category_name, net_sales, total_cts, total_cts / nullif(net_sales, 0) AS cts_pct,
       CAST(row_number() OVER (ORDER BY total_cts / nullif(net_sales, 0) DESC NULLS LAST, category_name ASC NULLS LAST) AS INTEGER) AS position
FROM g
