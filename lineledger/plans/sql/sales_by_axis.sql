, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018)
SELECT category_name AS member, sum(net_sales) AS net_sales FROM f GROUP BY category_name
