, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT department_name, sum(profit) AS profit,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0) AS total_cts
      FROM f GROUP BY department_name)
SELECT department_name, profit, total_cts, profit - total_cts AS net_commercial_margin FROM g
