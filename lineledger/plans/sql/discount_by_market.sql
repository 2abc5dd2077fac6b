, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT market, sum(discount_amount) AS discount_amount, sum(discount_amount) / nullif(sum(gross_sales), 0) AS r
      FROM f GROUP BY market)
SELECT market, discount_amount, r AS effective_discount_rate,
       CASE WHEN r IS NULL THEN NULL WHEN r >= 0.125 THEN 'alert' WHEN r >= 0.10 THEN 'warn' ELSE 'ok' END AS discount_status
FROM g
