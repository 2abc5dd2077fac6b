SELECT 0.02 AS tol, count(*) AS lines,
       count(*) FILTER (WHERE abs(sales - order_item_discount - order_item_total) > 0.02) AS mismatches
FROM silver
