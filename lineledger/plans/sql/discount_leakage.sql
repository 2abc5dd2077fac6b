, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018),
g AS (SELECT category_name, sum(net_sales) AS net_sales, sum(discount_amount) AS discount_amount,
             sum(profit) AS profit, sum(gross_sales) AS gross FROM f GROUP BY category_name),
names AS (SELECT DISTINCT category_name FROM cat),
j AS (
  SELECT n.category_name, g.net_sales, g.discount_amount, g.discount_amount / nullif(g.gross, 0) AS effective_discount_rate,
         g.profit / nullif(g.net_sales, 0) AS gross_margin_pct,
         CASE WHEN g.net_sales > 5000000 THEN g.net_sales * 0.05 WHEN g.net_sales > 1000000 THEN g.net_sales * 0.03
              ELSE g.net_sales * 0.01 END AS rebate_accrual,
         dense_rank() OVER (ORDER BY coalesce(g.discount_amount, 0) DESC) AS discount_rank
  FROM names n LEFT JOIN g ON g.category_name IS NOT DISTINCT FROM n.category_name)
SELECT * FROM j WHERE discount_rank <= 20
